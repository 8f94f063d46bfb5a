"""Scorecards and co-occurrence reports for genres, companies and voice actors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from titlemill.functions.text import fold
from titlemill.operators.components import connected_components
from titlemill.operators.joins import (
    lookup_join,
    filter_referenced_keys,
    count_rows_per_side,
)
from titlemill.operators.pairs import frequent_pairs
from titlemill.operators.quantiles import Distribution
from titlemill.operators.ranking import top_k
from titlemill.operators.rollup import count_distinct_per_column
from titlemill.plans.catalog import Catalog, open_catalog
from titlemill.plans.cleaning import build_voice_credits
from titlemill.plans.measures import avg_log_members, avg_score
from titlemill.plans.schema import IS_PRODUCER, IS_STUDIO
from titlemill.runtime.scratch import materialize, materialize_all


def genre_scorecard(spark: SparkSession, source: str) -> DataFrame:
    """Return each genre's title count, title share, mean score, and mean log and median audience size."""
    catalog = open_catalog(spark, source, check_titles=False)
    links = materialize(_join_titles(catalog.genre_links, catalog))
    genre_stats = links.groupBy("genre_id").agg(
        F.count("*").alias("titles"),
        F.count("score").alias("scored_titles"),
        avg_score(),
        avg_log_members(),
    )
    members_distribution = Distribution(
        links.filter("members >= 0"), "members", ["genre_id"]
    )
    total_titles = catalog.titles.agg(F.count("*")).scalar()
    return (
        catalog.genres.select("genre_id", "genre_name")
        .join(genre_stats, "genre_id")
        .join(
            members_distribution.quantiles({"median_members": 0.5}), "genre_id", "left"
        )
        .withColumn("title_share", F.try_divide("titles", total_titles))
        .drop("genre_id", "n")
    )


def genre_pairs(spark: SparkSession, source: str, min_titles: int = 10) -> DataFrame:
    """Return frequently co-occurring genre pairs with their lift and mean log audience size."""
    catalog = open_catalog(spark, source, check_titles=False)
    named_links = lookup_join(
        _join_titles(catalog.genre_links, catalog), catalog.genres, "genre_id"
    )
    links = materialize(named_links.select("anime_id", "genre_name", "members"))
    pairs = frequent_pairs(
        links.withColumnRenamed("genre_name", "genre_a"),
        links.selectExpr("anime_id", "genre_name AS genre_b"),
        group="anime_id",
        members=("genre_a", "genre_b"),
        condition="genre_a < genre_b",
        min_groups=min_titles,
        measures=[avg_log_members()],
    )
    genre_counts = links.groupBy("genre_name").count()
    for side in ("a", "b"):
        pairs = lookup_join(
            pairs, genre_counts.toDF(f"genre_{side}", f"size_{side}"), f"genre_{side}"
        )
    return pairs.withColumn(
        "labelled", links.agg(F.count_distinct("anime_id")).scalar()
    ).selectExpr(
        "genre_a",
        "genre_b",
        "shared AS titles",
        "shared / size_a * labelled / size_b AS lift",
        "avg_log_members",
    )


def top_titles_per_genre(spark: SparkSession, source: str, top: int = 10) -> DataFrame:
    """Return the top titles in each genre by audience size."""
    catalog = open_catalog(spark, source, check_titles=False)
    links = _join_titles(catalog.genre_links, catalog, "title").filter(
        "members IS NOT NULL"
    )
    top_titles = top_k(
        links, [F.desc("members"), "anime_id"], top, by=["genre_id"]
    ).join(catalog.genres, "genre_id")
    return top_titles.select(
        "genre_name", "place", "anime_id", "title", "members", "score"
    )


def company_scorecard(spark: SparkSession, source: str) -> DataFrame:
    """Return title counts by role, active years, scores and top title for each company, even those with no credits."""
    catalog = open_catalog(spark, source, check_titles=False)
    roles = catalog.credits.groupBy("company_id", "anime_id").agg(
        F.bool_or(F.expr(IS_STUDIO)).alias("as_studio"),
        F.bool_or(F.expr(IS_PRODUCER)).alias("as_producer"),
    )
    # Bitwise NOT reverses the id order, so max_by breaks ties by the smallest id.
    top_title_order = F.expr("IF(members IS NULL, NULL, struct(members, ~anime_id))")
    company_stats = (
        _join_titles(roles, catalog, "start_date")
        .groupBy("company_id")
        .agg(
            F.count("*").alias("titles"),
            F.count_if("as_studio").alias("studio_titles"),
            F.count_if("as_producer").alias("producer_titles"),
            F.year(F.min("start_date")).alias("first_year"),
            F.year(F.max("start_date")).alias("last_year"),
            avg_score(),
            avg_log_members(),
            F.max_by("anime_id", top_title_order).alias("top_anime_id"),
        )
    )
    scorecards = catalog.companies.select("company_id", "name").join(
        company_stats, "company_id", "left"
    )
    return scorecards.fillna(0, ["titles", "studio_titles", "producer_titles"])


def studio_producer_pairs(
    spark: SparkSession, source: str, min_titles: int = 3
) -> DataFrame:
    """Return frequent studio-producer pairs with score and audience metrics for their shared titles."""
    catalog = open_catalog(spark, source, check_titles=False)
    partners = catalog.credits.filter(f"{IS_STUDIO} OR {IS_PRODUCER}").drop("role")
    credits = materialize(_join_titles(partners, catalog))
    studios = credits.filter(IS_STUDIO).selectExpr(
        "anime_id", "company_id AS studio_id", "score", "members"
    )
    pairs = frequent_pairs(
        studios,
        credits.filter(IS_PRODUCER).selectExpr("anime_id", "company_id AS producer_id"),
        group="anime_id",
        members=("studio_id", "producer_id"),
        condition="studio_id <> producer_id",
        min_groups=min_titles,
        measures=[avg_score(), avg_log_members()],
    )
    studio_title_counts = studios.groupBy("studio_id").agg(F.count("*").alias("size"))
    return lookup_join(pairs, studio_title_counts, "studio_id").selectExpr(
        "studio_id",
        "producer_id",
        "shared AS titles",
        "shared / size AS studio_share",
        "avg_score",
        "avg_log_members",
    )


def voice_actor_scorecard(spark: SparkSession, source: str) -> DataFrame:
    """Return title, character, language and main-role counts and popularity metrics per credited voice actor."""
    catalog = open_catalog(spark, source)
    appearances, castings = materialize_all(
        catalog.appearances.select(
            "anime_id", "character_id", _is_main_role().alias("is_main")
        ),
        catalog.castings.drop("language"),
    )
    matched_castings = filter_referenced_keys(castings, appearances, "character_id")
    casting_stats = matched_castings.groupBy("person_id").agg(
        F.count_distinct("character_id").alias("characters"),
        F.count_distinct(F.nullif("language_key", F.lit(""))).alias("languages"),
    )
    credits = build_voice_credits(
        appearances,
        castings.select("character_id", "person_id").distinct(),
        stored=True,
    )
    actor_titles = credits.groupBy("person_id", "anime_id").agg(
        F.bool_or("is_main").alias("is_main")
    )
    title_stats = (
        _join_titles(actor_titles, catalog)
        .groupBy("person_id")
        .agg(
            F.count("*").alias("titles"),
            F.count_if("is_main").alias("main_titles"),
            avg_score(),
            avg_log_members(),
        )
    )
    return (
        title_stats.join(casting_stats, "person_id")
        .join(catalog.voice_actors, "person_id")
        .select(
            "person_id",
            "name",
            "titles",
            "characters",
            "languages",
            "main_titles",
            "avg_score",
            "avg_log_members",
        )
    )


def dub_coverage(spark: SparkSession, source: str) -> DataFrame:
    """Return the share of titles voiced and the number of voice actors, by release year and language."""
    catalog = open_catalog(spark, source, check_titles=False)
    title_years = catalog.titles.select("anime_id", F.year("start_date").alias("year"))
    appearances, castings = materialize_all(
        lookup_join(catalog.appearances.drop("role"), title_years, "anime_id"),
        catalog.castings.filter("language <> ''"),
    )
    matched_castings = filter_referenced_keys(castings, appearances, "character_id")
    language_names = matched_castings.groupBy("language_key").agg(
        F.min("language").alias("language")
    )
    dated_appearances = appearances.filter("year IS NOT NULL")
    credits = build_voice_credits(dated_appearances, castings, stored=True)
    credit_count = (
        count_rows_per_side(dated_appearances, castings, "character_id")
        .selectExpr("coalesce(sum(lefts * rights), 0)")
        .first()[0]
    )
    dub_counts = count_distinct_per_column(
        credits,
        ["year", "language_key"],
        {"titles": "anime_id", "people": "person_id"},
        credit_count,
    )
    release_counts = title_years.groupBy("year").agg(F.count("*").alias("released"))
    return lookup_join(
        dub_counts.join(language_names, "language_key"), release_counts, "year"
    ).selectExpr(
        "year", "language", "titles", "people", "titles / released AS title_share"
    )


def casting_fanout(spark: SparkSession, source: str) -> DataFrame:
    """Report the join fan-out of recurring characters, whose voice actors are each credited on all their titles.

    A character's credit count is its title count times its casting count, so the full join is never computed.
    """
    catalog = open_catalog(spark, source)
    title_counts = catalog.appearances.groupBy("character_id").agg(
        F.count("*").alias("titles")
    )
    casting_counts = catalog.castings.groupBy("character_id").agg(
        F.count_distinct("person_id").alias("people"), F.count("*").alias("castings")
    )
    characters = materialize(
        catalog.characters.select("character_id", "name")
        .join(title_counts, "character_id")
        .join(casting_counts, "character_id")
        .selectExpr("*", "titles * castings AS credit_rows")
    )
    total_credits = characters.agg(F.sum("credit_rows")).scalar()
    return characters.filter("titles >= 2").withColumn(
        "row_share", F.try_divide("credit_rows", total_credits)
    )


def franchise_groups(spark: SparkSession, source: str) -> DataFrame:
    """Group all titles into franchises: connected components of titles linked by shared main characters."""
    catalog = open_catalog(spark, source)
    main_roles, titles = materialize_all(
        catalog.appearances.filter(_is_main_role()).select("anime_id", "character_id"),
        catalog.titles.select("anime_id", "start_date"),
    )
    # Linking a character's titles to one anchor title yields the same components as linking every pair.
    anchors = main_roles.groupBy("character_id").agg(F.min("anime_id").alias("anchor"))
    edges = lookup_join(main_roles, anchors, "character_id").selectExpr(
        "anime_id AS a", "anchor AS b"
    )
    components = connected_components(edges).withColumnRenamed("node", "anime_id")
    membership = titles.join(components, "anime_id", "left").withColumn(
        "component", F.coalesce("component", "anime_id")
    )
    franchises = membership.groupBy("component").agg(
        F.min("anime_id").alias("franchise_id"),
        F.count("*").alias("franchise_titles"),
        F.min("start_date").alias("first_start_date"),
    )
    return lookup_join(membership, franchises, "component").drop(
        "component", "start_date"
    )


def _join_titles(links: DataFrame, catalog: Catalog, *extra_columns: str) -> DataFrame:
    """Add each title's score, members and ``extra_columns`` to ``links``, dropping links to unknown titles."""
    return lookup_join(
        links,
        catalog.titles.select("anime_id", "score", "members", *extra_columns),
        "anime_id",
    )


def _is_main_role() -> Column:
    return F.equal_null(fold("role"), F.lit("main"))
