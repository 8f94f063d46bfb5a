"""Standard reports: score and audience by type, genre count and cast size, plus studio rankings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from titlemill.functions.binning import bucketize
from titlemill.functions.text import fold
from titlemill.operators.joins import lookup_join
from titlemill.operators.ranking import add_row_numbers, top_k, add_rank
from titlemill.operators.rollup import count_members
from titlemill.plans.catalog import Catalog, open_catalog
from titlemill.plans.features import genre_relation, voice_actor_relation
from titlemill.plans.measures import avg_score
from titlemill.plans.schema import IS_STUDIO

CAST_SIZE_EDGES = (5, 10, 20)
CAST_SIZE_LABELS = ("<5", "5-9", "10-19", "20+")
NUM_BUSIEST_STUDIOS = 10
NUM_BEST_STUDIOS = 15
MIN_CREDITS = 10

# Additive aggregates for mean score and mean audience. Unlike means, they can be added and subtracted incrementally.
TOTAL_EXPRS = {
    "cnt": "1",
    "scored": "int(score IS NOT NULL)",
    "score_hundredths": "coalesce(bigint(score * 100), 0)",
    "counted": "int(members IS NOT NULL)",
    "members": "coalesce(CAST(members AS DECIMAL(28, 0)), 0)",
}
_AVG_SCORE_EXPR = "sum(score_hundredths) / nullif(100 * sum(scored), 0) AS avg_score"


def report_by_type(spark: SparkSession, source: str) -> DataFrame:
    """Report title count, mean score and mean audience per title type, ranked by descending count."""
    return type_report(compute_type_totals(open_catalog(spark, source).titles))


def report_by_genre_count(spark: SparkSession, source: str) -> DataFrame:
    """Report mean score and audience by genre count for titles with a score."""
    catalog = open_catalog(spark, source, check_titles=False)
    relations = [genre_relation(catalog.genre_links)]
    return build_genre_count_report(
        count_members(_filter_scored(catalog.titles), "anime_id", relations)
    )


def report_by_cast_size(spark: SparkSession, source: str) -> DataFrame:
    """Report mean score and audience by voice cast size for titles with a score."""
    catalog = open_catalog(spark, source, check_titles=False)
    return build_cast_size_report(
        count_members(
            _filter_scored(catalog.titles),
            "anime_id",
            [voice_actor_relation(catalog.casts)],
        )
    )


def report_top_studios(
    spark: SparkSession, source: str, top: int = NUM_BUSIEST_STUDIOS
) -> DataFrame:
    """Report the studios with the most credits. Companies with the same name are grouped together."""
    return rank_studios_by_credits(open_catalog(spark, source), top)


def report_best_studios(
    spark: SparkSession,
    source: str,
    top: int = NUM_BEST_STUDIOS,
    min_credits: int = MIN_CREDITS,
) -> DataFrame:
    """Report the highest-rated studios with at least ``min_credits`` scored credits, grouping companies by name."""
    return rank_studios_by_score(
        open_catalog(spark, source, check_titles=False), top, min_credits
    )


def build_genre_count_report(features_df: DataFrame) -> DataFrame:
    return add_rank(_summarize_titles(features_df, "genre_count"), ["genre_count"])


def build_cast_size_report(features_df: DataFrame) -> DataFrame:
    bucket = bucketize("voice_actor_count", CAST_SIZE_EDGES, CAST_SIZE_LABELS).alias(
        "va_bucket"
    )
    return add_rank(
        _summarize_titles(features_df, bucket), [F.desc("cnt"), "va_bucket"]
    )


def rank_studios_by_credits(
    catalog: Catalog, top: int = NUM_BUSIEST_STUDIOS
) -> DataFrame:
    company_totals_df = (
        catalog.credits.filter(IS_STUDIO)
        .groupBy("company_id")
        .agg(F.count("*").alias("cnt"))
    )
    studios_df = _merge_spelling_variants(
        company_totals_df.join(catalog.companies, "company_id"), "name"
    )
    return top_k(studios_df, [F.desc("cnt"), F.asc_nulls_last("name")], top)


def rank_studios_by_score(
    catalog: Catalog, top: int = NUM_BEST_STUDIOS, min_credits: int = MIN_CREDITS
) -> DataFrame:
    credits_df = lookup_join(
        catalog.credits.filter(IS_STUDIO), _filter_scored(catalog.titles), "anime_id"
    )
    company_totals_df = _aggregate_totals(credits_df, "company_id")
    studios_df = _merge_spelling_variants(
        company_totals_df.join(catalog.companies, "company_id"), "name", _AVG_SCORE_EXPR
    )
    return top_k(
        studios_df.filter(f"cnt >= {min_credits}"),
        [F.desc("avg_score"), F.asc_nulls_last("name")],
        top,
    )


def compute_type_totals(titles_df: DataFrame) -> DataFrame:
    """Sum ``TOTAL_EXPRS`` by exact ``type`` value, without merging spelling variants."""
    return _aggregate_totals(titles_df, "type")


def type_report(totals_df: DataFrame) -> DataFrame:
    """Build the type report from ``compute_type_totals`` output. Types are free text, so cardinality is unbounded."""
    avg_members_expr = "double(sum(members)) / nullif(sum(counted), 0) AS avg_members"
    types_df = _merge_spelling_variants(
        totals_df, "type", _AVG_SCORE_EXPR, avg_members_expr
    )
    ranked_df = add_row_numbers(
        types_df, [F.desc("cnt"), F.asc_nulls_last("type")], "place"
    )
    return ranked_df.selectExpr("int(place) AS place", *types_df.columns)


def _filter_scored(titles_df: DataFrame) -> DataFrame:
    return titles_df.filter("score IS NOT NULL").select("anime_id", "score", "members")


def _summarize_titles(titles_df: DataFrame, group_col: Column | str) -> DataFrame:
    scored_df = titles_df.filter("score IS NOT NULL")
    return scored_df.groupBy(group_col).agg(
        F.count("*").alias("cnt"), avg_score(), F.avg("members").alias("avg_members")
    )


def _aggregate_totals(titles_df: DataFrame, group_col: str) -> DataFrame:
    return titles_df.groupBy(group_col).agg(
        *(F.sum(F.expr(expr)).alias(name) for name, expr in TOTAL_EXPRS.items())
    )


def _merge_spelling_variants(
    totals_df: DataFrame, text_col: str, *metric_exprs: str
) -> DataFrame:
    """Aggregate by ``text_col``, ignoring case and accents, and label each group with its minimum value."""
    agg_cols = map(
        F.expr, [f"min({text_col}) AS {text_col}", "sum(cnt) AS cnt", *metric_exprs]
    )
    return (
        totals_df.groupBy(fold(text_col).alias("folded")).agg(*agg_cols).drop("folded")
    )
