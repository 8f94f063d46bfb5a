"""Point-in-time features for the historical performance of a title's studios, producers and cast."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from titlemill.operators.frames import union_all
from titlemill.operators.joins import lookup_join
from titlemill.plans.catalog import open_catalog
from titlemill.plans.measures import LOG_MEMBERS
from titlemill.plans.schema import IS_PRODUCER, IS_STUDIO
from titlemill.runtime.scratch import materialize


def track_record_features(spark: SparkSession, source: str) -> DataFrame:
    """Compute the historical performance of each title's studios, producers and voice cast.

    A contributor's track record is the mean log audience of its titles in the same role with a strictly earlier
    start date. For each role, the features are the number of contributors with a track record and the mean of those
    track records. The audiences of the title itself and of later titles are excluded to prevent target leakage.

    The window runs over daily aggregates rather than titles, so even the most prolific contributor's partition is
    bounded by the number of distinct release dates.
    """
    catalog = open_catalog(spark, source, check_titles=False)
    titles = materialize(
        catalog.titles.selectExpr(
            "anime_id", "start_date", f"{LOG_MEMBERS} AS audience"
        )
    )
    role_links = {
        ("known_studios", "studio_record"): catalog.credits.filter(IS_STUDIO).select(
            "anime_id", "company_id"
        ),
        ("known_producers", "producer_record"): catalog.credits.filter(
            IS_PRODUCER
        ).select("anime_id", "company_id"),
        ("known_cast", "cast_record"): catalog.casts.select(
            "anime_id", "person_id"
        ).distinct(),
    }
    contributors = union_all(
        links.toDF("anime_id", "member").withColumn("team", F.lit(role_id))
        for role_id, links in enumerate(role_links.values())
    )
    credits = materialize(
        lookup_join(contributors, titles.filter("start_date IS NOT NULL"), "anime_id")
    )

    daily_keys = ["team", "member", "start_date"]
    daily_totals = credits.groupBy(*daily_keys).agg(
        F.sum("audience").alias("total"), F.count("audience").alias("titles")
    )
    prior_window = (
        Window.partitionBy("team", "member")
        .orderBy("start_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    track_records = daily_totals.select(
        *daily_keys,
        F.try_divide(
            F.sum("total").over(prior_window), F.sum("titles").over(prior_window)
        ).alias("record"),
    )

    aggregations = []
    for role_id, (count_col, mean_col) in enumerate(role_links):
        role_track_record = F.when(F.col("team") == role_id, F.col("record"))
        aggregations += [
            F.count(role_track_record).alias(count_col),
            F.avg(role_track_record).alias(mean_col),
        ]
    features = (
        lookup_join(credits, track_records, daily_keys)
        .groupBy("anime_id")
        .agg(*aggregations)
    )
    return (
        titles.select("anime_id")
        .join(features, "anime_id", "left")
        .fillna(0, [count_col for count_col, _ in role_links])
    )
