"""Approximate aggregations for catalogs where exact results are too expensive to compute."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from titlemill.operators.frames import union_with_label
from titlemill.operators.joins import lookup_join
from titlemill.operators.sketches import approximate_percentiles, heavy_hitters
from titlemill.plans.catalog import open_catalog
from titlemill.plans.schema import IS_STUDIO
from titlemill.sources.exports import (
    APPEARANCE_FEED,
    CASTING_FEED,
    CREDIT_FEED,
    ExportReader,
)

AUDIENCE_PERCENTILES = (1, 5, 25, 50, 75, 95, 99)

# HyperLogLog with 2^13 registers has a standard error of about 1.2%, and is nearly exact at low cardinality.
_SKETCH_BITS = 13


def approx_audience_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate audience size percentiles by title type."""
    titles = open_catalog(spark, source).titles.filter(
        "type IS NOT NULL AND members >= 0"
    )
    return approximate_percentiles(titles, "members", ["type"], AUDIENCE_PERCENTILES)


def approx_studio_cast(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the number of distinct voice actors each studio has worked with.

    HyperLogLog sketches of person IDs are built per character, then merged by title and by studio. Each step
    has one row per link, which avoids the row explosion of joining studios, characters and voice actors.
    """
    catalog = open_catalog(spark, source)
    sketch_agg = F.hll_sketch_agg("person_id", _SKETCH_BITS).alias("people")
    union_agg = F.hll_union_agg("people", allowDifferentLgConfigK=True).alias("people")
    character_sketches = catalog.castings.groupBy("character_id").agg(sketch_agg)
    title_sketches = (
        lookup_join(catalog.appearances, character_sketches, "character_id")
        .groupBy("anime_id")
        .agg(union_agg)
    )
    credits = lookup_join(
        catalog.credits.filter(IS_STUDIO), title_sketches, "anime_id", "left"
    )
    studios = credits.groupBy("company_id").agg(F.count("*").alias("titles"), union_agg)
    return studios.selectExpr(
        "company_id",
        "titles",
        "coalesce(hll_sketch_estimate(people), 0) AS approx_people",
    )


def approx_hot_keys(spark: SparkSession, source: str, share: float = 0.01) -> DataFrame:
    """Find hot keys in the raw link feeds, such as placeholder person IDs and very large companies."""
    exports = ExportReader(spark, source)
    ids_by_feed = {
        feed.name: exports[feed].unpivot(
            [], feed.id_columns, "column_name", "key_value"
        )
        for feed in (CREDIT_FEED, APPEARANCE_FEED, CASTING_FEED)
    }
    return heavy_hitters(
        union_with_label(ids_by_feed, "table_name"),
        "key_value",
        ["table_name", "column_name"],
        share,
    )
