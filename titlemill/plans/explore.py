"""Exploratory statistics on audience size, returned as tables ready for plotting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from titlemill.models.moments import pairwise_correlations
from titlemill.models.trend import TrendLine
from titlemill.operators.frames import union_with_label
from titlemill.operators.joins import lookup_join
from titlemill.operators.profile import describe
from titlemill.operators.quantiles import Distribution
from titlemill.operators.ranking import add_rank
from titlemill.operators.rollup import count_members
from titlemill.plans import reports
from titlemill.plans.catalog import StoredCatalog, read_date_fixes, open_catalog
from titlemill.plans.features import (
    COUNT_COLUMNS,
    company_relation,
    build_corrected_features,
    build_feature_table,
    genre_relation,
    save_feature_export,
    apply_date_fixes,
)
from titlemill.plans.loads import open_warehouse
from titlemill.plans.measures import LOG_MEMBERS, avg_log_members
from titlemill.runtime import filesystem
from titlemill.runtime.scratch import materialize, resolve_output_folder
from titlemill.runtime.session import side_by_side, create_small_df
from titlemill.sources.csv_files import load_csv, save_csv

SUMMARY_COLUMNS = (
    "score",
    "members",
    "episodes",
    "popularity",
    *COUNT_COLUMNS,
    "year",
    "log_members",
)
CORRELATION_COLUMNS = ("score", "log_members", *COUNT_COLUMNS, "year")
BIN_HEIGHT = 0.25


def describe_features(spark: SparkSession, source: str) -> DataFrame:
    """Summarize every numeric feature: count, mean, standard deviation, exact quartiles, min and max."""
    return describe(
        materialize(
            build_corrected_features(spark, source).selectExpr(*SUMMARY_COLUMNS)
        ),
        SUMMARY_COLUMNS,
    )


def correlation_matrix(spark: SparkSession, source: str) -> DataFrame:
    """Compute pairwise-complete correlations of score, log audience size, year and the six count features."""
    return _compute_correlations(build_corrected_features(spark, source))


def popularity_box(spark: SparkSession, source: str) -> DataFrame:
    """Compute box plot statistics of log audience size across all titles."""
    return _compute_box_stats(open_catalog(spark, source).titles)


def popularity_box_by_type(spark: SparkSession, source: str) -> DataFrame:
    """Compute box plot statistics of log audience size by title type, without normalizing type values."""
    return _compute_box_stats(open_catalog(spark, source).titles, "type")


def popularity_outliers(spark: SparkSession, source: str) -> DataFrame:
    """Return audience size outliers within each title type, along with the box plot fence each one crosses."""
    titles = _add_log_members(open_catalog(spark, source).titles).filter(
        "type IS NOT NULL"
    )
    with_fences = lookup_join(
        titles, Distribution(titles, "log_members", ["type"]).fences(), "type"
    )
    return with_fences.filter(
        "log_members NOT BETWEEN fence_low AND fence_high"
    ).selectExpr(
        *titles.columns,
        "IF(log_members < fence_low, 'low', 'high') AS side",
        "IF(log_members < fence_low, fence_low, fence_high) AS fence",
    )


def popularity_by_year(spark: SparkSession, source: str) -> DataFrame:
    """Compute mean log audience size by year of first release, using corrected dates."""
    return _aggregate_by_year(
        apply_date_fixes(
            open_catalog(spark, source).titles, read_date_fixes(spark, source)
        )
    )


def popularity_scatter(
    spark: SparkSession, source: str, bin_height: float = BIN_HEIGHT
) -> DataFrame:
    """Compute 2D histograms of log audience size against genre count and against producer count."""
    catalog = open_catalog(spark, source, check_titles=False)
    relations = [genre_relation(catalog.genre_links), company_relation(catalog.credits)]
    return _bin_scatter_points(
        count_members(_add_log_members(catalog.titles), "anime_id", relations),
        bin_height,
    )


def producer_trend_line(spark: SparkSession, source: str) -> DataFrame:
    """Fit a linear regression of log audience size on producer count, with a classical 95% confidence band."""
    return TrendLine(
        _load_producer_audience(spark, source), "producer_count", "log_members"
    ).classical_band()


def bootstrap_trend_band(
    spark: SparkSession, source: str, resamples: int = 1000
) -> DataFrame:
    """Fit the producer trend line with a bootstrap 95% confidence band, which does not assume constant variance."""
    titles = materialize(_load_producer_audience(spark, source))
    return TrendLine(titles, "producer_count", "log_members").bootstrap_band(
        "anime_id", resamples
    )


def run_exploration(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    corrections: str | None = None,
) -> DataFrame:
    """Save the five reports, the exploratory tables and the feature export as CSV, and return a manifest.

    A source warehouse is not modified; raw exports are first loaded into a warehouse in ``output``. ``corrections``
    is a folder whose ``date_fixes`` replace the source's. All outputs share one warehouse snapshot and one
    feature table. The manifest lists each saved output's row count and the sum of its count column, if any.
    """
    folder = resolve_output_folder(spark, output)
    catalog = StoredCatalog(open_warehouse(spark, source, folder))
    features = materialize(
        build_feature_table(
            catalog.titles, catalog.genre_links, catalog.credits, catalog.casts
        )
    )
    fixes = materialize(read_date_fixes(spark, corrections or source))
    corrected = materialize(apply_date_fixes(features, fixes))
    with_audience = corrected.filter("members >= 0")
    table_builders = {
        "report_by_type": lambda: reports.type_report(
            reports.compute_type_totals(features)
        ),
        "report_by_genre_count": lambda: reports.build_genre_count_report(features),
        "report_by_cast_size": lambda: reports.build_cast_size_report(features),
        "report_top_studios": lambda: reports.rank_studios_by_credits(catalog),
        "report_best_studios": lambda: reports.rank_studios_by_score(catalog),
        "describe_features": lambda: describe(corrected, SUMMARY_COLUMNS),
        "popularity_box": lambda: _compute_box_stats(features),
        "popularity_box_by_type": lambda: _compute_box_stats(features, "type"),
        "popularity_by_year": lambda: _aggregate_by_year(corrected),
        "correlation_matrix": lambda: _compute_correlations(corrected),
        "popularity_scatter": lambda: _bin_scatter_points(with_audience, BIN_HEIGHT),
        "producer_trend_line": lambda: TrendLine(
            with_audience, "producer_count", "log_members"
        ).classical_band(),
        "undated_features": lambda: features.filter("start_date IS NULL"),
    }

    def save_table(name: str) -> DataFrame:
        save_csv(df := table_builders[name](), path := filesystem.join(folder, name))
        return load_csv(spark, path, df.schema)

    with side_by_side(spark) as submit:
        futures = {name: submit(save_table, name) for name in table_builders}
        futures["export_features"] = submit(
            save_feature_export, features, fixes, folder
        )
    return union_with_label(
        {
            name: _build_manifest_entry(future.result())
            for name, future in futures.items()
        },
        "output_name",
    )


def _build_manifest_entry(df: DataFrame) -> DataFrame:
    sum_exprs = [
        f"coalesce(sum({name}), 0)"
        for name in ("cnt", "n", "titles")
        if name in df.columns
    ]
    return df.selectExpr(
        "count(*) AS row_count",
        f"bigint({sum_exprs[0] if sum_exprs else 'NULL'}) AS count_total",
    )


def _compute_correlations(features: DataFrame) -> DataFrame:
    correlations = pairwise_correlations(features, CORRELATION_COLUMNS)
    return create_small_df(
        features.sparkSession,
        correlations,
        "column_a string, column_b string, n bigint, r double",
    )


def _compute_box_stats(titles: DataFrame, *group_by: str) -> DataFrame:
    return Distribution(
        _add_log_members(titles).dropna(subset=["log_members", *group_by]),
        "log_members",
        group_by,
    ).box()


def _aggregate_by_year(titles: DataFrame) -> DataFrame:
    by_year = titles.filter("year IS NOT NULL").groupBy("year")
    return add_rank(
        by_year.agg(F.count("*").alias("titles"), avg_log_members()), ["year"]
    )


def _bin_scatter_points(titles: DataFrame, bin_height: float) -> DataFrame:
    points = titles.unpivot(
        "log_members", ["genre_count", "producer_count"], "feature", "x"
    )
    y_bin = F.expr(f"int(floor(log_members / {bin_height})) AS y_bin")
    return points.groupBy("feature", "x", y_bin).agg(F.count("*").alias("titles"))


def _add_log_members(titles: DataFrame) -> DataFrame:
    columns = "anime_id", "title", "type", "members", f"{LOG_MEMBERS} AS log_members"
    return titles.filter("members >= 0").selectExpr(*columns)


def _load_producer_audience(spark: SparkSession, source: str) -> DataFrame:
    catalog = open_catalog(spark, source, check_titles=False)
    titles = count_members(
        _add_log_members(catalog.titles),
        "anime_id",
        [company_relation(catalog.credits)],
    )
    return titles.select("anime_id", "producer_count", "log_members")
