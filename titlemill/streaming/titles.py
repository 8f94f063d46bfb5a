"""Streaming jobs for title listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from titlemill.models.encoding import add_indicator_columns
from titlemill.models.saving import load_linear_model, save_linear_model
from titlemill.operators.constraints import TableSpec, fields
from titlemill.operators.frames import union_all
from titlemill.operators.joins import lookup_join, filter_referenced_keys
from titlemill.operators.merge import (
    last_per_key,
    filter_matching_keys,
    filter_new_or_newer,
)
from titlemill.plans import cleaning
from titlemill.plans.dataset import Dataset
from titlemill.plans.features import COUNT_COLUMNS, FEATURES, title_features
from titlemill.plans.reports import TOTAL_EXPRS, type_report, compute_type_totals
from titlemill.plans.schema import POSITION_FIELDS, TITLES
from titlemill.runtime import filesystem
from titlemill.runtime.scratch import resolve_output_folder
from titlemill.sources.exports import TITLE_FEED
from titlemill.sources.tables import KeyedTable
from titlemill.sources.versions import VersionedFolder
from titlemill.streaming.batches import (
    MicroBatchConfig,
    read_feed_stream,
    for_each_batch,
)

CURRENT_TITLES = TableSpec(
    "current_titles", (*TITLES.fields, *POSITION_FIELDS), TITLES.keys
)
REPORTED_TITLES = TableSpec(
    "reported_titles",
    (*map(TITLES.field, ("anime_id", "type", "score", "members")), *POSITION_FIELDS),
    TITLES.keys,
)
TYPE_TOTALS = TableSpec(
    "type_totals",
    fields(
        type="string",
        cnt="bigint",
        scored="bigint",
        score_hundredths="bigint",
        counted="bigint",
        members="decimal(38)",
    ),
    keys=("type",),
)
TYPE_REPORT = TableSpec(
    "type_report",
    fields(
        place="int",
        type="string",
        cnt="bigint",
        avg_score="double",
        avg_members="double",
    ),
    keys=("place",),
)
PREDICTIONS = TableSpec(
    "predictions",
    fields(line_no="bigint", anime_id="bigint", prediction="double"),
    keys=("line_no",),
)

# Among a title's valid listings, keep the one with the latest export date, then the lowest line number.
_DEDUP_ORDER_EXPR = "struct(export_date, ~line_no AS earliness)"
_SETUP_RUN_ID = "setup"


def stream_titles(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: MicroBatchConfig = MicroBatchConfig(),
) -> DataFrame:
    """Upsert listings into the title table. Late-arriving rows never overwrite those from a newer export."""
    folder = resolve_output_folder(spark, output, "stream_titles")
    titles_table = KeyedTable(spark, folder, CURRENT_TITLES)

    def process_batch(run: str, listings: DataFrame) -> None:
        updates = _get_title_updates(cleaning.filter_accepted(listings), titles_table)
        titles_table.upsert(
            union_all([updates, cleaning.filter_rejected(listings)]), run
        )

    for_each_batch(
        [_read_title_stream(spark, source, pace)], process_batch, folder, pace
    )
    return titles_table.read().drop("line_no")


def stream_type_report(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: MicroBatchConfig = MicroBatchConfig(),
) -> DataFrame:
    """Incrementally update the report by type as titles are added or their score or type changes.

    Each batch adds its upserted listings to the running totals and retracts the listings they supersede.
    """
    folder = resolve_output_folder(spark, output, "stream_type_report")
    titles_table, totals_table, report_table = (
        KeyedTable(spark, folder, spec)
        for spec in (REPORTED_TITLES, TYPE_TOTALS, TYPE_REPORT)
    )

    def process_batch(run: str, listings: DataFrame) -> None:
        titles_table.upsert(_get_title_updates(listings, titles_table), run)
        updates = titles_table.written(run)
        superseded = filter_matching_keys(
            titles_table.read(before=run), updates, TITLES.keys
        )
        retractions = compute_type_totals(superseded).selectExpr(
            "type", *(f"-{name} AS {name}" for name in TOTAL_EXPRS)
        )
        partial_totals = union_all(
            [totals_table.read(), compute_type_totals(updates), retractions]
        )
        updated_totals = partial_totals.groupBy("type").agg(
            *(F.sum(name).alias(name) for name in TOTAL_EXPRS)
        )
        totals_table.replace(updated_totals.filter("cnt > 0"), run)
        report_table.replace(type_report(totals_table.read()), run)

    valid_listings = cleaning.filter_accepted(_read_title_stream(spark, source, pace))
    for_each_batch(
        [valid_listings.select(*REPORTED_TITLES.columns)], process_batch, folder, pace
    )
    return report_table.read()


def stream_predictions(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: MicroBatchConfig = MicroBatchConfig(),
) -> DataFrame:
    """Predict each incoming listing's log audience size from its own features and its title's stored counts.

    The first run stores the features, then trains and saves the linear model. Later runs reuse both for scoring.
    """
    folder = resolve_output_folder(spark, output, "stream_predictions")
    features_table = KeyedTable(spark, folder, FEATURES)
    predictions_table = KeyedTable(spark, folder, PREDICTIONS)
    model_folder = VersionedFolder(spark, filesystem.join(folder, "model"))
    if not model_folder.has_run(_SETUP_RUN_ID):
        features_table.replace(title_features(spark, source), _SETUP_RUN_ID)
        dataset = Dataset.of(features_table.read())
        save_linear_model(
            spark,
            dataset.least_squares.model,
            dataset.features,
            model_folder.path,
            _SETUP_RUN_ID,
        )
    model, model_features = load_linear_model(spark, model_folder.path)
    count_features = features_table.read().select("anime_id", *COUNT_COLUMNS)

    def process_batch(run: str, listings: DataFrame) -> None:
        enriched_df = lookup_join(
            listings,
            filter_referenced_keys(count_features, listings, "anime_id"),
            "anime_id",
            "left",
        )
        encoded_df = add_indicator_columns(
            enriched_df.fillna(0, COUNT_COLUMNS), "type", model_features
        )
        predictions_table.append(
            encoded_df.select(
                "line_no", "anime_id", model.prediction().alias("prediction")
            ),
            run,
        )

    complete_listings = cleaning.filter_accepted(
        _read_title_stream(spark, source, pace)
    ).dropna(subset=["score", "start_date", "type"])
    feature_stream = complete_listings.selectExpr(
        "line_no",
        "anime_id",
        "type",
        "double(score) AS score",
        "year(start_date) AS year",
    )
    for_each_batch([feature_stream], process_batch, folder, pace)
    return predictions_table.read()


def _read_title_stream(
    spark: SparkSession, source: str, pace: MicroBatchConfig
) -> DataFrame:
    return cleaning.title_rows(read_feed_stream(spark, source, TITLE_FEED, pace))


def _get_title_updates(listings: DataFrame, table: KeyedTable) -> DataFrame:
    """Deduplicate the batch by title and return the listings that are new or supersede the stored row."""
    latest_listings = last_per_key(listings, TITLES.keys, _DEDUP_ORDER_EXPR)
    return filter_new_or_newer(
        latest_listings, table.read(), TITLES.keys, _DEDUP_ORDER_EXPR
    )
