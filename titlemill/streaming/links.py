"""Streaming jobs for link records, which may arrive before or after the records they reference."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from titlemill.operators.constraints import TableSpec, fields
from titlemill.operators.dictionary import build_new_entries
from titlemill.operators.frames import union_with_label, union_all
from titlemill.operators.joins import (
    flag_known_keys,
    lookup_join,
    filter_known_keys,
    filter_referenced_keys,
)
from titlemill.operators.merge import first_per_key, filter_new_or_newer
from titlemill.plans import cleaning, schema
from titlemill.plans.loads import load_companies
from titlemill.runtime.scratch import materialize, resolve_output_folder
from titlemill.runtime.session import side_by_side
from titlemill.sources.exports import (
    APPEARANCE_FEED,
    CASTING_FEED,
    CREDIT_FEED,
    GENRE_FEED,
    TITLE_FEED,
)
from titlemill.sources.tables import KeyedTable
from titlemill.streaming.batches import (
    MicroBatchConfig,
    read_feed_stream,
    for_each_batch,
)

ARRIVED_TITLES = TableSpec(
    "arrived_titles", fields(anime_id="bigint"), keys=("anime_id",)
)
STORED_CREDITS = replace(
    schema.CREDITS, fields=(*schema.CREDITS.fields, *fields(line_no="bigint"))
)
HELD_CREDITS = TableSpec(
    "held_credits",
    (*STORED_CREDITS.fields, *fields(status="string")),
    STORED_CREDITS.keys,
)

ARRIVED_APPEARANCES = TableSpec(
    "arrived_appearances",
    fields(anime_id="bigint", character_id="bigint"),
    keys=("anime_id", "character_id"),
)
ARRIVED_VOICES = TableSpec(
    "arrived_voices",
    fields(character_id="bigint", person_id="bigint", is_japanese="boolean"),
    keys=("character_id", "person_id"),
)
CAST_CREDITS = TableSpec(
    "cast_credits",
    (*fields(anime_id="bigint"), *ARRIVED_VOICES.fields),
    keys=("anime_id", *ARRIVED_VOICES.keys),
)

SEEN_RECORDS = TableSpec(
    "seen_records",
    fields(
        table_name="string", export_date="date", line_no="bigint", incomplete="boolean"
    ),
    keys=("table_name", "line_no"),
)
_INTAKE_COUNT_COLUMNS = (
    "received_rows",
    "records",
    "resent_rows",
    "incomplete_records",
)
INTAKE_AUDIT = TableSpec(
    "intake_audit",
    fields(
        table_name="string",
        export_date="date",
        **dict.fromkeys(_INTAKE_COUNT_COLUMNS, "bigint"),
    ),
    keys=("table_name", "export_date"),
)


def stream_genres(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: MicroBatchConfig = MicroBatchConfig(),
) -> DataFrame:
    """Incrementally update the genre dictionary and its title links, and return the title count per genre.

    Genre IDs are stable, but a genre's name is updated when a lexicographically smaller spelling arrives.
    """
    folder = resolve_output_folder(spark, output, "stream_genres")
    genres_table = KeyedTable(spark, folder, schema.GENRES)
    links_table = KeyedTable(spark, folder, schema.GENRE_LINKS)

    def process_batch(run: str, labels: DataFrame) -> None:
        name_variants = labels.select("genre_key", "genre_name").distinct()
        existing_genres = genres_table.read()
        min_names = name_variants.groupBy("genre_key").agg(
            F.min("genre_name").alias("smallest")
        )
        renamed_genres = existing_genres.join(min_names, "genre_key").filter(
            "smallest < genre_name"
        )
        updates = [
            build_new_entries(
                name_variants, existing_genres, "genre_key", "genre_name", "genre_id"
            ),
            renamed_genres.selectExpr(
                "genre_id", "smallest AS genre_name", "genre_key"
            ),
        ]
        genres_table.upsert(union_all(updates), run)
        links_with_ids = lookup_join(
            labels.drop("genre_name").distinct(), genres_table.read(), "genre_key"
        )
        links_table.insert_new(
            links_with_ids.select("anime_id", "genre_id"), run, few=True
        )

    genre_stream = (
        read_feed_stream(spark, source, GENRE_FEED, pace)
        .filter("anime_id IS NOT NULL")
        .drop("export_date")
    )
    for_each_batch([cleaning.genre_labels(genre_stream)], process_batch, folder, pace)
    title_counts = (
        links_table.read().groupBy("genre_id").agg(F.count("*").alias("titles"))
    )
    return (
        genres_table.read()
        .join(title_counts, "genre_id")
        .select("genre_name", "genre_id", "titles")
    )


def stream_credits(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: MicroBatchConfig = MicroBatchConfig(),
) -> DataFrame:
    """Load company credits, buffering each until its title arrives, and return every credit's status.

    Companies are loaded only on the first run. Credits for unknown companies are held indefinitely.
    """
    folder = resolve_output_folder(spark, output, "stream_credits")
    companies_table, titles_table, credits_table, held_table = (
        KeyedTable(spark, folder, spec)
        for spec in (schema.COMPANIES, ARRIVED_TITLES, STORED_CREDITS, HELD_CREDITS)
    )
    if not companies_table.runs():
        load_companies(spark, source, folder)
    keys = STORED_CREDITS.keys

    def process_batch(
        run: str, title_ids: DataFrame, incoming_credits: DataFrame
    ) -> None:
        titles_table.insert_new(title_ids.distinct(), run, few=True)
        released_credits = filter_known_keys(
            held_table.read(before=run).filter("status = 'waiting'"),
            titles_table.written(run),
            "anime_id",
        )
        credits = first_per_key(
            union_all([incoming_credits, released_credits]).select(
                *STORED_CREDITS.columns
            ),
            keys,
            "line_no",
        )
        credits = materialize(
            _add_credit_status(credits, companies_table.keys(), titles_table.keys())
        )

        # Commit credits before marking them as released, so a failure between the two writes loses no data.
        matched_credits = credits.filter("status = 'stored'").drop("status")
        unmatched_credits = credits.filter("status <> 'stored'")
        credits_table.upsert(
            filter_new_or_newer(
                matched_credits, credits_table.read(), keys, "~line_no"
            ),
            run,
        )
        held_updates = filter_new_or_newer(
            unmatched_credits, held_table.read(), keys, "~line_no"
        )
        held_table.upsert(
            union_all(
                [held_updates, released_credits.withColumn("status", F.lit("released"))]
            ),
            run,
        )

    streams = [
        cleaning.filter_accepted(
            cleaning.title_rows(read_feed_stream(spark, source, TITLE_FEED, pace))
        ).select("anime_id"),
        cleaning.filter_accepted(
            cleaning.clean_credits(read_feed_stream(spark, source, CREDIT_FEED, pace))
        ),
    ]
    for_each_batch(streams, process_batch, folder, pace)
    credits = union_all(
        [credits_table.read().withColumn("status", F.lit("stored")), held_table.read()]
    )
    return credits.filter("status <> 'released'").select(
        "anime_id", "company_id", "role", "status"
    )


def stream_castings(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: MicroBatchConfig = MicroBatchConfig(),
) -> DataFrame:
    """Join character appearances and voice castings into title credits, regardless of arrival order.

    Each batch joins its new appearances to all castings, and its new or updated castings to earlier appearances.
    """
    folder = resolve_output_folder(spark, output, "stream_castings")
    appearances_table, voices_table, credits_table = (
        KeyedTable(spark, folder, spec)
        for spec in (ARRIVED_APPEARANCES, ARRIVED_VOICES, CAST_CREDITS)
    )

    def process_batch(run: str, appearances: DataFrame, castings: DataFrame) -> None:
        voice_updates = filter_new_or_newer(
            cleaning.aggregate_castings(castings),
            voices_table.read(),
            ARRIVED_VOICES.keys,
            "is_japanese",
        )
        with side_by_side(spark) as submit:
            submit(voices_table.upsert, voice_updates, run)
            appearances_table.insert_new(appearances.distinct(), run, few=True)
        new_appearances = appearances_table.written(run)
        new_voices = voices_table.written(run)
        credit_updates = [
            cleaning.build_voice_credits(
                new_appearances,
                filter_referenced_keys(
                    voices_table.read(), new_appearances, "character_id"
                ),
            ),
            cleaning.build_voice_credits(
                filter_referenced_keys(
                    appearances_table.read(before=run), new_voices, "character_id"
                ),
                new_voices,
            ),
        ]
        credits_table.upsert(union_all(credit_updates), run)

    casting_stream = cleaning.filter_accepted(
        cleaning.clean_castings(read_feed_stream(spark, source, CASTING_FEED, pace))
    )
    streams = [
        read_feed_stream(spark, source, APPEARANCE_FEED, pace)
        .select(*ARRIVED_APPEARANCES.keys)
        .dropna(),
        casting_stream.select(*cleaning.CASTING_KEYS),
    ]
    for_each_batch(streams, process_batch, folder, pace)
    return credits_table.read()


def stream_intake_audit(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: MicroBatchConfig = MicroBatchConfig(),
) -> DataFrame:
    """Maintain counts of received, distinct, duplicate and incomplete link records per feed and export date."""
    folder = resolve_output_folder(spark, output, "stream_intake_audit")
    seen_table = KeyedTable(spark, folder, SEEN_RECORDS)
    audit_table = KeyedTable(spark, folder, INTAKE_AUDIT)

    def process_batch(run: str, batch_df: DataFrame) -> None:
        seen_table.insert_new(batch_df.distinct(), run, few=True)
        # Count every row as a duplicate, then subtract one for each new record.
        partial_counts = union_all(
            [
                audit_table.read(),
                batch_df.selectExpr(
                    *INTAKE_AUDIT.keys, "1L AS received_rows", "1L AS resent_rows"
                ),
                seen_table.written(run).selectExpr(
                    *INTAKE_AUDIT.keys,
                    "1L AS records",
                    "-1L AS resent_rows",
                    "bigint(incomplete) AS incomplete_records",
                ),
            ]
        )
        sum_exprs = [
            F.expr(f"coalesce(sum({name}), 0) AS {name}")
            for name in _INTAKE_COUNT_COLUMNS
        ]
        audit_table.replace(
            partial_counts.groupBy(*INTAKE_AUDIT.keys).agg(*sum_exprs), run
        )

    feed_streams = {
        CREDIT_FEED.name: cleaning.clean_credits(
            read_feed_stream(spark, source, CREDIT_FEED, pace)
        ),
        APPEARANCE_FEED.name: cleaning.clean_appearances(
            read_feed_stream(spark, source, APPEARANCE_FEED, pace)
        ),
        CASTING_FEED.name: cleaning.clean_castings(
            read_feed_stream(spark, source, CASTING_FEED, pace)
        ),
    }
    record_stream = union_with_label(feed_streams, "table_name").selectExpr(
        "table_name", "export_date", "line_no", f"{cleaning.IS_REJECTED} AS incomplete"
    )
    for_each_batch([record_stream], process_batch, folder, pace)
    return audit_table.read()


def _add_credit_status(
    credits: DataFrame, companies: DataFrame, titles: DataFrame
) -> DataFrame:
    flagged = flag_known_keys(
        credits,
        filter_referenced_keys(companies, credits, "company_id"),
        "company_id",
        "has_company",
    )
    flagged = flag_known_keys(
        flagged,
        filter_referenced_keys(titles, credits, "anime_id"),
        "anime_id",
        "has_title",
    )
    status_expr = "CASE WHEN NOT has_company THEN 'unknown_company' WHEN has_title THEN 'stored' ELSE 'waiting' END"
    return flagged.selectExpr(*credits.columns, f"{status_expr} AS status")
