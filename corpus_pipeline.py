"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the directory containing the other tables. All but
the last preserve the input columns. Rows with a null or duplicate id are processed like any other document, null text
is treated as an empty string, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from titlemill.llm.corpus import read_documents, read_table
from titlemill.llm.decontamination import drop_contaminated
from titlemill.llm.jobs import build_packing_plan, train_toxicity_model
from titlemill.llm.near_duplicates import deduplicate_documents
from titlemill.llm.repeats import deduplicate_substrings
from titlemill.runtime.scratch import resolve_output_folder, scratch_scope
from titlemill.sources.parquet_files import save_parquet


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on ``docs`` and the ``labels`` table, then drop the documents it flags."""
    return train_toxicity_model(
        docs, read_table(spark, sf_dir, "labels")
    ).without_toxic(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates."""
    return deduplicate_documents(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all occurrences of repeated passages of 35+ words, drop emptied documents, and recompute ``n_chars``."""
    deduped_df = deduplicate_substrings(docs)
    if "n_chars" not in deduped_df.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", F.length("text").cast(deduped_df.schema["n_chars"].dataType)
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk to a position in a sequence of at most 2048 tokens."""
    return build_packing_plan(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table. Each stage's result is written under ``output`` and read back."""
    df = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        stage_dir = resolve_output_folder(spark, output, name)
        with scratch_scope():
            df = save_parquet(stage(spark, df, sf_dir), stage_dir)
    return df
