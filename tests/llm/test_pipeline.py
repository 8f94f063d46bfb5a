import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.samples import (
    make_documents,
    edge_case_rows,
    random_text,
    replace_words,
    with_conflicting_columns,
    words,
)
from tests.support import assert_same_rows
from titlemill.llm.jobs import build_packing_plan
from titlemill.runtime.session import create_small_df
from titlemill.sources.versions import VersionedFolder

BENCHMARK_ITEM = random_text("item", 30)
REPEATED_PASSAGE = random_text("passage", 60)


def table(spark, rows):
    metadata_columns = {
        "lang": F.lit(None).cast("string"),
        "n_chars": F.length("text").cast("bigint"),
    }
    return with_conflicting_columns(
        make_documents(spark, rows).withColumns(metadata_columns)
    )


def write_tables(spark, folder, rows, labels):
    table(spark, rows).write.parquet(f"{folder}/documents.parquet")
    create_small_df(spark, labels, "doc_id bigint, toxic int").write.parquet(
        f"{folder}/labels.parquet"
    )
    create_small_df(
        spark, [(1, BENCHMARK_ITEM)], "item_id bigint, text string"
    ).write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_each_stage_removes_only_targeted_content(spark, tmp_path):
    clean = [(i, random_text(i, 80) + "\n") for i in range(60)] + [
        (200, random_text("copied", 200))
    ]
    # "zorblat" is a synthetic insult used for this test.
    toxic = [(100 + i, f"{random_text(-i - 1, 50)} zorblat") for i in range(20)]
    duplicates = [
        (201, random_text("copied", 200)),
        (202, replace_words(words("copied", 200), [90], 0)),
    ]
    overlapping = [
        (300 + i, f"{REPEATED_PASSAGE} {random_text(300 + i, 90)}") for i in range(3)
    ]
    contaminated = [
        (
            400,
            f"{random_text(400, 50)} {replace_words(BENCHMARK_ITEM.split(), [7, 15, 22], 0)}",
        )
    ]
    edge_cases = edge_case_rows()
    distinct_edge_cases = [edge_cases[0], *edge_cases[3:6], *edge_cases[7:10]]
    labels = [(i, 0) for i in range(40)] + [(100 + i, 1) for i in range(12)]
    source = write_tables(
        spark,
        tmp_path,
        clean + toxic + duplicates + overlapping + contaminated + edge_cases,
        labels,
    )

    packed = corpus_pipeline.run(spark, source, str(tmp_path / "out"))
    trimmed = [
        (doc_id, text.removeprefix(f"{REPEATED_PASSAGE} "))
        for doc_id, text in overlapping
    ]
    expected = {
        "toxicity": clean + duplicates + overlapping + contaminated + edge_cases,
        "near_dedup": clean + overlapping + contaminated + distinct_edge_cases,
        "substring_dedup": clean + trimmed + contaminated + distinct_edge_cases,
        "decontamination": clean + trimmed + distinct_edge_cases,
    }
    for stage, rows in expected.items():
        stage_df = spark.read.parquet(
            VersionedFolder(spark, str(tmp_path / "out" / stage)).latest()
        )
        assert stage_df.dtypes == table(spark, rows).dtypes
        assert_same_rows(stage_df, table(spark, rows))
    assert_same_rows(packed, build_packing_plan(stage_df))


@pytest.mark.parametrize("rows", [[], [(None, None)]], ids=["no row", "only nulls"])
def test_handles_empty_and_all_null_input(spark, tmp_path, rows):
    packed = corpus_pipeline.run(spark, write_tables(spark, tmp_path, rows, rows))
    assert_same_rows(packed.select("doc_id", "length"), [(None, 1)] * len(rows))
