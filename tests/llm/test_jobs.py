"""End-to-end tests of the LLM jobs on sample and empty tables."""

import zlib
from concurrent.futures import ThreadPoolExecutor

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.llm import test_neighbours
from tests.support import assert_same_rows
from titlemill.llm import jobs
from titlemill.llm.statements import load_sql
from titlemill.llm.tokenizing import resolve_tokenizer_path

TABLES = "documents", "labels", "benchmark", "pages", "embeddings"


def run_all_jobs(spark, input_dir):
    def run_job(job):
        return job(spark.newSession(), str(input_dir)).toArrow()

    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run_job, job) for name, job in jobs.JOBS.items()}


def rows(table, *columns):
    return list(
        zip(*(table[name].to_pylist() for name in columns or table.column_names))
    )


@pytest.fixture(scope="module")
def tables(sample_data):
    return {
        name: pq.read_table(sample_data / "sf0.01" / f"{name}.parquet")
        for name in TABLES
    }


@pytest.fixture(scope="module")
def result(spark, sample_data):
    futures = run_all_jobs(spark, sample_data / "sf0.01")
    return lambda name: futures[name].result()


@pytest.fixture(scope="module")
def ids(tables):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(jobs.VOCABULARY_FILE))
    texts = sorted(rows(tables["documents"], "doc_id", "text"))
    return {
        doc_id: tokenizer.encode(text or "", add_special_tokens=False).ids
        for doc_id, text in texts
    }


def test_empty_input_returns_empty_output_with_same_column_types(
    spark, tables, result, tmp_path
):
    for name, table in tables.items():
        pq.write_table(table.slice(0, 0), tmp_path / f"{name}.parquet")
    for name, future in run_all_jobs(spark, tmp_path).items():
        assert (len(future.result()), future.result().schema.types) == (
            0,
            result(name).schema.types,
        )


def test_substring_dedup_matches_reference_sql(tables, result):
    expected = (
        duckdb.connect()
        .register("documents", tables["documents"])
        .sql(load_sql("words_left_by_repeats"))
    )
    assert result("cut_repeated_passages").column_names == expected.columns
    assert_same_rows(rows(result("cut_repeated_passages")), expected)


def test_unigram_scores_match_reference_sql_and_model_beats_baseline(tables, result):
    held_out = [
        zlib.crc32(str(doc_id).encode()) % 10 == 0
        for doc_id in tables["documents"]["doc_id"].to_pylist()
    ]
    docs_with_split = tables["documents"].append_column("held_out", pa.array(held_out))
    expected = (
        duckdb.connect()
        .register("documents", docs_with_split)
        .sql(load_sql("unigram_scores"))
    )
    assert_same_rows(rows(result("score_fluency"), *expected.columns), expected)
    held_out_scores = result("score_fluency").to_pandas().query("held_out")
    assert (
        held_out_scores.score - held_out_scores.base_score
    ).sum() / held_out_scores.n_tokens.sum() > 0.1


def test_stored_tokens_match_tokenizer_output(ids, result):
    offsets = np.cumsum([0, *(len(tokens) + 1 for tokens in ids.values())]).tolist()
    checksums = [zlib.crc32(np.array([*tokens, 2], "<u4")) for tokens in ids.values()]
    assert_same_rows(
        rows(result("store_tokens")),
        zip(ids, offsets, np.diff(offsets).tolist(), checksums),
    )


def test_packing_is_within_one_percent_of_optimal(ids, result):
    chunks = {
        (n, i): [*tokens, 0][i : i + 2048]
        for n, tokens in ids.items()
        for i in range(0, len(tokens) + 1, 2048)
    }
    expected = [
        (*key, len(tokens), zlib.crc32(np.array(tokens, "<u4")))
        for key, tokens in chunks.items()
    ]
    assert_same_rows(
        rows(result("pack_documents"), "doc_id", "start", "length", "ids_crc32"),
        expected,
    )
    sequence_lengths = (
        result("pack_documents").to_pandas().groupby("sequence_id").length.sum()
    )
    assert (
        sequence_lengths.max() <= 2048
        and len(sequence_lengths) <= 1.01 * sequence_lengths.sum() / 2048
    )


def test_nearest_neighbour_recall_is_at_least_90_percent(tables, result):
    vectors = np.array(
        [
            vector
            for _, vector in sorted(rows(tables["embeddings"], "vec_id", "embedding"))
        ]
    )
    exact = {
        (row[0], row[2])
        for row in test_neighbours.brute_force_neighbours(
            vectors, range(0, len(vectors), 50)
        )
    }
    actual = rows(result("find_neighbours"), "query_id", "vec_id")
    assert len(actual) == len(exact) and len(exact.intersection(actual)) >= 0.9 * len(
        exact
    )


def test_held_out_language_accuracy_and_toxicity_f1_meet_thresholds(tables, result):
    languages = (
        result("identify_languages")
        .to_pandas()
        .merge(tables["documents"].to_pandas())
        .query("held_out")
    )
    assert (languages.lang_pred == languages.lang).mean() > 0.98
    toxicity = (
        result("score_toxicity")
        .to_pandas()
        .merge(tables["labels"].to_pandas())
        .query("held_out")
    )
    assert (
        2
        * (toxicity.predicted & toxicity.toxic).sum()
        / (toxicity.predicted + toxicity.toxic).sum()
        > 0.7
    )


def test_clusters_duplicates_and_flags_verbatim_benchmark_items(tables, result):
    docs = tables["documents"].to_pandas()
    clusters = result("find_near_duplicates").to_pandas().merge(docs)
    assert (
        len(clusters) == len(docs)
        and clusters.kept.sum() == clusters.class_id.nunique() < docs.text.nunique()
    )
    assert clusters.groupby("text").class_id.nunique().max() == 1
    leaks = result("find_benchmark_leaks").to_pandas().merge(docs)
    items = tables["benchmark"]["text"].to_pylist()
    has_item = leaks.text.map(lambda text: any(item in text for item in items))
    assert (
        has_item.any()
        and leaks.contaminated[has_item].all()
        and leaks.contaminated[~has_item].mean() < 0.02
    )


def test_url_filter_allows_or_blocks_every_page(tables, result):
    assert_same_rows(
        rows(result("filter_urls"), "page_id"), rows(tables["pages"], "page_id")
    )
    assert set(result("filter_urls")["verdict"].to_pylist()) == {"allow", "block"}
