"""Job entry points for the corpus operators. Each takes a session and a source folder and reports on a whole table.

The tables are ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality, toxic), ``benchmark`` (item_id, text),
``pages`` (page_id, url) and ``embeddings`` (vec_id, embedding). Jobs that train a model hold out a fixed fold of the
documents and flag it, so their reports also show performance on unseen text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from titlemill.llm import decontamination, near_duplicates, packing, repeats, toxicity
from titlemill.llm.corpus import in_fold, read_documents, read_table
from titlemill.llm.language_id import LanguageMixture
from titlemill.llm.language_model import LanguageModel
from titlemill.llm.neighbours import VectorIndex
from titlemill.llm.token_store import TokenStore
from titlemill.llm.tokenizing import smallest_id_dtype, tokenize, resolve_tokenizer_path
from titlemill.llm.url_rules import ALLOW, BLOCK, SiteRule, classify_urls, mine_rules
from titlemill.operators.joins import lookup_join
from titlemill.runtime.scratch import resolve_output_folder

VOCABULARY_FILE = "word_bpe_49k.json"
STORE_EOS_ID = 2
PACKING_EOS_ID = 0
QUERY_INTERVAL = 50
SITE_RULES = (
    SiteRule(BLOCK, "net", "/"),
    SiteRule(ALLOW, "example.net", "/en/"),
    SiteRule(BLOCK, "example.com", "/de/"),
    SiteRule(ALLOW, "org", "/fr/"),
)


def find_near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster and flag the one to keep from each cluster."""
    return near_duplicates.find_duplicate_clusters(read_documents(spark, source))


def score_fluency(spark: SparkSession, source: str) -> DataFrame:
    """Compute each document's log10 probability under a language model trained on 90% of the documents."""
    docs = read_documents(spark, source)
    held_out = in_fold(10, 0).alias("held_out")
    model = LanguageModel.fit(docs.filter(~held_out))
    train_tokens = F.lit(model.train_tokens).cast("bigint").alias("train_tokens")
    return model.score(docs).select(
        "doc_id", held_out, "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def store_tokens(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    tokenizers: str | None = None,
) -> DataFrame:
    """Write all documents to a token store, then read it back and return each one's offset, length and checksum."""
    tokenizer_path = resolve_tokenizer_path(VOCABULARY_FILE, tokenizers)
    id_dtype = smallest_id_dtype(tokenizer_path)
    tokens = tokenize(
        read_documents(spark, source), tokenizer_path, STORE_EOS_ID, id_dtype
    )
    stored = TokenStore.write(
        tokens, resolve_output_folder(spark, output), id_dtype
    ).read()
    return stored.selectExpr(
        "doc_id",
        "start",
        "octet_length(ids) div 4 AS n_tokens",
        "crc32(ids) AS ids_crc32",
    )


def pack_documents(
    spark: SparkSession, source: str, tokenizers: str | None = None
) -> DataFrame:
    """Run ``build_packing_plan`` on all documents."""
    return build_packing_plan(read_documents(spark, source), tokenizers)


def build_packing_plan(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Assign each document piece a position in a training sequence, replacing its token ids with a checksum."""
    pieces = packing.split_into_pieces(
        tokenize(
            docs, resolve_tokenizer_path(VOCABULARY_FILE, tokenizers), PACKING_EOS_ID
        )
    )
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def find_neighbours(spark: SparkSession, source: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of each one whose id is a multiple of ``QUERY_INTERVAL``."""
    vectors = read_table(spark, source, "embeddings")
    return VectorIndex.build(vectors).search(
        vectors.filter(F.col("vec_id") % QUERY_INTERVAL == 0)
    )


def identify_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's primary language and all its ``languages``, training on 80% of the documents."""
    docs = read_documents(spark, source)
    held_out = in_fold(5, 0).alias("held_out")
    predictions = LanguageMixture.fit(docs.filter(~held_out)).identify(docs)
    return predictions.select(
        "doc_id",
        held_out,
        "lang_pred",
        "score",
        F.array_join("mixture.lang", ",").alias("languages"),
    )


def cut_repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Remove repeated passages and return each document's removed word count and a digest of the remaining text."""
    normalized_text = F.trim(F.regexp_replace("text", r"[ \t-\r]{2,}|[\t-\r]", " "))
    deduplicated = repeats.remove_repeated_spans(read_documents(spark, source))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def filter_urls(spark: SparkSession, source: str) -> DataFrame:
    """Allow or block each page using ``SITE_RULES``, falling back to rules mined from the labelled pages.

    A page is labelled by its matching site rule. Otherwise it takes the label of the document whose id ends its URL
    path, if any: block if that document is toxic or low quality.
    """
    pages = read_table(spark, source, "pages")
    path_doc_id = (
        F.regexp_extract("path", r"/(\d+)(\.\w+|/)?$", 1)
        .try_cast("bigint")
        .alias("doc_id")
    )
    classified = classify_urls(pages, SITE_RULES).select(
        "url", "rule", "verdict", path_doc_id
    )
    labels = (
        read_table(spark, source, "labels")
        .groupBy("doc_id")
        .agg(F.expr("max(toxic = 1 OR quality = 0) AS bad"))
    )
    verdict = (
        F.when(F.isnotnull("rule"), F.col("verdict"))
        .when(F.col("bad"), BLOCK)
        .when(~F.col("bad"), ALLOW)
    )
    examples = lookup_join(classified, labels, "doc_id", "left").select(
        "url", verdict.alias("verdict")
    )
    return classify_urls(pages, SITE_RULES, mine_rules(examples)).drop("url")


def score_toxicity(spark: SparkSession, source: str) -> DataFrame:
    """Score each document with the model from ``train_toxicity_model`` and flag scores at or above the threshold."""
    docs = read_documents(spark, source)
    scored = train_toxicity_model(docs, read_table(spark, source, "labels")).score(docs)
    predicted = (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", in_fold(4, 2).alias("held_out"), "score", predicted)


def train_toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """Train a toxicity model on 75% of the labels."""
    return toxicity.ToxicityModel.fit(docs, labels.filter(~in_fold(4, 2)))


def find_benchmark_leaks(spark: SparkSession, source: str) -> DataFrame:
    """Flag documents that contain a benchmark passage, allowing some word substitutions."""
    return decontamination.flag_contamination(
        read_documents(spark, source), read_table(spark, source, "benchmark")
    )


_JOBS = (
    score_toxicity,
    identify_languages,
    score_fluency,
    filter_urls,
    find_near_duplicates,
    cut_repeated_passages,
    find_benchmark_leaks,
    find_neighbours,
    pack_documents,
    store_tokens,
)

JOBS = {job.__name__: job for job in _JOBS}
