"""The corpus jobs over a folder of Parquet tables, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm import (
    contamination,
    language,
    licenses,
    main_text,
    mixing,
    repeated_spans,
    search,
    similar_documents,
    token_counts,
    url_reputation,
)

#: Addresses that are allowed or blocked by hand.
URL_RULES = [
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def repeated_span_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document once passages seen earlier are cut."""
    cut = repeated_spans.remove_repeated_spans(_table(spark, folder, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus with small sources lifted, each document repeated by chance."""
    docs = _table(spark, folder, "documents")
    return mixing.mix_sources(docs, mixing.source_rates(docs), seed=17)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document stands in the benchmark."""
    report = contamination.contamination_report(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return report.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated",
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from four in five of the labelled ones.

    The other fifth (by a checksum of the id) is never learned from and shows
    how well the predictions hold.
    """
    docs = _table(spark, folder, "documents")
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5
    model = language.fit_language_model(docs.where(fold != 0))
    found = language.identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", F.coalesce(fold == 0, F.lit(False)).alias("held_out"), "lang_pred", "score")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that share nearly all their four-word shingles, as groups."""
    return similar_documents.similar_groups(_table(spark, folder, "documents"), n=4, percent=85)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The number of word pieces of each document.

    The vocabulary is a file in the folder that TOKENIZER_DIR names.
    """
    pieces = token_counts.read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return token_counts.count_tokens(_table(spark, folder, "documents").select("doc_id", "text"), pieces).drop("text")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page may be used, by rule or by the reputation of its host.

    The outcome of a page is the toxicity label of the document of its number.
    """
    outcomes = _table(spark, folder, "labels").select(F.col("doc_id").alias("page_id"), (F.col("toxic") == 1).alias("bad"))
    judged = url_reputation.judge_urls(_table(spark, folder, "pages").select("page_id", "url"), outcomes, URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict", "bad_share")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each web page."""
    found = main_text.extract_main_text(_table(spark, folder, "pages"))
    return found.select("page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that each document states."""
    return licenses.find_licenses(_table(spark, folder, "documents").select("doc_id", "text")).drop("text")


def related_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents closest to each twentieth one by its keywords."""
    docs = _table(spark, folder, "documents")
    queries = docs.where(F.col("doc_id") % 20 == 0).select(F.col("doc_id").alias("query_id"), "text")
    return search.keyword_search(docs, queries)
