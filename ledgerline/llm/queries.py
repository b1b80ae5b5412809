"""The corpus operators run over a folder of tables (``<location>/<table>.parquet``)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import (bpe, decontamination, language_id, lexical_search, licence_scan, matrix_search,
                            near_duplicates, repeated_passages, secret_scan, vector_search)
from ledgerline.llm.tables import read_table
from ledgerline.session import new_work_dir

VOCABULARY = "byte_bpe_50k.json"


def vocabulary_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def encoded_documents(spark: SparkSession, location: str) -> DataFrame:
    """Token counts and digests of the ids and the decoded text of every document."""
    documents = read_table(spark, location, "documents").select("doc_id", "text")
    return bpe.encode_and_decode(documents, vocabulary_path()).drop("text")


def document_languages(spark: SparkSession, location: str) -> DataFrame:
    """The predicted language of every document, with the fifth held out from training marked."""
    documents = read_table(spark, location, "documents").select("doc_id", "text", "lang")
    return language_id.identify_languages(documents).select("doc_id", "held_out", "lang_pred", "score")


def benchmark_contamination(spark: SparkSession, location: str) -> DataFrame:
    """How many words of every document lie in passages of test items, and of which items."""
    found = decontamination.find_contamination(
        read_table(spark, location, "documents"), read_table(spark, location, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def document_secrets(spark: SparkSession, location: str) -> DataFrame:
    """Credentials in every document, by kind and place, through a new ledger in the shared folder."""
    documents = read_table(spark, location, "documents")
    found = secret_scan.scan_history(documents, new_work_dir(spark, "secrets"), path="doc_id")
    spans = secret_scan.listed(F.col("findings"))
    counts = [secret_scan.count_of("findings", i).alias(f"n_{rule.kind}") for i, rule in enumerate(secret_scan.RULES)]
    return found.select(F.col("path").alias("doc_id"), *counts, F.sha2(spans, 256).alias("base_sha256"), spans.alias("spans"))


def document_licences(spark: SparkSession, location: str) -> DataFrame:
    """Documents that are a known licence, and the licence notices among the lines of each."""
    return licence_scan.scan_licences(read_table(spark, location, "documents"), licence_scan.known_licences(spark))


def near_duplicate_documents(spark: SparkSession, location: str) -> DataFrame:
    """The group of near-duplicates that every document belongs to."""
    return near_duplicates.near_duplicates(read_table(spark, location, "documents"))


def nearest_vectors(spark: SparkSession, location: str) -> DataFrame:
    """The ten nearest of all embeddings for every hundredth of them."""
    return vector_search.top_k(read_table(spark, location, "embeddings"), F.col("vec_id") % 100 == 0)


def documents_without_repeated_passages(spark: SparkSession, location: str) -> DataFrame:
    """How much of every document is left without byte strings found elsewhere too."""
    return repeated_passages.remove_repeated_passages(read_table(spark, location, "documents")).drop("kept")


def similar_vectors(spark: SparkSession, location: str) -> DataFrame:
    """The twenty embeddings most similar to every twentieth of them, among all."""
    return matrix_search.nearest(read_table(spark, location, "embeddings"), F.col("vec_id") % 20 == 0)


def documents_for_items(spark: SparkSession, location: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return lexical_search.search(read_table(spark, location, "documents"), read_table(spark, location, "benchmark"))
