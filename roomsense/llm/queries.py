"""The corpus operators applied to whole stored tables: functions of (spark, tables_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomsense.llm import (audit, contamination, jaccard, language, mixing, pages, passages, phrases, pii,
                           subwords, suffixes, topk)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def held_out() -> F.Column:
    """Documents that never teach the language model."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, from a model trained on three quarters of the labelled ones."""
    documents = table(spark, tables_dir, "documents")
    model = language.train_language_model(documents.where(~held_out()))
    found = language.identify_languages(documents, model)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "accepted")


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a 5:2:1 mix of the sources takes."""
    mixed = mixing.mix_sources(table(spark, tables_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "copies")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best partners of every fiftieth embedding."""
    return topk.nearest_by_inner_product(table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def remove_repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the 200-byte strings that occur elsewhere; the kept bytes as a digest."""
    kept = suffixes.remove_repeated_strings(table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def remove_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the 50-word runs of earlier documents; the kept words as a digest."""
    kept = passages.remove_repeated_passages(table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def link_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies of every document: five-word shingles, three quarters alike."""
    return jaccard.link_near_duplicates(table(spark, tables_dir, "documents"))


def find_benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark text, with the text's words found in them."""
    return contamination.find_leaks(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def extract_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    found = pages.extract_articles(table(spark, tables_dir, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def find_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places of personal data in every document, and counts of those with a fixed form."""
    found = pii.find_personal_data(table(spark, tables_dir, "documents"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, pii.BASE_KINDS), F.sha2(listed(F.col("base")), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))


def mine_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 strongest phrases of two to four words in each language."""
    return phrases.mine_phrases(table(spark, tables_dir, "documents"))


def audit_filters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five quality filters remove from each source, in every order."""
    return audit.audit_filters(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))


def encode_subwords(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Ids of every document in a merge-type vocabulary, and the text they decode to, as digests.

    The vocabulary file defaults to ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names.
    """
    model = subwords.read_model(model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    encoded = subwords.encode_texts(table(spark, tables_dir, "documents").select("doc_id", "text"), model)
    decoded = subwords.decode_ids(encoded.drop("text"), model)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))
