"""The corpus pipeline: from raw documents to a mix for training.

Each stage takes ``(spark, docs, tables_dir)``, works on all that the stage before it kept
and returns documents again; ``run`` writes every stage's result and hands the stored
table on. The last stage returns the mix, in which a document can stand several times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomsense.llm import contamination, jaccard, language, mixing, pii
from roomsense.llm.queries import table
from roomsense.llm.tables import broadcast_if_small, stored


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the language model rejects, such as texts without a letter."""
    model = language.train_language_model(docs)
    return language.keep_identified(docs, model)


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    groups = jaccard.link_near_duplicates(docs)
    copies = stored(groups.where("doc_id != component_id").select("doc_id").distinct(), "copies")
    return docs.join(broadcast_if_small(copies), "doc_id", "left_anti").select(*docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark text."""
    leaks = contamination.find_leaks(docs, table(spark, tables_dir, "benchmark"))
    leaks = stored(leaks.select("doc_id").distinct(), "leaks")
    return docs.join(broadcast_if_small(leaks), "doc_id", "left_anti").select(*docs.columns)


def masked(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data by its kind, and count the characters anew."""
    found = pii.find_personal_data(docs).withColumn("text", pii.mask(F.col("text"), F.col("spans")))
    if "n_chars" in docs.columns:
        found = found.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return found.select(*docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The mix by source weight: a row for each copy taken, numbered by ``copy`` from 1."""
    taken = mixing.mix_sources(docs).where("copies > 0")
    return taken.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).drop("copies", "taken")


STAGES = [
    ("language identification", known_language),
    ("near duplicates", one_of_each_group),
    ("benchmark decontamination", without_benchmarks),
    ("personal data", masked),
    ("source mixing", mixed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the stored ``documents``."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
