"""Merged-row JSON messages: encoding to and decoding from a message folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from roomsense import schemas
from roomsense.functions.jsonio import JSON_READ_OPTIONS, parse_timestamp_text
from roomsense.operators import envelopes


def write_merged_messages(merged: DataFrame, folder: str) -> None:
    """Each merged row as one keyless JSON message text, one line each, in
    folders by UTC day of ``date``. Days present are replaced (dynamic
    partition overwrite), so rerunning a job over the same days does not
    repeat their messages."""
    msgs = envelopes.encode_json_rows(merged).select("value", F.to_date("date").alias("day"))
    (msgs.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").text(folder))


def decode_merged_messages(messages: DataFrame) -> DataFrame:
    """Merged rows parsed from message texts in ``value`` (omitted fields null).

    ``date`` is read as text first: a cast is much faster than the parser's pattern for times.
    """
    texts = T.StructType([T.StructField("date", T.StringType()), *(f for f in schemas.MERGED.fields if f.name != "date")])
    parsed = F.from_json(F.col("value"), texts, JSON_READ_OPTIONS)
    return messages.select(parsed.alias("m")).select("m.*").withColumn("date", parse_timestamp_text("date"))


def read_merged_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Merged rows decoded back from a message folder, whether a job or a stream wrote it."""
    return decode_merged_messages(spark.read.text(folder))
