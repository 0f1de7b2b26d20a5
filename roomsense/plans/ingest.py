"""Ingestion, scalar-function and lookup queries over the landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from roomsense import schemas
from roomsense.functions import (
    bytes_to_text as text_of, floor_to_minute as minute_of, is_valid_text, iso_minute_text,
    snapshot_object_key as key_of, to_celsius)
from roomsense.operators import decode, envelopes, history, rooms as room_ops
from roomsense.plans.common import tables
from roomsense.sources import objects, polls


def ingest_light_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Light poll responses as typed rows holding the reading array."""
    return polls.ingest_light_responses(tables(spark, tables_dir).light_polls())


def scan_temperature_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows of every '.csv' snapshot object, one per room line."""
    return objects.scan_temperature_csv(tables(spark, tables_dir).thermo_objects())


def scan_training_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The labelled training export with names, order and types unchanged."""
    history_rows = tables(spark, tables_dir).occupancy_history()
    return history_rows.select(*[F.col(f.name).cast(f.dataType) for f in schemas.TRAINING.fields])


def scan_measurement_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the valid sample measurement files, cells as doubles by name."""
    rows, _ = objects.scan_measurement_csv(tables(spark, tables_dir).measurement_files())
    return rows


def rejected_measurement_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invalid measurement files and the first fault of each."""
    _, faults = objects.scan_measurement_csv(tables(spark, tables_dir).measurement_files())
    return faults


def filter_csv_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Object listing entries whose key ends exactly with '.csv'."""
    return objects.filter_csv_objects(tables(spark, tables_dir).thermo_objects())


def bytes_to_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Message bytes of both topics as UTF-8 text, with a validity flag."""
    t = tables(spark, tables_dir)

    def one(df: DataFrame, topic: str) -> DataFrame:
        return df.select(F.lit(topic).alias("topic"), "partition", "offset",
                         text_of("value").alias("text"), is_valid_text("value").alias("valid"))

    return one(t.light_messages(), "luxmeter").unionByName(one(t.thermo_messages(), "smartthermo"))


def parse_json_permissive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every push body parsed against the humidity record, with a corrupt flag."""
    all_pushes = tables(spark, tables_dir).pushes()
    return decode.parse_into_columns(all_pushes, ["push_id"], F.col("body"), schemas.HUMIDITY,
                                     with_corrupt=True)


def fahrenheit_to_celsius(spark: SparkSession, tables_dir: str, unit: str = "F") -> DataFrame:
    """Decoded temperatures with their Celsius value (input unit as a parameter)."""
    rows = decode.decode_temperature_csv_messages(tables(spark, tables_dir).thermo_messages())
    return rows.select("partition", "offset", "line", "temperature",
                       to_celsius(F.col("temperature"), unit).alias("celsius"))


def floor_to_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Push landing times floored to the minute, with ISO minute text."""
    rows = tables(spark, tables_dir).pushes()
    return rows.select("push_id", "received_at", minute_of("received_at").alias("minute"),
                       iso_minute_text(minute_of("received_at")).alias("minute_text"))


def snapshot_object_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The snapshot object key of every minute with temperature readings."""
    rows = decode.decode_temperature_csv_messages(tables(spark, tables_dir).thermo_messages())
    minutes = rows.where(F.col("timestamp").isNotNull()).select(minute_of("timestamp").alias("minute")).distinct()
    return minutes.select("minute", key_of(F.col("minute")).alias("object_key"))


def encode_csv_message(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each '.csv' snapshot's whole text as one JSON string message."""
    return envelopes.encode_csv_message(objects.csv_objects(tables(spark, tables_dir).thermo_objects()))


def wrap_light_message(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The produced light envelope for every reading of every poll response."""
    responses = polls.ingest_light_responses(tables(spark, tables_dir).light_polls())
    return envelopes.wrap_light_message(responses)


def latest_light_reading(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last array element of each poll response, by position."""
    responses = polls.ingest_light_responses(tables(spark, tables_dir).light_polls())
    return history.latest_light_reading(responses)


def latest_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The '.csv' snapshot object with the greatest key."""
    return history.latest_snapshot(objects.csv_objects(tables(spark, tables_dir).thermo_objects()))


def latest_snapshot_per_controller(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The greatest-key '.csv' snapshot of every controller prefix."""
    csv = objects.csv_objects(tables(spark, tables_dir).thermo_objects())
    return history.latest_snapshot_per_controller(csv)


def validate_rooms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every light poll flagged valid or rejected against the room register."""
    t = tables(spark, tables_dir)
    return room_ops.validate_rooms(t.light_polls(), t.rooms(), "poll_id")
