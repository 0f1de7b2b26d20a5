"""Recent-history and latest-reading queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from roomsense.operators import decode, dedup, feeds, history
from roomsense.plans.common import tables
from roomsense.sources import polls


def _keyed_light(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.keyed_light(decode.decode_light(tables(spark, tables_dir).light_messages()))


def _light_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.light_readings(decode.decode_light(tables(spark, tables_dir).light_messages()))


def last_n_per_room(spark: SparkSession, tables_dir: str, n: int = history.HISTORY_DEPTH) -> DataFrame:
    """The newest n distinct light readings of every room, pos 1 = oldest kept."""
    return history.last_n_per_room(_keyed_light(spark, tables_dir), n)


def collect_light_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each registered room's last 15 light readings as an oldest-first array."""
    t = tables(spark, tables_dir)
    kept = history.last_n_per_room(_keyed_light(spark, tables_dir), history.HISTORY_DEPTH)
    return history.collect_light_history(t.rooms(), kept)


def retain_recent_minutes(spark: SparkSession, tables_dir: str, n: int = history.HISTORY_DEPTH) -> DataFrame:
    """Light readings at the n most recent distinct minute keys over all rooms."""
    return history.retain_recent_minutes(_light_readings(spark, tables_dir), n)


def lookup_room_light(spark: SparkSession, tables_dir: str, room_id: str | None = None,
                      n: int = history.HISTORY_DEPTH) -> DataFrame:
    """One room's recent light history. Without ``room_id``, the registered
    room with the smallest id is looked up."""
    t = tables(spark, tables_dir)
    if room_id is None:
        room_id = t.rooms().agg(F.min("room_id")).first()[0]
    return history.lookup_room_light(_light_readings(spark, tables_dir), t.rooms(), room_id, n)


def merged_deduped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeat-free merged rows: one per key where all four feeds reported."""
    t = tables(spark, tables_dir)
    readings = feeds.feed_readings(t.pushes(), t.light_messages(), t.thermo_messages())
    return dedup.fuse_sensors_deduped(readings)


def latest_reading_per_room(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each room's most recent complete merged reading."""
    return history.latest_per_room(merged_deduped(spark, tables_dir))


def recent_history_per_room(spark: SparkSession, tables_dir: str, n: int = history.HISTORY_DEPTH) -> DataFrame:
    """Each room's last n merged readings, oldest first."""
    return history.recent_history_per_room(merged_deduped(spark, tables_dir), n)


def recover_light_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Light per key from every poll history element and every light message."""
    t = tables(spark, tables_dir)
    responses = polls.ingest_light_responses(t.light_polls())
    flat = decode.decode_light(t.light_messages(), keep=["broker_ts"])
    return history.recover_light_minutes(responses, flat)


def room_conditions_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly per-room summary of the repeat-free merged readings."""
    return history.room_conditions_hourly(merged_deduped(spark, tables_dir))


def silent_rooms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active registered rooms and how long each has been silent."""
    t = tables(spark, tables_dir)
    readings = feeds.feed_readings(t.pushes(), t.light_messages(), t.thermo_messages())
    return history.silent_rooms(t.rooms(), readings)
