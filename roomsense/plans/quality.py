"""Feed-quality queries: repeats, coverage, lag, unknown rooms, quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roomsense.operators import dedup, feeds, quarantine, reports, rooms
from roomsense.plans.common import tables


def _readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = tables(spark, tables_dir)
    return feeds.feed_readings(t.pushes(), t.light_messages(), t.thermo_messages())


def dedup_feed_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One reading per feed and key, the first-arrived delivery."""
    return dedup.dedup_feed_readings(_readings(spark, tables_dir))


def fuse_sensors_deduped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exactly one merged row per key where all four feeds reported."""
    return dedup.fuse_sensors_deduped(_readings(spark, tables_dir))


def unmatched_feed_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys some feeds reported but not all four, with one flag per feed."""
    return dedup.unmatched_feed_keys(_readings(spark, tables_dir))


def feed_coverage_by_room_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per room and day: minute keys per feed and fused minutes."""
    return dedup.feed_coverage_by_room_day(_readings(spark, tables_dir))


def feed_arrival_lag_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed: approximate arrival-lag quantiles and the exact maximum."""
    return reports.feed_arrival_lag_quantiles(_readings(spark, tables_dir))


def feed_lag_by_hub(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hub and feed: approximate arrival-lag quantiles and the exact maximum."""
    t = tables(spark, tables_dir)
    return reports.feed_lag_by_hub(t.pushes(), t.light_messages(), t.thermo_messages(), t.rooms())


def approx_reporting_rooms_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct reporting rooms per UTC hour."""
    return reports.approx_reporting_rooms_per_hour(_readings(spark, tables_dir))


def duplicate_delivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hub: landed pushes, rows landed twice and resent bodies."""
    return reports.duplicate_delivery_report(tables(spark, tables_dir).pushes())


def unknown_room_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded readings per feed and room id not in the room register."""
    return rooms.unknown_room_readings(_readings(spark, tables_dir), tables(spark, tables_dir).rooms())


def quarantine_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every feed unit with its decoded key, measures and quarantine reason."""
    t = tables(spark, tables_dir)
    return quarantine.feed_units(t.pushes(), t.light_messages(), t.thermo_messages())


def quarantine_bad_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed units that can never join, with the reason."""
    return quarantine.quarantined(quarantine_units(spark, tables_dir))
