"""Batch jobs that write their results, each returning what it wrote, read
back from storage (so callers never re-run the job's plan by accident).

Output folders default to a fresh folder under the session's shared
checkpoint root; pass ``out_dir`` to choose one. Outputs that a rerun is meant
to replace (day partitions of the merged table and messages, a saved model)
are replaced; every other output must not exist yet, so a job never removes
data it did not write.
"""

from __future__ import annotations

import logging
import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, functions as F

from roomsense import schemas
from roomsense.functions.jsonio import JSON_READ_OPTIONS
from roomsense.operators import decode, envelopes, feeds, fuse, history, quarantine, recovered, rooms
from roomsense.plans.common import tables
from roomsense.session import run_folder
from roomsense.sinks import snapshots, topics
from roomsense.sinks.messages import write_merged_messages
from roomsense.sinks.tables import read_day_partitioned, replace_days, write_day_partitioned, write_table
from roomsense.sinks.versions import VersionedTable
from roomsense.sources import objects, polls, pushes

MERGED_TABLE = "merged_by_day"
MERGED_MESSAGES = "merged"
DAY = "day"
RAW_PUSHES, REJECTED_PUSHES = "raw_pushes", "rejected_pushes"
LIGHT_HISTORY = "light_history"
LIGHT_HISTORY_SCHEMA = "room_id string, timestamp timestamp, light_level float, landed timestamp"

log = logging.getLogger(__name__)


def _out(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return out_dir.rstrip("/") if out_dir else run_folder(spark, name)


def _with_day(merged: DataFrame) -> DataFrame:
    return merged.withColumn(DAY, F.to_date("date"))


def fuse_sensors_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                     unit: str = "F") -> DataFrame:
    """Decode the four raw feeds, fuse them per room and minute in Celsius,
    write the merged rows as a day-partitioned table and as JSON messages.

    The fusion runs once: the table is written first and the messages are
    encoded from the written table. Returns the merged rows read back.
    """
    out = _out(spark, out_dir, "fuse-sensors")
    t = tables(spark, tables_dir)
    merged = fuse.fuse_sensors(t.pushes(), t.light_messages(), t.thermo_messages(), unit)
    write_day_partitioned(_with_day(merged), f"{out}/{MERGED_TABLE}", DAY)
    written = read_day_partitioned(spark, f"{out}/{MERGED_TABLE}", DAY)
    write_merged_messages(written.select(*schemas.MERGED_COLUMNS), f"{out}/{MERGED_MESSAGES}")
    return written.select(*schemas.MERGED_COLUMNS)


def backfill_days(spark: SparkSession, tables_dir: str, table: str, days: list[str] | None = None,
                  unit: str = "F") -> None:
    """Fuse the parts whose timestamp falls on ``days`` (all days when None)
    and write them into the day-partitioned ``table``; only those days'
    partitions are replaced, also by nothing where a day has no rows left. The
    day filter is applied to each decoded feed before the joins' shuffles."""
    t = tables(spark, tables_dir)
    merged = fuse_days(t.pushes(), t.light_messages(), t.thermo_messages(), days, unit)
    if days is None:
        write_day_partitioned(_with_day(merged), table, DAY)
    else:
        replace_days(_with_day(merged), table, days)


def fuse_days(push_rows: DataFrame, light_messages: DataFrame, thermo_messages: DataFrame,
              days: list[str] | None, unit: str = "F") -> DataFrame:
    """The fusion of the readings whose timestamp falls on ``days`` (all when None)."""
    parts = [decode.decode_humidity(push_rows), decode.decode_co2(push_rows), decode.decode_light(light_messages),
             decode.decode_temperature_csv_messages(thermo_messages)]
    if days is not None:
        wanted = [F.lit(d).cast("date") for d in days]
        parts = [p.where(F.to_date("timestamp").isin(*wanted)) for p in parts]
    return fuse.fuse_decoded(*parts, unit=unit)


def backfill_merged_by_day(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                           rerun_day: str | None = None) -> DataFrame:
    """Backfill the merged table day by day, then rerun one day (the earliest
    by default); the rerun replaces that day and leaves the others untouched.
    Returns the whole table: the seven merged columns plus day."""
    out = _out(spark, out_dir, "backfill")
    table = f"{out}/{MERGED_TABLE}"
    backfill_days(spark, tables_dir, table)
    if rerun_day is None:
        first = read_day_partitioned(spark, table, DAY).agg(F.min(DAY)).first()[0]
        rerun_day = None if first is None else first.isoformat()
    if rerun_day is not None:
        backfill_days(spark, tables_dir, table, [rerun_day])
    return read_day_partitioned(spark, table, DAY).select(*schemas.MERGED_COLUMNS, DAY)


def _land(spark: SparkSession, rows: DataFrame, table: str) -> DataFrame:
    """Append rows to a raw table as one run; returns what this run landed."""
    run = f"{table}/run={uuid.uuid4().hex[:12]}"
    rows.write.mode("errorifexists").parquet(run)
    return spark.read.schema(rows.schema).parquet(run)


def ingest_humidity_push(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Append humidity push bodies, verbatim, to the raw table; returns the rows this run landed."""
    rows = pushes.ingest_humidity_push(tables(spark, tables_dir).pushes())
    return _land(spark, rows, f"{_out(spark, out_dir, 'ingest-humidity')}/{RAW_PUSHES}")


def ingest_co2_push(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Append CO2 push bodies, verbatim, to the raw table; returns the rows this run landed."""
    rows = pushes.ingest_co2_push(tables(spark, tables_dir).pushes())
    return _land(spark, rows, f"{_out(spark, out_dir, 'ingest-co2')}/{RAW_PUSHES}")


def push_collect_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Land humidity and CO2 pushes verbatim in the raw table (append) and
    unknown-route pushes, with their route, in a rejected table. Returns the
    rows this run landed. ``stream_collect_pushes`` lands each delivery only once."""
    out = _out(spark, out_dir, "push-collect")
    routed = pushes.route_pushes(tables(spark, tables_dir).pushes())
    _land(spark, pushes.rejected(routed), f"{out}/{REJECTED_PUSHES}")
    return _land(spark, pushes.accepted(routed), f"{out}/{RAW_PUSHES}")


def retain_light_history(spark: SparkSession, messages: DataFrame, out: str,
                         n: int = history.HISTORY_DEPTH) -> list[datetime]:
    """Bring the retained light history up to date: afterwards it holds every reading at the ``n``
    greatest minute keys landed so far. Returns the keys that this run removed.

    Only messages that came to the broker since the last run are read; the table is replaced at once.
    """
    table = VersionedTable(spark, f"{out}/{LIGHT_HISTORY}")
    held = table.read()
    if held is None:
        held = spark.createDataFrame([], LIGHT_HISTORY_SCHEMA)
    last = held.agg(F.max("landed")).first()[0]
    # Messages of the last moment are read again, as more of them may have followed.
    fresh = messages if last is None else messages.where(F.col("broker_ts") >= F.lit(last))
    newest = fresh.agg(F.max("broker_ts")).first()[0] or last
    arrived = history.light_readings(decode.decode_light(fresh))
    readings = held.drop("landed").unionByName(arrived).distinct()
    kept = history.retain_recent_minutes(readings, n).withColumn("landed", F.lit(newest).cast("timestamp"))
    table.write(kept)
    keys = table.read().select("timestamp").distinct()
    return sorted(r["timestamp"] for r in held.select("timestamp").distinct().join(keys, "timestamp", "left_anti").collect())


def light_history_retention_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                                cut: datetime | None = None) -> DataFrame:
    """Keep the light history of the most recent minutes: one run on what had landed by ``cut`` (by
    default the middle of the arrival times), one on everything. Returns the retained table."""
    out = _out(spark, out_dir, "light-history")
    messages = tables(spark, tables_dir).light_messages()
    if cut is None:
        low, high = messages.agg(F.min("broker_ts"), F.max("broker_ts")).first()
        cut = None if low is None else low + (high - low) / 2
    for landed in (messages.where(F.col("broker_ts") <= F.lit(cut).cast("timestamp")), messages):
        log.info("minute keys removed from the light history: %s", retain_light_history(spark, landed, out))
    return VersionedTable(spark, f"{out}/{LIGHT_HISTORY}").read().drop("landed")


def fuse_recovered_minutes_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                               unit: str = "F") -> DataFrame:
    """Fuse the feeds after filling missing light minutes from poll histories and missing
    temperatures from snapshot files; writes the merged rows and returns them."""
    out = _out(spark, out_dir, "fuse-recovered")
    t = tables(spark, tables_dir)
    merged = recovered.fuse_recovered(
        feeds.feed_readings(t.pushes(), t.light_messages(), t.thermo_messages()),
        polls.ingest_light_responses(t.light_polls()), objects.scan_temperature_csv(t.thermo_objects()), unit)
    write_table(merged, f"{out}/merged")
    return spark.read.parquet(f"{out}/merged")


def light_extract_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish the last reading of every light poll response to the light
    topic in the produced envelope; polls already published are skipped.
    Returns every message in the topic, decoded: poll_id, room, timestamp,
    light_level, value."""
    out = _out(spark, out_dir, "light-extract")
    publish_light(spark, tables_dir, out)
    return read_light_topic(spark, out)


def publish_light(spark: SparkSession, tables_dir: str, topic_root: str) -> DataFrame:
    """Publish new light envelopes (one per poll) to the light topic folder."""
    responses = polls.ingest_light_responses(tables(spark, tables_dir).light_polls())
    last = history.latest_light_reading(responses)
    text = envelopes.light_envelope_text("room_id", "timestamp", "light_level")
    msgs = topics.messages(last.select("poll_id", text.alias("text")), "poll_id", "text")
    return topics.publish_new(spark, msgs, topic_root, schemas.TOPICS["light"], uuid.uuid4().hex[:12])


def read_light_topic(spark: SparkSession, topic_root: str) -> DataFrame:
    """The light topic messages decoded: poll_id, room, timestamp, light_level, value."""
    msgs = topics.read_topic(spark, topic_root, schemas.TOPICS["light"])
    text = F.col("value").cast("string")
    env = F.from_json(text, schemas.LIGHT_ENVELOPE, JSON_READ_OPTIONS)
    return msgs.select(F.col("source_id").cast("bigint").alias("poll_id"), env.alias("e"),
                       text.alias("value")).select(
        "poll_id", F.col("e.room").alias("room"), F.col("e.measurement.timestamp").alias("timestamp"),
        F.col("e.measurement.light_level").alias("light_level"), "value")


def temperature_extract_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish every '.csv' snapshot object, once, to the temperature topic as
    a JSON string of its whole text, in ascending key order. Returns every
    message in the topic: object_key, value."""
    out = _out(spark, out_dir, "temperature-extract")
    publish_temperature(spark, tables_dir, out)
    return read_temperature_topic(spark, out)


def publish_temperature(spark: SparkSession, tables_dir: str, topic_root: str) -> DataFrame:
    """Publish new '.csv' snapshots, in key order, to the temperature topic folder."""
    csv = objects.csv_objects(tables(spark, tables_dir).thermo_objects())
    encoded = envelopes.encode_csv_message(csv)
    msgs = topics.messages(encoded, "object_key", "value")
    return topics.publish_new(spark, msgs, topic_root, schemas.TOPICS["temperature"], uuid.uuid4().hex[:12],
                              in_order=True)


def read_temperature_topic(spark: SparkSession, topic_root: str) -> DataFrame:
    """The temperature topic messages: object_key, value."""
    msgs = topics.read_topic(spark, topic_root, schemas.TOPICS["temperature"])
    return msgs.select(F.col("source_id").alias("object_key"), F.col("value").cast("string").alias("value"))


def sink_feed_topics(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish light envelopes and temperature CSV strings, one folder per
    topic, and read both topics back: topic, source_id, text."""
    out = _out(spark, out_dir, "feed-topics")
    publish_light(spark, tables_dir, out)
    publish_temperature(spark, tables_dir, out)
    both = (topics.read_topic(spark, out, schemas.TOPICS["light"])
            .unionByName(topics.read_topic(spark, out, schemas.TOPICS["temperature"])))
    return both.select("topic", "source_id", F.col("value").cast("string").alias("text"))


def sink_temperature_snapshots(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export scanned temperature readings as one headed CSV file per minute
    and read the files back: file, idx, timestamp, room_id, temperature."""
    out = _out(spark, out_dir, "snapshots")
    readings = objects.scan_temperature_csv(tables(spark, tables_dir).thermo_objects())
    snapshots.write_snapshots(readings.select("timestamp", "room_id", "temperature"), f"{out}/snapshots")
    return snapshots.read_snapshots(spark, f"{out}/snapshots")


def validate_rooms_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Split light-poll room lookups into valid and rejected outputs; returns
    both read back (every poll once)."""
    out = _out(spark, out_dir, "validate-rooms")
    t = tables(spark, tables_dir)
    flagged = rooms.validate_rooms(t.light_polls(), t.rooms(), "poll_id")
    flagged.write.mode("errorifexists").partitionBy("valid").parquet(f"{out}/lookups")
    written = spark.read.parquet(f"{out}/lookups")
    return written.select("poll_id", "room_id", F.col("valid").cast("boolean").alias("valid"), "error")


def quarantine_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                   unit: str = "F") -> DataFrame:
    """Write feed units that can never join to a quarantine table and fuse
    the good units; returns the quarantine table read back."""
    out = _out(spark, out_dir, "quarantine")
    t = tables(spark, tables_dir)
    units = quarantine.feed_units(t.pushes(), t.light_messages(), t.thermo_messages())
    units.write.mode("errorifexists").parquet(f"{out}/units")
    written = spark.read.parquet(f"{out}/units")
    write_table(quarantine.quarantined(written), f"{out}/quarantine")
    good = quarantine.good_units(written)
    by_feed = {feed: good.where(F.col("feed") == F.lit(feed)) for feed in schemas.FEEDS}
    merged = fuse.fuse_decoded(by_feed["humidity"], by_feed["co2"], by_feed["light"],
                               by_feed["temperature"], unit)
    write_table(merged, f"{out}/merged")
    return spark.read.parquet(f"{out}/quarantine")


def measurement_scan_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Scan the sample measurement files, writing valid rows and a rejected
    output naming each invalid file and its first fault; returns the rows."""
    out = _out(spark, out_dir, "measurements")
    rows, faults = objects.scan_measurement_csv(tables(spark, tables_dir).measurement_files())
    write_table(rows, f"{out}/rows")
    write_table(faults, f"{out}/rejected")
    return spark.read.parquet(f"{out}/rows")



def decoded_readings_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Decode the four raw feeds once into a stored long table, partitioned by
    feed and UTC day of the reading (rows without a timestamp go to a null
    day). The quality reports take this table instead of re-parsing the raw
    JSON for every report. Returns the table read back."""
    out = _out(spark, out_dir, "decoded-readings")
    t = tables(spark, tables_dir)
    readings = feeds.feed_readings(t.pushes(), t.light_messages(), t.thermo_messages())
    (readings.withColumn(DAY, F.to_date("timestamp"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("feed", DAY).parquet(f"{out}/readings"))
    return read_decoded_readings(spark, f"{out}/readings")


def read_decoded_readings(spark: SparkSession, path: str) -> DataFrame:
    """The stored long table with its columns in the long-table order."""
    stored = spark.read.parquet(path)
    return stored.select(*feeds.LONG_COLUMNS)
