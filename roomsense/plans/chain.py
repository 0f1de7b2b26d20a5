"""The whole chain in one job: extract the sources, publish them to the feed topics, fuse the topics."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from roomsense import schemas
from roomsense.operators import decode
from roomsense.plans import jobs
from roomsense.plans.common import tables
from roomsense.session import run_folder
from roomsense.sinks import topics
from roomsense.sinks.tables import read_day_partitioned, replace_days
from roomsense.sinks.versions import VersionedTable
from roomsense.sources import pushes
from roomsense.streaming.kafka import topic_feeds

TOPIC_FOLDER, FUSED_UNTIL = "topics", "fused_until"


def publish_pushes(spark: SparkSession, tables_dir: str, topic_root: str) -> None:
    """Publish humidity and CO2 bodies that are not in their topics yet.

    Copies of a delivery are messages of their own, numbered within their push id.
    """
    copy = F.row_number().over(Window.partitionBy("push_id").orderBy("received_at"))
    source_id = F.concat_ws("#", F.col("push_id").cast("string"), copy.cast("string"))
    for feed in ("humidity", "co2"):
        rows = pushes.ingest_push(tables(spark, tables_dir).pushes(), feed)
        msgs = topics.messages(rows.select(source_id.alias("id"), "body"), "id", "body")
        topics.publish_new(spark, msgs, topic_root, schemas.TOPICS[feed], uuid.uuid4().hex[:12])


def published_feeds(spark: SparkSession, topic_root: str) -> dict[str, DataFrame]:
    """The feed topics in the shapes that the fusion takes."""
    return topic_feeds(*[topics.topic_messages(spark, topic_root, schemas.TOPICS[feed]) for feed in schemas.FEEDS])


def _reading_days(feeds: dict[str, DataFrame]) -> list[str]:
    """The UTC days that the feeds' readings fall on."""
    push_rows = feeds["feed_pushes"]
    times = [decode.decode_humidity(push_rows), decode.decode_co2(push_rows), decode.decode_light(feeds["luxmeter_messages"]),
             decode.decode_temperature_csv_messages(feeds["thermo_messages"])]
    days = times[0].select("timestamp")
    for rows in times[1:]:
        days = days.union(rows.select("timestamp"))
    found = days.select(F.to_date("timestamp").alias("day")).where("day is not null").distinct().collect()
    return sorted(r["day"].isoformat() for r in found)


def extract_and_fuse(spark: SparkSession, tables_dir: str, out: str, unit: str = "F") -> list[str]:
    """Publish what the sources hold beyond the topics, and fuse anew the days that got readings.

    Returns these days. A run without new sources publishes and fuses nothing. The time up to which
    messages have been fused is noted last, so a run that broke off is made up for by the next one.
    """
    root = f"{out}/{TOPIC_FOLDER}"
    fused = VersionedTable(spark, f"{out}/{FUSED_UNTIL}")
    last = fused.read()
    since = None if last is None else last.first()["until"]
    publish_pushes(spark, tables_dir, root)
    jobs.publish_light(spark, tables_dir, root)
    jobs.publish_temperature(spark, tables_dir, root)
    until = spark.range(1).select(F.lit(spark.range(1).select(F.current_timestamp()).first()[0]).alias("until"))
    feeds = published_feeds(spark, root)
    arrival = {"feed_pushes": "received_at"}
    days = _reading_days(feeds if since is None else {
        name: rows.where(F.col(arrival.get(name, "broker_ts")) > F.lit(since)) for name, rows in feeds.items()})
    if days:
        merged = jobs.fuse_days(*feeds.values(), days, unit).withColumn(jobs.DAY, F.to_date("date"))
        replace_days(merged, f"{out}/{jobs.MERGED_TABLE}", days)
    fused.write(until)
    return days


def extract_and_fuse_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the whole chain over the landed sources; returns the merged table."""
    out = out_dir.rstrip("/") if out_dir else run_folder(spark, "extract-and-fuse")
    extract_and_fuse(spark, tables_dir, out)
    table = f"{out}/{jobs.MERGED_TABLE}"
    return read_day_partitioned(spark, table, jobs.DAY).select(*schemas.MERGED_COLUMNS)
