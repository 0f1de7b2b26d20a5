"""Streaming jobs, and their replays over stored feed tables.

Each ``start_*`` function starts long-running queries over landing folders
and returns their handles (run them until stopped, e.g. with
``spark.streams.awaitAnyTermination()``). Each replay function lands a stored
table's rows in arrival-time waves, drives the same queries until every wave
is consumed, stops them and returns what the sinks committed, read back.
"""

from __future__ import annotations

import logging
from collections import deque
from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery


from roomsense import schemas
from roomsense.operators import decode, occupancy as occ
from roomsense.plans.common import tables
from roomsense.plans.jobs import RAW_PUSHES, REJECTED_PUSHES
from roomsense.session import run_folder
from roomsense.sinks.messages import read_merged_messages
from roomsense.sinks.tables import append_new
from roomsense.sinks.topics import MESSAGE_SCHEMA
from roomsense.sources import objects, polls, pushes
from roomsense.streaming.fusion import (
    FusionSinks, followed_by, merged_stream, output_mode, start_fused_sinks, start_preview, state_partitions)
from roomsense.streaming.kafka import topic_feeds
from roomsense.streaming.landing import (
    FUSION_TABLES, Landing, arrival_cuts, land_wave, prepare_folders, stream_of, waves_of)
from roomsense.streaming.upsert import LatestTable

log = logging.getLogger(__name__)

DEFAULT_WAVES = 4
DEFAULT_PERIOD = "60 seconds"
AVAILABLE_NOW = {"availableNow": True}


def _out(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return out_dir.rstrip("/") if out_dir else run_folder(spark, name)


def _frames(spark: SparkSession, tables_dir: str, names: list[str]) -> dict[str, DataFrame]:
    t = tables(spark, tables_dir)
    return {name: t.table(name) for name in names}


def _streams(spark: SparkSession, landing: Landing, frames: dict[str, DataFrame]) -> dict[str, DataFrame]:
    return {name: stream_of(spark, landing, name, df.schema) for name, df in frames.items()}


def _replay_partitions(spark: SparkSession) -> int:
    """State partitions for a replay: the cluster's default parallelism."""
    return spark.sparkContext.defaultParallelism


def _drive_merged(frames: dict[str, DataFrame], landing: Landing, waves: int,
                  start: Callable[[Callable[[], None]], StreamingQuery]) -> StreamingQuery:
    """Land the first wave of every feed and start the query on it; each further wave lands while the
    query handles the one before. ``start`` gets what the query has to call after every batch.

    A query looks for new files between batches only, so it meets each wave whole: the parts of a room
    and minute come in one batch, and their state is read and written once and not once for each feed.
    """
    bounds = deque(waves_of(arrival_cuts(frames, waves)))

    def land_next() -> None:
        if bounds:
            land_wave(frames, landing, *bounds.popleft())

    land_next()
    query = start(land_next)
    try:
        query.processAllAvailable()
        log.info("query %s: %s", query.name, query.status)
    finally:
        query.stop()
    return query


def _drive(frames: dict[str, DataFrame], landing: Landing, bounds: list[tuple], queries: list[StreamingQuery]) -> None:
    """Let every query consume what has landed, then each further wave; always stop them.
    Each query's last progress report stays readable after the stop."""
    try:
        for q in queries:
            q.processAllAvailable()
        for lower, upper in bounds:
            land_wave(frames, landing, lower, upper)
            for q in queries:
                q.processAllAvailable()
        for q in queries:
            log.info("query %s: %s", q.name, q.status)
    finally:
        for q in queries:
            q.stop()


# Fusion -------------------------------------------------------------------

def start_fusion(spark: SparkSession, landing: Landing, out: str, table_schemas: dict,
                 watermark: str | None = None, preview: str | None = "console",
                 query_name: str = "merged_readings", trigger: dict | None = None,
                 partitions: int | None = None, max_files: int | None = None,
                 count_state: bool = True, after_batch: Callable[[], None] | None = None) -> StreamingQuery:
    """Start the streaming fusion under ``query_name``: JSON messages in
    ``<out>/messages`` and an append-mode preview ('console', 'parquet' at
    ``<out>/preview``, or None), one checkpoint folder for the query.
    ``max_files`` bounds the new files of a feed that one batch takes; ``count_state``
    puts the rows in state into the progress reports; ``after_batch`` is called once a batch is written."""
    streams = {n: stream_of(spark, landing, n, table_schemas[n], max_files) for n in FUSION_TABLES}
    return _start_merged(spark, merged_stream(streams, watermark), out, preview, query_name, trigger, partitions,
                         output_mode(watermark), count_state, after_batch)


def start_topic_fusion(spark: SparkSession, topic_root: str, out: str, watermark: str | None = None,
                       preview: str | None = "console", query_name: str = "merged_from_topics",
                       trigger: dict | None = None, partitions: int | None = None,
                       max_files: int | None = None) -> StreamingQuery:
    """The same fusion over the folders of published topics, each of which must exist."""
    topics = [stream_of(spark, Landing(topic_root), schemas.TOPICS[feed], MESSAGE_SCHEMA, max_files, suffix="/run=*")
              for feed in schemas.FEEDS]
    merged = merged_stream(topic_feeds(*topics), watermark)
    return _start_merged(spark, merged, out, preview, query_name, trigger, partitions, output_mode(watermark))


def _start_merged(spark: SparkSession, merged: DataFrame, out: str, preview: str | None, query_name: str,
                  trigger: dict | None, partitions: int | None, mode: str, count_state: bool = True,
                  after_batch: Callable[[], None] | None = None) -> StreamingQuery:
    sinks = followed_by(FusionSinks(f"{out}/messages", preview, f"{out}/preview"), after_batch)
    with state_partitions(spark, partitions, count_state):
        return start_fused_sinks(merged, sinks, f"{out}/checkpoints/{query_name}", query_name, trigger, mode)


def replay_fusion(spark: SparkSession, tables_dir: str, out: str, waves: int,
                  watermark: str | None, preview: str | None, count_state: bool = True) -> dict:
    """Replay the fusion feeds in ``waves`` arrival-time waves through
    ``start_fusion``; returns the query's last progress report (with ``count_state``,
    state-store sizes are under ``stateOperators``)."""
    frames = _frames(spark, tables_dir, FUSION_TABLES)
    landing = Landing(f"{out}/landing")
    query = _drive_merged(frames, landing, waves, lambda land_next: start_fusion(
        spark, landing, out, {n: df.schema for n, df in frames.items()}, watermark, preview,
        partitions=_replay_partitions(spark), count_state=count_state, after_batch=land_next))
    progress = query.lastProgress or {}
    if count_state:
        states = progress.get("stateOperators", [])
        log.info("fusion state rows after replay: %s", [op.get("numRowsTotal") for op in states])
    return progress


def stream_fuse_sensors(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                        waves: int = DEFAULT_WAVES) -> DataFrame:
    """Replay the feeds as streams and fuse them without a watermark; returns
    the merged rows decoded from the message sink."""
    out = _out(spark, out_dir, "stream-fusion")
    replay_fusion(spark, tables_dir, out, waves, None, "parquet", count_state=False)
    return read_merged_messages(spark, f"{out}/messages")


def sink_merged_topic(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merged rows written as keyless JSON messages under a checkpoint,
    decoded again from the message folder."""
    out = _out(spark, out_dir, "merged-topic")
    replay_fusion(spark, tables_dir, out, DEFAULT_WAVES, None, None, count_state=False)
    return read_merged_messages(spark, f"{out}/messages")


def sink_preview(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The rows the append-mode preview sink received (Parquet preview)."""
    out = _out(spark, out_dir, "preview")
    replay_fusion(spark, tables_dir, out, DEFAULT_WAVES, None, "parquet", count_state=False)
    return spark.read.parquet(f"{out}/preview").select(*schemas.MERGED_COLUMNS)


def stream_fuse_watermarked(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                            delay: str = "20 minutes", waves: int = DEFAULT_WAVES) -> DataFrame:
    """Streaming fusion with a watermark delay on every feed: bounded state,
    parts later than the delay behind event time are dropped."""
    out = _out(spark, out_dir, "stream-fusion-wm")
    replay_fusion(spark, tables_dir, out, waves, delay, None)
    return read_merged_messages(spark, f"{out}/messages")


def stream_resume(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                  cut: datetime | None = None) -> DataFrame:
    """Run the fusion on what arrived up to ``cut`` (default: the middle of
    the arrival range), stop, then restart from the same checkpoint on the
    full tables. Returns everything both runs committed to the message sink."""
    out = _out(spark, out_dir, "stream-resume")
    frames = _frames(spark, tables_dir, FUSION_TABLES)
    landing = Landing(f"{out}/landing")
    prepare_folders(spark, frames, landing)
    if cut is None:
        cuts = arrival_cuts(frames, 2)
    else:
        cuts = [cut]
    table_schemas = {n: df.schema for n, df in frames.items()}
    for lower, upper in waves_of(cuts):
        land_wave(frames, landing, lower, upper)
        start_fusion(spark, landing, out, table_schemas, preview=None, trigger=AVAILABLE_NOW,
                     partitions=_replay_partitions(spark), count_state=False).awaitTermination()
    return read_merged_messages(spark, f"{out}/messages")


# Push landing ---------------------------------------------------------------

def start_push_collection(spark: SparkSession, landing: Landing, out: str, schema, trigger: dict | None = None,
                          max_files: int | None = None, checkpoint: str | None = None) -> StreamingQuery:
    """Land humidity and CO2 pushes in ``<out>/raw_pushes`` and all others, with their route, in
    ``<out>/rejected_pushes``, each delivery once.

    The tables remember what they hold, so a lost checkpoint, a second run over the same pushes or a
    copy that comes much later adds nothing.
    """
    def land(batch: DataFrame, _: int) -> None:
        routed = pushes.route_pushes(batch)
        append_new(pushes.accepted(routed), f"{out}/{RAW_PUSHES}", "push_id", "received_at")
        append_new(pushes.rejected(routed), f"{out}/{REJECTED_PUSHES}", "push_id", "received_at")

    writer = (stream_of(spark, landing, "feed_pushes", schema, max_files).writeStream.queryName("push_collection")
              .foreachBatch(land).option("checkpointLocation", checkpoint or f"{out}/checkpoints/pushes"))
    return (writer.trigger(**trigger) if trigger else writer).start()


def stream_collect_pushes(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                          waves: int = DEFAULT_WAVES) -> DataFrame:
    """Replay the pushes as they arrived, with a restart after each wave; returns the raw table."""
    out = _out(spark, out_dir, "collect-pushes")
    frames = _frames(spark, tables_dir, ["feed_pushes"])
    landing = Landing(f"{out}/landing")
    prepare_folders(spark, frames, landing)
    for lower, upper in waves_of(arrival_cuts(frames, waves)):
        land_wave(frames, landing, lower, upper)
        start_push_collection(spark, landing, out, frames["feed_pushes"].schema, AVAILABLE_NOW).awaitTermination()
    return spark.read.parquet(f"{out}/{RAW_PUSHES}").select("push_id", "feed", "received_at", "body")


# Inspection -----------------------------------------------------------------

INSPECT_COLUMNS = ["feed", "room_id", "timestamp", "co2", "humidity", "humidity_ratio", "light_level"]


def start_inspection(spark: SparkSession, landing: Landing, out: str, table_schemas: dict,
                     sink: str = "console", trigger: dict | None = None, max_files: int | None = None) -> dict[str, StreamingQuery]:
    """Three named preview queries: CO2 pushes, humidity pushes and light
    messages with the reading still nested. Their ``status`` and
    ``recentProgress`` are readable while they run."""
    pushes = stream_of(spark, landing, "feed_pushes", table_schemas["feed_pushes"], max_files)
    light = stream_of(spark, landing, "luxmeter_messages", table_schemas["luxmeter_messages"], max_files)
    frames = {"co2": decode.decode_co2(pushes), "humidity": decode.decode_humidity(pushes),
              "light": decode.decode_light_nested(light)}
    queries = {}
    for feed, df in frames.items():
        path = f"{out}/inspect/{feed}" if sink == "parquet" else None
        ck = f"{out}/checkpoints/inspect_{feed}" if sink != "memory" else None
        queries[feed] = start_preview(df, f"{feed}_feed", sink, ck, path, trigger)
    return queries


def stream_inspect_feeds(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                         waves: int = DEFAULT_WAVES) -> DataFrame:
    """Replay the inspection queries; returns their rows, light flattened."""
    out = _out(spark, out_dir, "inspect")
    frames = _frames(spark, tables_dir, ["feed_pushes", "luxmeter_messages"])
    landing = Landing(f"{out}/landing")
    prepare_folders(spark, frames, landing)
    queries = start_inspection(spark, landing, out, {n: df.schema for n, df in frames.items()}, "parquet")
    _drive(frames, landing, waves_of(arrival_cuts(frames, waves)), list(queries.values()))
    for feed, q in queries.items():
        log.info("%s: %d progress reports", q.name, len(q.recentProgress))

    def read(feed: str) -> DataFrame:
        df = spark.read.parquet(f"{out}/inspect/{feed}")
        if feed == "light":
            df = decode.flatten_light(df)
        measures = [F.col(c) if c in df.columns else F.lit(None).cast("float").alias(c)
                    for c in INSPECT_COLUMNS[3:]]
        return df.select(F.lit(feed).alias("feed"), "room_id", "timestamp", *measures)

    return read("co2").unionByName(read("humidity")).unionByName(read("light"))


# Latest reading per room ------------------------------------------------------

def start_latest_reading(spark: SparkSession, landing: Landing, out: str, table_schemas: dict,
                         trigger: dict | None = None, partitions: int | None = None,
                         max_files: int | None = None, count_state: bool = True,
                         after_batch: Callable[[], None] | None = None) -> StreamingQuery:
    """Keep a latest-reading table keyed by room_id up to date from the
    merged stream (upsert per micro-batch)."""
    streams = {n: stream_of(spark, landing, n, table_schemas[n], max_files) for n in FUSION_TABLES}
    table = LatestTable(spark, f"{out}/latest")
    writer = (merged_stream(streams).writeStream.queryName("latest_reading_per_room")
              .outputMode(output_mode()).foreachBatch(followed_by(table.upsert, after_batch))
              .option("checkpointLocation", f"{out}/checkpoints/latest"))
    writer = writer.trigger(**trigger) if trigger else writer
    with state_partitions(spark, partitions, count_state):
        return writer.start()


def stream_latest_reading_per_room(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                                   waves: int = DEFAULT_WAVES) -> DataFrame:
    """Replay the latest-reading upserts; returns the final table."""
    out = _out(spark, out_dir, "latest-reading")
    frames = _frames(spark, tables_dir, FUSION_TABLES)
    landing = Landing(f"{out}/landing")
    _drive_merged(frames, landing, waves, lambda land_next: start_latest_reading(
        spark, landing, out, {n: df.schema for n, df in frames.items()}, partitions=_replay_partitions(spark),
        count_state=False, after_batch=land_next))
    return LatestTable(spark, f"{out}/latest").read()


# Scoring --------------------------------------------------------------------

def start_scoring(spark: SparkSession, landing: Landing, out: str, table_schemas: dict,
                  model_path: str, trigger: dict | None = None,
                  partitions: int | None = None, max_files: int | None = None,
                  count_state: bool = True, after_batch: Callable[[], None] | None = None) -> StreamingQuery:
    """Score the merged stream with a saved occupancy model (loaded once) and
    append the scored rows to ``<out>/scored`` with its own checkpoint. A batch
    that is run again replaces its own rows."""
    model = occ.load_model(model_path)

    def append_scored(batch: DataFrame, batch_id: int) -> None:
        occ.predict(model, batch).write.mode("overwrite").parquet(f"{out}/scored/batch={batch_id}")

    streams = {n: stream_of(spark, landing, n, table_schemas[n], max_files) for n in FUSION_TABLES}
    writer = (merged_stream(streams).writeStream.queryName("scored_readings").outputMode(output_mode())
              .foreachBatch(followed_by(append_scored, after_batch))
              .option("checkpointLocation", f"{out}/checkpoints/scored"))
    writer = writer.trigger(**trigger) if trigger else writer
    with state_partitions(spark, partitions, count_state):
        return writer.start()


def score_merged_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                        model_path: str | None = None, waves: int = DEFAULT_WAVES) -> DataFrame:
    """Train on the labelled export (unless a model path is given), then
    score the replayed merged stream; returns the scored rows."""
    from roomsense.plans.occupancy import train_occupancy_job
    out = _out(spark, out_dir, "score-stream")
    if model_path is None:
        model_path = f"{out}/model"
        train_occupancy_job(spark, tables_dir, model_path)
    frames = _frames(spark, tables_dir, FUSION_TABLES)
    landing = Landing(f"{out}/landing")
    _drive_merged(frames, landing, waves, lambda land_next: start_scoring(
        spark, landing, out, {n: df.schema for n, df in frames.items()}, model_path,
        partitions=_replay_partitions(spark), count_state=False, after_batch=land_next))
    return spark.read.parquet(f"{out}/scored").drop("batch")


# Periodic ingestion -------------------------------------------------------------

def start_periodic_ingest(spark: SparkSession, landing: Landing, out: str, table_schemas: dict,
                          period: str = DEFAULT_PERIOD, available_now: bool = False,
                          max_files: int | None = None) -> list[StreamingQuery]:
    """Ingest newly landed snapshot objects and light poll responses every
    ``period``, each file once (the file source's checkpoint remembers what
    was read, across restarts). ``available_now`` processes what is there
    and stops (backfill)."""
    trigger = AVAILABLE_NOW if available_now else {"processingTime": period}
    objs = stream_of(spark, landing, "thermo_objects", table_schemas["thermo_objects"], max_files)
    poll_rows = stream_of(spark, landing, "light_polls", table_schemas["light_polls"], max_files)
    outputs = {"temperature": objects.scan_temperature_csv(objs),
               "light": polls.ingest_light_responses(poll_rows)}
    queries = []
    for name, df in outputs.items():
        queries.append(df.writeStream.queryName(f"periodic_{name}").outputMode("append")
                       .format("parquet").option("checkpointLocation", f"{out}/checkpoints/{name}")
                       .trigger(**trigger).start(f"{out}/{name}"))
    return queries


def _replay_periodic(spark: SparkSession, tables_dir: str, out: str, waves: int) -> None:
    frames = _frames(spark, tables_dir, ["thermo_objects", "light_polls"])
    landing = Landing(f"{out}/landing")
    prepare_folders(spark, frames, landing)
    table_schemas = {n: df.schema for n, df in frames.items()}
    for lower, upper in waves_of(arrival_cuts(frames, waves)):
        land_wave(frames, landing, lower, upper)
        for q in start_periodic_ingest(spark, landing, out, table_schemas, available_now=True):
            q.awaitTermination()


def stream_periodic_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                           waves: int = DEFAULT_WAVES) -> DataFrame:
    """Backfill replay of the periodic ingestion (one restart per wave);
    returns the temperature side. The light side is at ``<out>/light``."""
    out = _out(spark, out_dir, "periodic")
    _replay_periodic(spark, tables_dir, out, waves)
    return spark.read.parquet(f"{out}/temperature")


# Raw topic source --------------------------------------------------------------

TOPIC_TABLES = {"luxmeter_messages": "luxmeter", "thermo_messages": "smartthermo"}


def topic_stream(spark: SparkSession, landing: Landing, table: str, schema, start: str = "earliest",
                 started_at: datetime | None = None) -> DataFrame:
    """A landed topic folder as a stream of raw messages. 'latest' keeps only
    messages appended (broker time) after the query started."""
    if start not in ("earliest", "latest"):
        raise ValueError("start must be 'earliest' or 'latest'")
    rows = stream_of(spark, landing, table, schema).select("partition", "offset", "broker_ts", "value")
    if start == "latest":
        started_at = started_at or datetime.now(timezone.utc)
        rows = rows.where(F.col("broker_ts") > F.lit(started_at).cast("timestamp"))
    return rows


def source_topic_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                        table: str = "luxmeter_messages", start: str = "earliest") -> DataFrame:
    """Read one landed topic as a stream from ``start``; returns every row
    the stream delivered: partition, offset, broker_ts, value."""
    if table not in TOPIC_TABLES:
        raise ValueError(f"unknown topic table {table!r}")
    out = _out(spark, out_dir, "topic-stream")
    frames = _frames(spark, tables_dir, [table])
    landing = Landing(f"{out}/landing")
    prepare_folders(spark, frames, landing)
    rows = topic_stream(spark, landing, table, frames[table].schema, start)
    q = (rows.writeStream.queryName(f"{TOPIC_TABLES[table]}_raw").format("parquet")
         .option("checkpointLocation", f"{out}/checkpoints/raw").start(f"{out}/raw"))
    _drive(frames, landing, waves_of(arrival_cuts(frames, DEFAULT_WAVES)), [q])
    return spark.read.parquet(f"{out}/raw")


