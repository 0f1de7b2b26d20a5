"""Streaming fusion: the batch operators on streaming feeds.

Without a watermark every part stays in state, so a part however late still
joins (and state grows without bound); all parts of a room and minute share one
state row. With a watermark delay on every feed's event time, three stream-stream
joins run, state for a key is released once the watermark passes its timestamp
and later parts are dropped.

Sinks: one query computes the joins once per micro-batch and writes both the
JSON messages and the append-mode preview from the persisted batch
(``foreachBatch``). Writes are keyed by batch id (``batch=<id>`` folders,
overwritten on replay), so a batch re-run after a failure replaces its own
output and the message folder holds every row exactly once.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from roomsense.operators import decode, envelopes, fuse
from roomsense.session import ROCKSDB


def merged_stream(streams: dict[str, DataFrame], watermark: str | None = None,
                  unit: str = "F") -> DataFrame:
    """Decode and fuse streaming feeds; with ``watermark`` (e.g. '20 minutes')
    each decoded feed is watermarked on its event timestamp, which bounds the
    join state (the timestamp is a join key). Start it in ``output_mode(watermark)``."""
    pushes = streams["feed_pushes"]
    if not watermark:
        return fuse.fuse_arriving(pushes, streams["luxmeter_messages"], streams["thermo_messages"], unit)
    parts = [decode.decode_humidity(pushes), decode.decode_co2(pushes),
             decode.decode_light(streams["luxmeter_messages"]),
             decode.decode_temperature_csv_messages(streams["thermo_messages"])]
    return fuse.fuse_decoded(*(p.withWatermark("timestamp", watermark) for p in parts), unit=unit)


def output_mode(watermark: str | None = None) -> str:
    """The mode in which Spark runs ``merged_stream``. Sinks only ever append: in both modes
    a merged row comes once and is never changed."""
    return "append" if watermark else "update"


def start_preview(merged: DataFrame, query_name: str, sink: str = "console",
                  checkpoint: str | None = None, path: str | None = None,
                  trigger: dict | None = None) -> StreamingQuery:
    """Append-mode preview under ``query_name``: console, an in-memory table
    named after the query (tests), or Parquet files at ``path``."""
    writer = merged.writeStream.queryName(query_name).outputMode("append").format(sink)
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    if sink == "console":
        writer = writer.option("truncate", "false")
    writer = writer.trigger(**trigger) if trigger else writer
    return writer.start(path) if path else writer.start()


STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": ROCKSDB,
    # A batch stores what it changed, not the whole state.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@contextmanager
def state_partitions(spark: SparkSession, n: int | None, count_state: bool = True):
    """Start queries with ``n`` shuffle (state) partitions, their state in RocksDB, as it
    may outgrow the heap. A query fixes both at its first start and runs on a copy
    of the session's settings, so the session's own are restored right after.
    Without ``count_state`` progress reports do not tell the rows in state, which saves
    looking up each row before it is stored."""
    wanted = {**STATE_SETTINGS, "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": str(count_state).lower()}
    if n:
        wanted["spark.sql.shuffle.partitions"] = str(n)
    old = {key: spark.conf.get(key, None) for key in wanted}
    try:
        for key, value in wanted.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in old.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


class FusionSinks:
    """foreachBatch writer: JSON messages plus an optional preview."""

    def __init__(self, messages: str, preview: str | None = None, preview_path: str | None = None):
        self.messages = messages.rstrip("/")
        self.preview = preview
        self.preview_path = preview_path.rstrip("/") if preview_path else None

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        # The batch is computed once; it is kept only when a second sink reads it.
        twice = self.preview in ("console", "parquet")
        if twice:
            batch.persist()
        try:
            msgs = envelopes.encode_json_rows(batch).select("value")
            msgs.write.mode("overwrite").text(f"{self.messages}/batch={batch_id}")
            if self.preview == "console":
                batch.show(20, truncate=False)
            elif self.preview == "parquet" and self.preview_path:
                batch.write.mode("overwrite").parquet(f"{self.preview_path}/batch={batch_id}")
        finally:
            if twice:
                batch.unpersist()


def followed_by(write: Callable[[DataFrame, int], None], after: Callable[[], None] | None) -> Callable[[DataFrame, int], None]:
    """A foreachBatch writer that calls ``after`` once ``write`` has written a batch."""
    def both(batch: DataFrame, batch_id: int) -> None:
        write(batch, batch_id)
        after()

    return both if after else write


def start_fused_sinks(merged: DataFrame, sinks: Callable[[DataFrame, int], None], checkpoint: str, query_name: str,
                      trigger: dict | None = None, mode: str = "append") -> StreamingQuery:
    """One query appending the rows of every micro-batch to both sinks."""
    writer = (merged.writeStream.queryName(query_name).outputMode(mode)
              .foreachBatch(sinks).option("checkpointLocation", checkpoint))
    writer = writer.trigger(**trigger) if trigger else writer
    return writer.start()
