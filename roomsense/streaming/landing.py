"""Landing folders: feed rows written as files, wave by wave in arrival order.

A landing folder is what a streaming job reads. Replaying a stored table as a
stream lands its rows in arrival-time waves, so micro-batches see the data in
the order it arrived (by received_at or broker_ts), as a live feed would.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

# The arrival-time column of each feed table.
ARRIVAL = {"feed_pushes": "received_at", "luxmeter_messages": "broker_ts",
           "thermo_messages": "broker_ts", "thermo_objects": "last_modified",
           "light_polls": "polled_at"}
FUSION_TABLES = ["feed_pushes", "luxmeter_messages", "thermo_messages"]


@dataclass
class Landing:
    """One landing folder per table under ``root``."""

    root: str

    def folder(self, table: str) -> str:
        """The landing folder of one table."""
        return f"{self.root.rstrip('/')}/{table}"


def arrival_cuts(frames: dict[str, DataFrame], waves: int) -> list[datetime]:
    """``waves - 1`` inner boundaries splitting the common arrival-time range
    of all tables into equal-width waves (two scalars per table reach the
    driver)."""
    spans = [df.agg(F.min(ARRIVAL[name]), F.max(ARRIVAL[name])).first() for name, df in frames.items()]
    lows = [s[0] for s in spans if s[0] is not None]
    highs = [s[1] for s in spans if s[1] is not None]
    if not lows or waves <= 1:
        return []
    lo, hi = min(lows), max(highs)
    step = (hi - lo) / waves
    return [lo + step * i for i in range(1, waves)]


def wave_filter(arrival: str, lower: datetime | None, upper: datetime | None):
    """Rows with lower < arrival <= upper (open ends when None)."""
    cond = F.lit(True)
    if lower is not None:
        cond = cond & (F.col(arrival) > F.lit(lower).cast(T.TimestampType()))
    if upper is not None:
        cond = cond & (F.col(arrival) <= F.lit(upper).cast(T.TimestampType()))
    return cond


def land_wave(frames: dict[str, DataFrame], landing: Landing, lower: datetime | None,
              upper: datetime | None) -> None:
    """Append every table's rows with lower < arrival <= upper to its folder."""
    for name, df in frames.items():
        df.where(wave_filter(ARRIVAL[name], lower, upper)).write.mode("append").parquet(landing.folder(name))


def waves_of(cuts: list[datetime]) -> list[tuple[datetime | None, datetime | None]]:
    """The (lower, upper) bounds of the waves between the cuts."""
    bounds = [None, *cuts, None]
    return list(zip(bounds[:-1], bounds[1:]))


def stream_of(spark: SparkSession, landing: Landing, table: str, schema: T.StructType,
              max_files: int | None = None, suffix: str = "") -> DataFrame:
    """A landing folder read as a stream with the table's schema; ``suffix`` names the folders inside it
    that hold the files. ``max_files`` bounds the new files that one batch takes."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(landing.folder(table) + suffix)


def prepare_folders(spark: SparkSession, frames: dict[str, DataFrame], landing: Landing) -> None:
    """Create empty landing folders (schema only) so streams can start before
    the first wave lands."""
    for name, df in frames.items():
        spark.createDataFrame([], df.schema).write.mode("append").parquet(landing.folder(name))
