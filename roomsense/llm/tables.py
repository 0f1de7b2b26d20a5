"""Tables written between steps, and joins against sides of a checked size."""

from __future__ import annotations

import shutil
import tempfile
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomsense.session import run_folder

#: Rows of a join side that may be broadcast; beyond it Spark shuffles both sides.
BROADCAST_ROWS = 1_000_000


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` to the shared folder and read it back.

    This cuts the lineage: later steps read the files, which outlive any executor.
    """
    path = run_folder(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def broadcast_if_small(frame: DataFrame, limit: int = BROADCAST_ROWS, weight: Column | None = None) -> DataFrame:
    """Mark a stored table for broadcast if it has at most ``limit`` rows.

    For rows that hold arrays, ``weight`` counts the elements and the limit holds for their sum.
    """
    size = frame.agg(F.sum(F.lit(1) if weight is None else weight + 1)).first()[0] or 0
    return F.broadcast(frame) if size <= limit else frame


def ship_package(spark: SparkSession) -> None:
    """Give the Python workers this package, whether or not it is installed on their machines."""
    _ship(spark.sparkContext.applicationId)


@lru_cache
def _ship(application: str) -> None:
    root = Path(__file__).resolve().parents[1]
    archive = shutil.make_archive(f"{tempfile.mkdtemp(prefix='package-')}/{root.name}", "zip",
                                  root.parent, root.name)
    SparkSession.getActiveSession().sparkContext.addPyFile(archive)


def map_rows(frame: DataFrame, rows: Callable[[dict], Iterable[tuple]], schema: str,
             rows_per_batch: int = 5_000) -> DataFrame:
    """Apply ``rows`` to each row and gather the tuples it yields into Arrow batches.

    Text columns arrive as UTF-8 bytes, other columns as Python values.
    """
    return map_parts(frame, lambda row: [(x,) for x in rows(row)], schema, rows_per_batch,
                lambda parts, target: record_batch([x[0] for x in parts], target), lambda part: 1)


def map_arrays(frame: DataFrame, arrays: Callable[[dict], tuple[np.ndarray, ...]], schema: str,
               rows_per_batch: int = 50_000) -> DataFrame:
    """Like ``map_rows``, but each row gives its output rows as one numpy array per column."""
    def joined(parts: list[tuple], target: pa.Schema) -> pa.RecordBatch:
        columns = [np.concatenate(c) for c in zip(*parts)]
        return pa.RecordBatch.from_arrays(
            [pa.array(c.astype(f.type.to_pandas_dtype(), copy=False)) for c, f in zip(columns, target)], schema=target)

    return map_parts(frame, lambda row: [arrays(row)], schema, rows_per_batch, joined, lambda part: len(part[0]))


def map_parts(frame: DataFrame, parts: Callable, schema: str, most: int, joined: Callable, size: Callable) -> DataFrame:
    """Apply ``parts`` to each row and join what it gives into batches of at least ``most`` by ``size``."""
    ship_package(frame.sparkSession)
    target = _arrow_schema(frame.sparkSession, schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list = []
        count = 0
        # A few rows at a time, as long texts would otherwise stand in memory several times.
        for batch in (b.slice(at, 200) for b in batches for at in range(0, b.num_rows, 200)):
            columns = [(c.cast(pa.binary()) if pa.types.is_string(c.type) else c).to_pylist()
                       for c in batch.columns]
            for values in zip(*columns):
                for part in parts(dict(zip(batch.schema.names, values))):
                    held.append(part)
                    count += size(part)
                if count >= most:
                    yield joined(held, target)
                    held, count = [], 0
        if count:
            yield joined(held, target)

    return frame.mapInArrow(run, schema)


def record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    """Turn tuples in column order into one Arrow batch."""
    return pa.RecordBatch.from_arrays(
        [pa.array(column, field.type) for column, field in zip(zip(*rows), schema)], schema=schema)


def _arrow_schema(spark: SparkSession, schema: str) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema
    return to_arrow_schema(spark.createDataFrame([], schema).schema)
