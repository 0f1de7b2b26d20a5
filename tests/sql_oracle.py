"""Run plain SQL statements in DuckDB over the landed Parquet tables and compare
multisets with Spark results (timestamps as naive UTC, floats rounded)."""

from __future__ import annotations

import math
from collections import Counter
from datetime import datetime, timezone

import duckdb

TABLES = ["feed_pushes", "luxmeter_messages", "thermo_messages", "thermo_objects", "light_polls",
          "rooms", "occupancy_labels", "occupancy_history", "measurement_files"]


def _norm(v):
    if isinstance(v, datetime):
        return v.astimezone(timezone.utc).replace(tzinfo=None) if v.tzinfo else v
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def duckdb_rows(base: str, sql: str) -> tuple[list[str], Counter]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, Counter(tuple(_norm(v) for v in row) for row in rel.fetchall())


def spark_rows(df, cols) -> Counter:
    return Counter(tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect())
