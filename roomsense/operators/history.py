"""Latest-reading and recent-history queries.

Ranking per room uses ``row_number() <= n`` over a room window; Spark plans it
with a WindowGroupLimit, so each map task keeps at most n rows per room before
the shuffle and a room with a huge history never lands whole in one task.
Global "most recent" picks are bounded top-k (a limit is the feature there).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F
from pyspark.sql import types as T

from roomsense.schemas import READING

HISTORY_DEPTH = 15


# Plain SQL (DuckDB) for the snapshot picks; strings compare byte-wise.
LATEST_SNAPSHOT_SQL = """
SELECT object_key, last_modified, body FROM thermo_objects
WHERE right(object_key, 4) = '.csv' ORDER BY object_key DESC LIMIT 1
"""
LATEST_SNAPSHOT_PER_CONTROLLER_SQL = """
SELECT prefix, object_key, last_modified, body FROM (
  SELECT regexp_extract(object_key, '^(.*/)', 1) AS prefix, object_key, last_modified, body,
         row_number() OVER (PARTITION BY regexp_extract(object_key, '^(.*/)', 1)
                            ORDER BY object_key DESC) AS rn
  FROM thermo_objects WHERE right(object_key, 4) = '.csv')
WHERE rn = 1
"""

def keyed_light(flat_light: DataFrame) -> DataFrame:
    """(room_id, timestamp, light_level) with a non-null key, repeats kept."""
    return (flat_light.where(F.col("room_id").isNotNull() & F.col("timestamp").isNotNull())
            .select("room_id", "timestamp", "light_level"))


def light_readings(flat_light: DataFrame) -> DataFrame:
    """Distinct keyed light readings; repeated messages count once."""
    return keyed_light(flat_light).distinct()


def last_n_per_room(readings: DataFrame, n: int = HISTORY_DEPTH) -> DataFrame:
    """The n newest readings of every room, ``pos`` 1 = oldest kept.

    Order is timestamp, ties broken by light_level (larger kept, null lowest).
    Repeated readings count once; they are removed after the pick by rank, so
    that older history is dropped before any shuffle.
    Columns: room_id, pos, timestamp, light_level.
    """
    newest = Window.partitionBy("room_id").orderBy(F.col("timestamp").desc(),
                                                   F.col("light_level").desc_nulls_last())
    kept = (readings.withColumn("rank", F.dense_rank().over(newest)).where(F.col("rank") <= n)
            .select("room_id", "timestamp", "light_level").distinct())
    oldest = Window.partitionBy("room_id").orderBy(F.col("timestamp").asc(),
                                                   F.col("light_level").asc_nulls_first())
    return kept.select("room_id", F.row_number().over(oldest).cast("int").alias("pos"),
                       "timestamp", "light_level")


def collect_light_history(rooms: DataFrame, last_n: DataFrame) -> DataFrame:
    """Each registered room's kept readings as an oldest-first array of
    {timestamp, light_level}; a room without readings gets an empty array.

    Arrays are bounded by the history depth, so no group grows with the data.
    """
    nested = (last_n.groupBy("room_id")
              .agg(F.array_sort(F.collect_list(F.struct("pos", "timestamp", "light_level")))
                   .alias("items")))
    readings = F.transform(F.col("items"), lambda s: F.struct(
        s["timestamp"].alias("timestamp"), s["light_level"].alias("light_level")))
    empty = F.array().cast(T.ArrayType(READING))
    registered = rooms.select("room_id").distinct()
    return (registered.join(nested, "room_id", "left")
            .select("room_id", F.coalesce(readings, empty).alias("measurements")))


def retain_recent_minutes(readings: DataFrame, n: int = HISTORY_DEPTH) -> DataFrame:
    """Readings at the n greatest distinct timestamps over all rooms.

    This counts keys, not an interval. The key set is a bounded top-n (at most
    n rows), so it is broadcast into a semi join.
    """
    recent = readings.select("timestamp").distinct().orderBy(F.col("timestamp").desc()).limit(n)
    return (readings.join(F.broadcast(recent), "timestamp", "left_semi")
            .select("room_id", "timestamp", "light_level"))


def lookup_room_light(readings: DataFrame, rooms: DataFrame, room_id: str,
                      n: int = HISTORY_DEPTH) -> DataFrame:
    """One room's last n readings, oldest first; no rows for an unknown room."""
    known = rooms.where(F.col("room_id") == F.lit(room_id)).select("room_id")
    mine = readings.where(F.col("room_id") == F.lit(room_id)).join(known, "room_id", "left_semi")
    return last_n_per_room(mine, n)


def latest_light_reading(responses: DataFrame) -> DataFrame:
    """The last array element of each poll response by position, whatever its
    timestamp; empty, error and unparseable responses give no row."""
    last = F.try_element_at(F.col("measurements"), F.lit(-1))
    return (responses.where(F.size("measurements") > 0)
            .select("poll_id", "room_id", last["timestamp"].alias("timestamp"),
                    last["light_level"].alias("light_level")))


def latest_per_room(merged: DataFrame) -> DataFrame:
    """Each room's merged row with the greatest date (all seven columns).

    An aggregate (``max_by``) rather than a window, so it combines map-side
    and a room holding a large share of rows never needs one task's memory.
    """
    cols = ["date", "Temperature", "Humidity", "Light", "CO2", "HumidityRatio"]
    best = merged.groupBy("room_id").agg(F.max_by(F.struct(*cols), F.col("date")).alias("r"))
    return best.select("room_id", *[F.col(f"r.{c}").alias(c) for c in cols])


def recent_history_per_room(merged: DataFrame, n: int = HISTORY_DEPTH) -> DataFrame:
    """Each room's n merged rows with the greatest date, pos 1 = oldest kept."""
    newest = Window.partitionBy("room_id").orderBy(F.col("date").desc())
    kept = merged.withColumn("rank", F.row_number().over(newest)).where(F.col("rank") <= n)
    oldest = Window.partitionBy("room_id").orderBy(F.col("date").asc())
    return kept.select("room_id", F.row_number().over(oldest).cast("int").alias("pos"),
                       "date", "Temperature", "Humidity", "Light", "CO2", "HumidityRatio")


def recover_light_minutes(poll_responses: DataFrame, flat_light: DataFrame) -> DataFrame:
    """Light per exact key from every poll history element and every light
    message. light_level is the earliest-arriving non-null value;
    from_polls_only is true when no light message has the key."""
    from_polls = (poll_responses
                  .select("poll_id", "polled_at", F.col("resp_room_id").alias("room_id"),
                          F.posexplode("measurements").alias("pos", "m"))
                  .select("room_id", F.col("m.timestamp").alias("timestamp"),
                          F.col("m.light_level").alias("light_level"),
                          F.col("polled_at").alias("arrival"),
                          F.lit(1).alias("source"), F.col("poll_id").alias("id1"),
                          F.col("pos").cast("bigint").alias("id2")))
    from_messages = flat_light.select(
        "room_id", "timestamp", "light_level", F.col("broker_ts").alias("arrival"),
        F.lit(0).alias("source"), F.col("partition").cast("bigint").alias("id1"),
        F.col("offset").alias("id2"))
    both = (from_polls.unionByName(from_messages)
            .where(F.col("room_id").isNotNull() & F.col("timestamp").isNotNull()))
    order = F.struct(F.col("light_level").isNull(), "arrival", "source", "id1", "id2")
    return (both.groupBy("room_id", "timestamp")
            .agg(F.min_by("light_level", order).alias("light_level"),
                 (F.min("source") == F.lit(1)).alias("from_polls_only")))


def latest_snapshot(csv_objects: DataFrame) -> DataFrame:
    """The object with the greatest key (binary string order); none if empty.

    The key is found first, so that the scan reads bodies only where it can stand.
    """
    greatest = csv_objects.agg(F.max("object_key")).first()[0]
    return (csv_objects.where(F.col("object_key") == F.lit(greatest)).limit(1)
            .select("object_key", "last_modified", "body"))


def latest_snapshot_per_controller(csv_objects: DataFrame) -> DataFrame:
    """Per controller prefix (key up to its last '/'), the greatest key.

    The keys are picked first; only the picked objects' bodies are grouped.
    """
    prefix = F.regexp_extract(F.col("object_key"), r"^(.*/)", 1)
    greatest = csv_objects.groupBy(prefix.alias("prefix")).agg(F.max("object_key").alias("object_key"))
    best = (csv_objects.join(greatest.select("object_key"), "object_key", "left_semi").withColumn("prefix", prefix)
            .groupBy("prefix")
            .agg(F.max_by(F.struct("object_key", "last_modified", "body"), F.col("object_key"))
                 .alias("o")))
    return best.select("prefix", "o.object_key", "o.last_modified", "o.body")


def room_conditions_hourly(merged: DataFrame) -> DataFrame:
    """Per room and UTC hour of merged readings: count, mean/min/max
    Temperature (Celsius), and mean Humidity, Light, CO2 and HumidityRatio.
    Means skip nulls; NaN measures propagate as Spark's aggregates define."""
    return (merged.groupBy("room_id", F.date_trunc("hour", "date").alias("hour"))
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.avg("Temperature").alias("avg_temperature"),
                 F.min("Temperature").alias("min_temperature"),
                 F.max("Temperature").alias("max_temperature"),
                 F.avg("Humidity").alias("avg_humidity"),
                 F.avg("Light").alias("avg_light"),
                 F.avg("CO2").alias("avg_co2"),
                 F.avg("HumidityRatio").alias("avg_humidity_ratio")))


def silent_rooms(rooms: DataFrame, readings: DataFrame) -> DataFrame:
    """Registered rooms still in service (no retired_at) with the time of
    their last keyed reading in any feed and the minutes since then, measured
    from the newest reading of all rooms. A room never heard from has null
    last_seen and silent_minutes.

    The overall newest time is a scalar subquery over the per-room maxima, whose
    shuffle both uses share.
    """
    keyed = readings.where(F.col("room_id").isNotNull() & F.col("timestamp").isNotNull())
    last = keyed.groupBy("room_id").agg(F.max("timestamp").alias("last_seen"))
    newest = last.agg(F.max("last_seen")).scalar()
    active = rooms.where(F.col("retired_at").isNull()).select("room_id").distinct()
    joined = active.join(last, "room_id", "left")
    silent = (F.unix_seconds(newest) - F.unix_seconds(F.col("last_seen"))) / F.lit(60.0)
    return joined.select("room_id", "last_seen", silent.alias("silent_minutes"))
