"""Checks of room ids against the room register.

Ids compare exactly: case, spaces and Unicode matter; retired rooms are still
registered. The register grows with the data, so joins against it are left to
Spark's size-based choice (broadcast only under the configured threshold).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

ERROR_FORMAT = "Room %s not exists!"


# Plain SQL (DuckDB): light-poll lookups checked against the register.
VALIDATE_ROOMS_SQL = """
SELECT p.poll_id, p.room_id, r.room_id IS NOT NULL AS valid,
       CASE WHEN r.room_id IS NULL THEN 'Room ' || p.room_id || ' not exists!' END AS error
FROM light_polls p LEFT JOIN (SELECT DISTINCT room_id FROM rooms) r ON p.room_id = r.room_id
"""

def registered_ids(rooms: DataFrame) -> DataFrame:
    """Distinct non-null room ids of the register."""
    return rooms.select("room_id").where(F.col("room_id").isNotNull()).distinct()


def validate_rooms(lookups: DataFrame, rooms: DataFrame, id_col: str = "poll_id") -> DataFrame:
    """Flag each lookup: valid when its room_id is registered; else the error
    text 'Room <id> not exists!'. Columns: <id_col>, room_id, valid, error."""
    known = registered_ids(rooms).select("room_id", F.lit(True).alias("known"))
    flagged = lookups.select(id_col, "room_id").join(known, "room_id", "left")
    valid = F.coalesce(F.col("known"), F.lit(False))
    return flagged.select(id_col, "room_id", valid.alias("valid"),
                          F.when(~valid, F.format_string(ERROR_FORMAT, F.col("room_id"))).alias("error"))


def split_valid(flagged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows, rejected rows) of ``validate_rooms`` output."""
    return flagged.where(F.col("valid")), flagged.where(~F.col("valid"))


def unknown_room_readings(readings: DataFrame, rooms: DataFrame) -> DataFrame:
    """Readings per feed and unregistered room id (verbatim), repeats counted.

    Input: the long feed table. Counts are combined per (feed, room_id) before
    the anti join, so only one row per distinct id meets the register.
    """
    per_id = (readings.where(F.col("room_id").isNotNull())
              .groupBy("feed", "room_id").agg(F.count(F.lit(1)).alias("readings")))
    return per_id.join(registered_ids(rooms), "room_id", "left_anti").select("feed", "room_id", "readings")
