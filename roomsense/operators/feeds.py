"""All four decoded feeds as one long table of readings.

Columns: feed ('humidity', 'co2', 'light', 'temperature'), room_id, timestamp,
arrival (received_at or broker_ts), the arrival tie-breakers ord1..ord3
(push_id; or partition, offset, line), message_id, line, and the measures
humidity, humidity_ratio, co2, light_level, temperature (those a feed does not
carry are null). Repeats are kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from roomsense.operators.decode import decode_light, decode_pushes, decode_temperature_csv_messages

MEASURES = {"humidity": "float", "humidity_ratio": "float", "co2": "float",
            "light_level": "float", "temperature": "float"}
LONG_COLUMNS = ["feed", "room_id", "timestamp", "arrival", "ord1", "ord2", "ord3",
                "message_id", "line", *MEASURES]


def _long(rows: DataFrame, feed: str, arrival: str, ords: list[Column], message_id: Column,
          line: Column) -> DataFrame:
    ords = ords + [F.lit(0).cast("bigint")] * (3 - len(ords))
    measures = [(F.col(m) if m in rows.columns else F.lit(None)).cast(t).alias(m)
                for m, t in MEASURES.items()]
    return rows.select(F.lit(feed).alias("feed"), "room_id", "timestamp",
                       F.col(arrival).alias("arrival"),
                       *[o.cast("bigint").alias(f"ord{i + 1}") for i, o in enumerate(ords)],
                       message_id.alias("message_id"), line.cast("int").alias("line"), *measures)


def _message_id() -> Column:
    return F.concat_ws(":", F.col("partition").cast("string"), F.col("offset").cast("string"))


def pushes_long(pushes: DataFrame) -> DataFrame:
    """Humidity and CO2 pushes in the long shape from a single parse."""
    rows = decode_pushes(pushes, keep=["received_at"])
    cols = [F.col("feed")] + [F.col(c) for c in LONG_COLUMNS[1:]]
    shaped = rows.select(
        "feed", "room_id", "timestamp", F.col("received_at").alias("arrival"),
        F.col("push_id").cast("bigint").alias("ord1"), F.lit(0).cast("bigint").alias("ord2"),
        F.lit(0).cast("bigint").alias("ord3"), F.col("push_id").cast("string").alias("message_id"),
        F.lit(0).alias("line"),
        *[(F.col(m) if m in rows.columns else F.lit(None)).cast(t).alias(m) for m, t in MEASURES.items()])
    return shaped.select(*cols)


def light_long(messages: DataFrame) -> DataFrame:
    """Light messages in the long shape."""
    rows = decode_light(messages, keep=["broker_ts"])
    return _long(rows, "light", "broker_ts", [F.col("partition"), F.col("offset")],
                 _message_id(), F.lit(0))


def temperature_long(messages: DataFrame) -> DataFrame:
    """Temperature readings (both forms) in the long shape."""
    rows = decode_temperature_csv_messages(messages, keep=["broker_ts"])
    return _long(rows, "temperature", "broker_ts",
                 [F.col("partition"), F.col("offset"), F.col("line")], _message_id(), F.col("line"))


def feed_readings(pushes: DataFrame, light_messages: DataFrame,
                  thermo_messages: DataFrame) -> DataFrame:
    """The four decoded feeds in one long table (see module docstring)."""
    return (pushes_long(pushes)
            .unionByName(light_long(light_messages))
            .unionByName(temperature_long(thermo_messages)))


def with_key(readings: DataFrame) -> DataFrame:
    """Readings whose room_id and timestamp are both non-null."""
    return readings.where(F.col("room_id").isNotNull() & F.col("timestamp").isNotNull())
