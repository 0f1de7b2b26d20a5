"""Fusion that fills minutes missing from the topics out of poll histories and snapshot files.

All sources of a measure meet in one aggregation by room and minute, which ranks them:
topic messages come first, then what can be recovered. The result says which keys no message had.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from roomsense.functions.units import to_celsius
from roomsense.operators.dedup import FEED_MEASURES

MESSAGE, RECOVERED = 0, 1


def _sourced(rows: DataFrame, feed: Column, source: int, order: list[Column]) -> DataFrame:
    """Rows in one shape: key, feed, source, their order within it and all measures."""
    measures = [m for cols in FEED_MEASURES.values() for m in cols]
    return rows.select("room_id", "timestamp", feed.alias("feed"), F.lit(source).alias("source"),
                       F.struct(*[c.alias(f"o{i}") for i, c in enumerate(order)]).alias("place"),
                       *[(F.col(m) if m in rows.columns else F.lit(None)).cast("float").alias(m) for m in measures])


def fuse_recovered(readings: DataFrame, poll_responses: DataFrame, snapshots: DataFrame, unit: str = "F") -> DataFrame:
    """The merged columns, ``light_recovered`` and ``temperature_recovered``: one row for each key with
    humidity, CO2, light and temperature.

    Humidity and CO2 come from the first delivery. Light is the value that arrived first, from messages
    or polls. Temperature is the first message's; where that is missing or null, the snapshot with the
    smallest key gives it. Null values only count where no source has another.
    """
    none = F.lit(None).cast("bigint")
    polled = (poll_responses.select("poll_id", "polled_at", F.col("resp_room_id").alias("room_id"),
                                    F.posexplode("measurements").alias("pos", "m"))
              .select("*", "m.timestamp", "m.light_level"))
    text = F.lit(None).cast("string")
    both = (_sourced(readings, F.col("feed"), MESSAGE,
                     [F.col("arrival"), text, F.lit(MESSAGE), F.col("ord1"), F.col("ord2"), F.col("ord3")])
            .unionByName(_sourced(polled, F.lit("light"), RECOVERED,
                                  [F.col("polled_at"), text, F.lit(RECOVERED), F.col("poll_id"),
                                   F.col("pos").cast("bigint"), none]))
            .unionByName(_sourced(snapshots, F.lit("temperature"), RECOVERED,
                                  [F.lit(None).cast("timestamp"), F.col("object_key"), F.lit(RECOVERED),
                                   F.col("idx").cast("bigint"), none, none]))
            .where(F.col("room_id").isNotNull() & F.col("timestamp").isNotNull()))
    sent = F.col("source") == MESSAGE

    def of(feed: str) -> Column:
        return F.col("feed") == feed

    first_temperature = F.min_by(F.struct("temperature"), F.when(of("temperature") & sent, F.col("place")))
    snapshot = F.min_by("temperature", F.when(of("temperature") & ~sent & F.col("temperature").isNotNull(), F.col("place")))
    keys = both.groupBy("room_id", "timestamp").agg(
        F.min_by(F.struct("humidity", "humidity_ratio"), F.when(of("humidity"), F.col("place"))).alias("humidity"),
        F.min_by(F.struct("co2"), F.when(of("co2"), F.col("place"))).alias("co2"),
        F.min_by("light_level", F.when(of("light") & F.col("light_level").isNotNull(), F.col("place"))).alias("light"),
        F.coalesce(first_temperature["temperature"], snapshot).alias("temperature"),
        *[F.bool_or(of(f)).alias(f"has_{f}") for f in ("light", "temperature")],
        *[F.bool_or(of(f) & sent).alias(f"sent_{f}") for f in ("light", "temperature")])
    whole = keys.where(F.col("humidity").isNotNull() & F.col("co2").isNotNull() & F.col("has_light") & F.col("has_temperature"))
    return whole.select(F.col("timestamp").alias("date"), to_celsius(F.col("temperature"), unit).alias("Temperature"),
                        F.col("humidity.humidity").alias("Humidity"), F.col("light").alias("Light"),
                        F.col("co2.co2").alias("CO2"), F.col("humidity.humidity_ratio").alias("HumidityRatio"), "room_id",
                        (~F.col("sent_light")).alias("light_recovered"),
                        (~F.col("sent_temperature")).alias("temperature_recovered"))
