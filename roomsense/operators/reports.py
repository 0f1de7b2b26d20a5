"""Operational reports over the feeds: delivery repeats, arrival lag and
reporting rooms. Approximate statistics use Spark's mergeable sketches
(HyperLogLog++ and the Greenwald-Khanna quantile summary), which combine
map-side, so a hot hub or hour never needs its rows in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from roomsense.operators.decode import decode_pushes
from roomsense.operators.feeds import light_long, temperature_long

# Plain SQL (DuckDB) for the per-hub delivery report.
DUPLICATE_DELIVERY_SQL = """
SELECT sender, count(*) AS rows,
       count(*) - count(DISTINCT push_id) AS duplicate_rows,
       count(DISTINCT push_id) - count(DISTINCT (route, body)) AS resent
FROM feed_pushes GROUP BY sender
"""

def duplicate_delivery_report(pushes: DataFrame) -> DataFrame:
    """Per sender: rows, rows landed twice (rows minus distinct push_id) and
    bodies resent under a new id (distinct push_id minus distinct (route, body))."""
    per_id = (pushes.groupBy("sender", "push_id")
              .agg(F.count(F.lit(1)).alias("copies"), F.first("route").alias("route"),
                   F.first("body").alias("body")))
    per_body = (per_id.groupBy("sender", "route", "body")
                .agg(F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("ids")))
    return (per_body.groupBy("sender")
            .agg(F.sum("rows").alias("rows"), F.sum("ids").alias("ids"),
                 F.count(F.lit(1)).alias("bodies"))
            .select("sender", F.col("rows").cast("bigint").alias("rows"),
                    (F.col("rows") - F.col("ids")).cast("bigint").alias("duplicate_rows"),
                    (F.col("ids") - F.col("bodies")).cast("bigint").alias("resent")))


def feed_arrival_lag_quantiles(readings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per feed: n, approximate p50/p90/p99 of arrival lag in seconds (rank
    error at most n/accuracy) and the exact maximum lag."""
    return _lag_quantiles(readings, ["feed"], accuracy)


def feed_lag_by_hub(pushes: DataFrame, light_messages: DataFrame, thermo_messages: DataFrame,
                    rooms: DataFrame, accuracy: int = 10000) -> DataFrame:
    """The same per hub and feed, to find hubs that need their own watermark delay.

    A push names its hub as the sender. Light and temperature readings belong to
    the hub of their room's site, or to a null hub if the room is not registered."""
    sent = (decode_pushes(pushes, keep=["received_at", "sender"])
            .select(F.col("sender").alias("hub"), "feed", "timestamp", F.col("received_at").alias("arrival")))
    published = (light_long(light_messages).unionByName(temperature_long(thermo_messages))
                 .select("room_id", "feed", "timestamp", "arrival"))
    hubs = rooms.groupBy("room_id").agg(F.concat(F.lit("hub-"), F.min("site_id")).alias("hub"))
    return _lag_quantiles(sent.unionByName(published.join(hubs, "room_id", "left").drop("room_id")),
                          ["hub", "feed"], accuracy)


def _lag_quantiles(readings: DataFrame, keys: list[str], accuracy: int) -> DataFrame:
    lag = ((F.unix_micros("arrival") - F.unix_micros("timestamp")) / F.lit(1e6)).alias("lag")
    q = F.percentile_approx("lag", [0.5, 0.9, 0.99], accuracy)
    out = (readings.where(F.col("timestamp").isNotNull()).select(*keys, lag)
           .groupBy(*keys)
           .agg(F.count(F.lit(1)).alias("n"), q.alias("q"), F.max("lag").alias("max_lag")))
    return out.select(*keys, "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                      F.col("q")[2].alias("p99"), "max_lag")


def approx_reporting_rooms_per_hour(readings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC hour with readings: an estimate of distinct room ids over all
    four feeds (HyperLogLog++, relative standard deviation ``rsd``)."""
    keyed = readings.where(F.col("room_id").isNotNull() & F.col("timestamp").isNotNull())
    return (keyed.groupBy(F.date_trunc("hour", "timestamp").alias("hour"))
            .agg(F.approx_count_distinct("room_id", rsd).alias("rooms")))

