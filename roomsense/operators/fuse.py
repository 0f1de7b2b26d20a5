"""Fusion of the four feeds into one merged row per room and minute.

The joins are inner equi-joins on (room_id, timestamp): keys match exactly
(case, spaces and Unicode matter, no rounding of time), null keys never match,
and repeats multiply. The same functions take batch or streaming DataFrames;
on streams Spark runs them as stateful symmetric hash joins.

Plan shape: every join keys on the same (room_id, timestamp) pair, so Spark
hash-partitions each input once and the chained joins reuse that partitioning
(one shuffle per feed, none between the joins). Where a key is skewed, adaptive
execution splits its partition and shuffles again if a later join needs it.

``fuse_arriving`` gives the same rows for streams whose parts may come at any time: it
keeps the parts of each key together, so a stream holds one state row for a key
where three joins hold one for each part and each partial result.
"""

from __future__ import annotations

from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, functions as F

from roomsense.functions.units import to_celsius
from roomsense.operators.decode import (
    decode_co2, decode_humidity, decode_light, decode_pushes, decode_temperature_csv_messages)

KEYS = ["room_id", "timestamp"]


def keyed(rows: DataFrame, *measures: str) -> DataFrame:
    """Rows with a non-null key, projected to the key and the given measures.

    The explicit not-null filter sits below the shuffle, so rows that can never
    join are dropped before they are exchanged.
    """
    return (rows.where(F.col("room_id").isNotNull() & F.col("timestamp").isNotNull())
            .select(*KEYS, *measures))


def join_humidity_co2(humidity: DataFrame, co2: DataFrame) -> DataFrame:
    """Pair humidity and CO2 rows of the same room and minute.

    Columns: room_id, timestamp, humidity, humidity_ratio, co2.
    """
    return keyed(humidity, "humidity", "humidity_ratio").join(keyed(co2, "co2"), KEYS, "inner")


def join_light(pairs: DataFrame, light: DataFrame) -> DataFrame:
    """Add the flattened light level to humidity-CO2 pairs of the same key."""
    return pairs.join(keyed(light, "light_level"), KEYS, "inner")


def join_temperature(rows: DataFrame, temperature: DataFrame) -> DataFrame:
    """Add the (Fahrenheit) temperature to humidity-CO2-light rows of the same key."""
    return rows.join(keyed(temperature, "temperature"), KEYS, "inner")


def project_merged_schema(joined: DataFrame, unit: str = "F") -> DataFrame:
    """The seven merged columns in output order, temperature in Celsius.

    ``Temperature`` replaces the input ``temperature``; names are case-sensitive.
    """
    return joined.select(
        F.col("timestamp").alias("date"),
        to_celsius(F.col("temperature"), unit).alias("Temperature"),
        F.col("humidity").alias("Humidity"),
        F.col("light_level").alias("Light"),
        F.col("co2").alias("CO2"),
        F.col("humidity_ratio").alias("HumidityRatio"),
        F.col("room_id"))


def fuse_decoded(humidity: DataFrame, co2: DataFrame, light: DataFrame,
                 temperature: DataFrame, unit: str = "F") -> DataFrame:
    """Join four decoded feeds and project the merged schema."""
    joined = join_temperature(join_light(join_humidity_co2(humidity, co2), light), temperature)
    return project_merged_schema(joined, unit)


def fuse_sensors(pushes: DataFrame, light_messages: DataFrame,
                 thermo_messages: DataFrame, unit: str = "F") -> DataFrame:
    """Flagship: raw feed messages in, merged Celsius rows per room and minute out.

    ``pushes`` holds the humidity and CO2 webhook bodies (other routes are
    ignored); ``light_messages`` and ``thermo_messages`` are topic messages with
    a binary ``value``. Works unchanged on streaming inputs.

    Each push is parsed once, as its route sends it to one side of the first
    join. The shuffles are left to the joins, so that adaptive execution can
    split a key that holds a large share of a feed.
    """
    return fuse_decoded(decode_humidity(pushes), decode_co2(pushes), decode_light(light_messages),
                        decode_temperature_csv_messages(thermo_messages), unit)


def fuse_arriving(pushes: DataFrame, light_messages: DataFrame,
                  thermo_messages: DataFrame, unit: str = "F") -> DataFrame:
    """The fusion of streaming feeds without a watermark; run it in update mode.

    Each micro-batch gives the merged rows that hold at least one part of this batch, so
    every merged row comes once, with its last part, and none is changed later. A part
    carries the time of its batch, which Spark keeps in the checkpoint: a batch that is
    run again gives the same rows.
    """
    humidity, co2, light, temperature = range(4)

    def parts(rows: DataFrame, feed: Column, value: Column, ratio: Column | None = None) -> DataFrame:
        ratio = F.lit(None).cast("float") if ratio is None else ratio
        part = F.struct(feed.alias("feed"), F.current_timestamp().alias("batch"), value.alias("value"), ratio.alias("ratio"))
        return keyed(rows.select(*KEYS, part.alias("part")), "part")

    pushed = F.when(F.col("feed") == F.lit("humidity"), F.lit(humidity)).otherwise(F.lit(co2))
    rows = (parts(decode_pushes(pushes), pushed, F.coalesce("humidity", "co2"), F.col("humidity_ratio"))
            .unionByName(parts(decode_light(light_messages), F.lit(light), F.col("light_level")))
            .unionByName(parts(decode_temperature_csv_messages(thermo_messages), F.lit(temperature), F.col("temperature")))
            # Parts of a key lie in different feeds, so lists made before the shuffle would hold one part each.
            # Times sort faster than ids of rooms, which begin alike.
            .repartition("timestamp", "room_id").groupBy("timestamp", "room_id").agg(F.collect_list("part").alias("parts")))
    feeds = {"h": humidity, "c": co2, "l": light, "t": temperature}

    def parts_of(feed: int) -> Column:
        return F.filter("parts", lambda part: part["feed"] == F.lit(feed))

    rows = rows.withColumns({f"{name}_parts": parts_of(feed) for name, feed in feeds.items()})
    rows = rows.where(reduce(and_, (F.size(f"{name}_parts") > 0 for name in feeds)))
    for name in feeds:
        rows = rows.withColumn(name, F.explode(f"{name}_parts"))
    fresh = reduce(or_, (F.col(f"{name}.batch") == F.current_timestamp() for name in feeds))
    return project_merged_schema(rows.where(fresh).select(
        *KEYS, F.col("h.value").alias("humidity"), F.col("h.ratio").alias("humidity_ratio"), F.col("c.value").alias("co2"),
        F.col("l.value").alias("light_level"), F.col("t.value").alias("temperature")), unit)
