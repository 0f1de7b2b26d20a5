"""One key holding most of a feed. All messages are made up for the test."""

import re

from pyspark.sql import functions as F

from roomsense.operators import decode, fuse
from roomsense.session import split_skewed_joins

SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


def test_fusion_splits_a_hot_key(spark, scratch_dir):
    """A stuck device sends 80% of the humidity rows for one room and minute."""
    before = {key: spark.conf.get(key, None) for key in SETTINGS}
    keys, repeats = 5_000, 20_000
    ids = spark.range(keys + repeats).withColumn("key", F.when(F.col("id") < keys, F.col("id")).otherwise(0))
    once = spark.range(keys).withColumn("key", F.col("id"))

    def body(measure):
        return F.format_string('{"timestamp": "2026-03-02T10:15:00", "room_id": "r%d", ' + measure + "}", "key", F.col("id") % 97)

    def pushes(rows, route, measure):
        return rows.select(F.col("id").alias("push_id"), F.lit(route).alias("route"), body(measure).alias("body"))

    def messages(text):
        return once.select(F.lit(0).alias("partition"), F.col("id").alias("offset"), text.cast("binary").alias("value"))

    light = F.format_string('{"room": "r%d", "measurement": {"timestamp": "2026-03-02T10:15:00", "light_level": 5}}', "key")
    tables = {
        "pushes": pushes(ids, decode.HUMIDITY_ROUTE, '"humidity": %d').union(pushes(once, decode.CO2_ROUTE, '"co2": %d')),
        "light": messages(light), "temperature": messages(body('"temperature": %d'))}
    try:
        for key, value in SETTINGS.items():
            spark.conf.set(key, value)
        split_skewed_joins(spark)
        for name, rows in tables.items():
            rows.repartition(8).write.parquet(f"{scratch_dir}/{name}")
        merged = fuse.fuse_sensors(*(spark.read.parquet(f"{scratch_dir}/{name}") for name in tables))
        assert len(merged.collect()) == keys + repeats
        plan = merged._jdf.queryExecution().executedPlan().toString()
        final = plan.split("== Initial Plan ==")[0]
        assert len(re.findall(r"SortMergeJoin\(skew=true\)", final)) == 3
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
