"""Kafka topics as fusion inputs and output.

The feeds arrive on four topics (moisturemate, carbonsense, luxmeter,
smartthermo). ``topic_feeds`` turns the topic streams into the shapes the
fusion operators take: light and temperature messages are used as they are,
and the humidity and CO2 topics become push rows (route by topic, body = the
message text). The same ``merged_stream`` then runs on them unchanged.

Needs the Spark Kafka connector on the classpath. The Kafka sink is
at-least-once; the offline message folder is exactly-once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from roomsense.operators import envelopes
from roomsense.operators.decode import CO2_ROUTE, HUMIDITY_ROUTE
from roomsense.schemas import TOPICS
from roomsense.streaming.fusion import merged_stream, output_mode, state_partitions

TOPIC_ROUTES = {TOPICS["humidity"]: HUMIDITY_ROUTE, TOPICS["co2"]: CO2_ROUTE}


def topic_stream(spark: SparkSession, servers: str, topic: str, start: str = "latest") -> DataFrame:
    """One topic as raw messages: partition, offset, broker_ts, value."""
    return (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
            .option("subscribe", topic).option("startingOffsets", start).load()
            .select("partition", "offset", F.col("timestamp").alias("broker_ts"), "value"))


def pushes_from_messages(messages: DataFrame, topic: str) -> DataFrame:
    """Humidity or CO2 topic messages as push rows (push_id, route, sender,
    received_at, body), so the push decoders apply unchanged."""
    route = TOPIC_ROUTES[topic]
    return messages.select(
        (F.col("partition").cast("bigint") * F.lit(1 << 40) + F.col("offset")).alias("push_id"),
        F.lit(route).alias("route"), F.lit(None).cast("string").alias("sender"),
        F.col("broker_ts").alias("received_at"), F.col("value").cast("string").alias("body"))


def topic_feeds(humidity: DataFrame, co2: DataFrame, light: DataFrame,
                temperature: DataFrame) -> dict[str, DataFrame]:
    """The four topic streams in the feed-table shapes of the fusion."""
    pushes = (pushes_from_messages(humidity, TOPICS["humidity"])
              .unionByName(pushes_from_messages(co2, TOPICS["co2"])))
    return {"feed_pushes": pushes, "luxmeter_messages": light, "thermo_messages": temperature}


def start_kafka_fusion(spark: SparkSession, servers: str, checkpoint: str, start: str = "latest",
                       watermark: str | None = None, query_name: str = "merged_to_topic",
                       trigger: dict | None = None, partitions: int | None = None) -> StreamingQuery:
    """Fuse the four feed topics and publish each merged row as one keyless
    JSON message to the merged topic, under ``checkpoint``."""
    streams = {t: topic_stream(spark, servers, t, start)
               for t in (TOPICS["humidity"], TOPICS["co2"], TOPICS["light"], TOPICS["temperature"])}
    feeds = topic_feeds(streams[TOPICS["humidity"]], streams[TOPICS["co2"]],
                        streams[TOPICS["light"]], streams[TOPICS["temperature"]])
    msgs = envelopes.encode_json_rows(merged_stream(feeds, watermark)).select("value")
    writer = (msgs.writeStream.queryName(query_name).outputMode(output_mode(watermark)).format("kafka")
              .option("kafka.bootstrap.servers", servers).option("topic", TOPICS["merged"])
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(**trigger) if trigger else writer
    with state_partitions(spark, partitions):
        return writer.start()
