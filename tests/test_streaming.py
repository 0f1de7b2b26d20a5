"""Streams equal batch: fusion, resume across a restart, watermark bounds,
latest-reading upserts, periodic ingestion and the raw topic source."""

from datetime import timedelta
from pathlib import Path

from roomsense.plans import fusion, ingest
from roomsense.sinks.messages import read_merged_messages
from roomsense.streaming import jobs
from tests import brute

MERGED = ["date", "Temperature", "Humidity", "Light", "CO2", "HumidityRatio", "room_id"]


def test_stream_fusion_equals_batch(spark, tiny_dir, scratch_dir):
    out = jobs.stream_fuse_sensors(spark, tiny_dir, scratch_dir, waves=3)
    assert brute.counter_of(out, MERGED) == brute.fused(tiny_dir)
    preview = spark.read.parquet(f"{scratch_dir}/preview").select(*MERGED)
    assert brute.counter_of(preview, MERGED) == brute.fused(tiny_dir)


def test_stream_resume_loses_and_repeats_nothing(spark, tiny_dir, scratch_dir):
    out = jobs.stream_resume(spark, tiny_dir, scratch_dir)
    assert brute.counter_of(out, MERGED) == brute.fused(tiny_dir)


def test_watermark_bounds(spark, tiny_dir, scratch_dir):
    out = brute.counter_of(jobs.stream_fuse_watermarked(spark, tiny_dir, scratch_dir), MERGED)
    full = brute.fused(tiny_dir)
    assert all(full[k] >= n for k, n in out.items())
    # lower bound: keys whose every part arrived within the delay
    arrivals = {}
    for r in brute.decoded_long(tiny_dir):
        if r["room_id"] is not None and r["timestamp"] is not None:
            key = (r["room_id"], r["timestamp"])
            late = r["arrival"].replace(tzinfo=None) - r["timestamp"]
            arrivals[key] = max(arrivals.get(key, late), late)
    on_time = {k for k, late in arrivals.items() if late <= timedelta(minutes=20)}
    for k, n in full.items():
        if (k[6], k[0]) in on_time:
            assert out[k] == n


def test_latest_reading_upsert_matches_batch(spark, tiny_dir, scratch_dir):
    got = {r["room_id"]: r["date"] for r in
           jobs.stream_latest_reading_per_room(spark, tiny_dir, scratch_dir).collect()}
    merged = fusion.fuse_sensors(spark, tiny_dir).collect()
    want = {}
    for r in merged:
        want[r["room_id"]] = max(want.get(r["room_id"], r["date"]), r["date"])
    assert got == want


def test_periodic_ingest_reads_each_object_once(spark, tiny_dir, scratch_dir):
    out = jobs.stream_periodic_ingest(spark, tiny_dir, scratch_dir)
    want = ingest.scan_temperature_csv(spark, tiny_dir)
    assert brute.counter_of(out) == brute.counter_of(want, out.columns)
    light = spark.read.parquet(f"{scratch_dir}/light")
    assert light.count() == spark.read.parquet(f"{tiny_dir}/light_polls.parquet").count()


def test_topic_source_earliest_and_latest(spark, tiny_dir, scratch_dir):
    earliest = jobs.source_topic_stream(spark, tiny_dir, f"{scratch_dir}/e")
    table = spark.read.parquet(f"{tiny_dir}/luxmeter_messages.parquet")
    assert earliest.count() == table.count()
    latest = jobs.source_topic_stream(spark, tiny_dir, f"{scratch_dir}/l", start="latest")
    assert latest.count() == 0


def test_inspection_queries(spark, tiny_dir, scratch_dir):
    out = jobs.stream_inspect_feeds(spark, tiny_dir, scratch_dir, waves=2)
    counts = {r["feed"]: r["count"] for r in out.groupBy("feed").count().collect()}
    assert counts["light"] == spark.read.parquet(f"{tiny_dir}/luxmeter_messages.parquet").count()
    assert counts["co2"] == fusion.decode_co2(spark, tiny_dir).count()


def test_watermark_bounds_join_state(spark, tiny_dir, scratch_dir):
    def state_rows(progress):
        return sum(op["numRowsTotal"] for op in progress["stateOperators"])

    unbounded = jobs.replay_fusion(spark, tiny_dir, f"{scratch_dir}/a", 3, None, None)
    bounded = jobs.replay_fusion(spark, tiny_dir, f"{scratch_dir}/b", 3, "20 minutes", None)
    assert state_rows(bounded) < state_rows(unbounded) / 2


def test_topic_messages_feed_the_same_fusion(spark, odd_dir):
    from pyspark.sql import functions as F
    from roomsense.operators import fuse
    from roomsense.streaming.kafka import topic_feeds
    pushes = spark.read.parquet(f"{odd_dir}/feed_pushes.parquet")

    def as_topic(route):
        return pushes.where(F.col("route") == route).select(
            F.lit(0).alias("partition"), F.col("push_id").alias("offset"),
            F.col("received_at").alias("broker_ts"), F.encode("body", "UTF-8").alias("value"))

    feeds = topic_feeds(as_topic("/api/moisturemate"), as_topic("/api/carbonsense"),
                        spark.read.parquet(f"{odd_dir}/luxmeter_messages.parquet"),
                        spark.read.parquet(f"{odd_dir}/thermo_messages.parquet"))
    merged = fuse.fuse_sensors(feeds["feed_pushes"], feeds["luxmeter_messages"], feeds["thermo_messages"])
    assert brute.counter_of(merged, MERGED) == brute.fused(odd_dir)


def test_latest_table_keeps_newest_and_replays_idempotently(spark, scratch_dir):
    from datetime import datetime
    from roomsense.streaming.upsert import LatestTable
    cols = "date timestamp, Temperature double, Humidity float, Light float, CO2 float, " \
           "HumidityRatio float, room_id string"

    def batch(rows):
        return spark.createDataFrame(rows, cols)

    table = LatestTable(spark, f"{scratch_dir}/latest")
    t1, t2 = datetime(2024, 1, 1, 10, 0), datetime(2024, 1, 1, 10, 5)
    table.upsert(batch([(t2, 20.0, 1.0, 1.0, 1.0, 0.1, "a"), (t1, 19.0, 1.0, 1.0, 1.0, 0.1, "b")]), 0)
    late = batch([(t1, 18.0, 1.0, 1.0, 1.0, 0.1, "a"), (t2, 21.0, 1.0, 1.0, 1.0, 0.1, "b")])
    table.upsert(late, 1)
    table.upsert(late, 1)  # a replayed batch rewrites its own version
    got = {r["room_id"]: (r["date"], r["Temperature"]) for r in table.read().collect()}
    assert got == {"a": (t2, 20.0), "b": (t2, 21.0)}
    assert table.table.versions() == [0, 1]


def test_all_parts_of_a_room_and_minute_share_one_state_row(spark, tiny_dir, scratch_dir):
    keys = {(r["room_id"], r["timestamp"]) for r in brute.decoded_long(tiny_dir)
            if r["room_id"] is not None and r["timestamp"] is not None}
    progress = jobs.replay_fusion(spark, tiny_dir, scratch_dir, 2, None, None)
    assert sum(op["numRowsTotal"] for op in progress["stateOperators"]) == len(keys)


def test_the_feeds_of_the_first_wave_share_one_batch(spark, tiny_dir, scratch_dir):
    jobs.replay_fusion(spark, tiny_dir, scratch_dir, 1, None, None, count_state=False)
    assert [folder.name for folder in Path(scratch_dir, "messages").iterdir()] == ["batch=0"]
    assert brute.counter_of(read_merged_messages(spark, f"{scratch_dir}/messages"), MERGED) == brute.fused(tiny_dir)


def test_each_later_wave_comes_in_one_batch_too(spark, tiny_dir, scratch_dir):
    jobs.replay_fusion(spark, tiny_dir, scratch_dir, 3, None, None, count_state=False)
    assert sorted(folder.name for folder in Path(scratch_dir, "messages").iterdir()) == ["batch=0", "batch=1", "batch=2"]
    assert brute.counter_of(read_merged_messages(spark, f"{scratch_dir}/messages"), MERGED) == brute.fused(tiny_dir)
