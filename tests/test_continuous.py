"""Jobs that run again and again: landing, topics, retention, backfills and bounded batches.

All readings are made up for the tests or come from the small tables.
"""

from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from roomsense.operators import decode, history
from roomsense.plans import jobs, quality
from roomsense.sinks.versions import VersionedTable
from roomsense.streaming import jobs as streaming
from roomsense.streaming.landing import FUSION_TABLES, Landing

DAY = datetime(2026, 3, 2)
PUSHES = "push_id long, route string, sender string, received_at timestamp, body string"
MESSAGES = "partition int, offset long, broker_ts timestamp, value binary"


def multiset(frame) -> Counter:
    return Counter(str(tuple(r)) for r in frame.collect())


def collect(spark, root, out, schema, **options):
    streaming.start_push_collection(spark, Landing(root), out, schema, {"availableNow": True}, **options).awaitTermination()


def test_each_delivery_lands_once_over_restarts_and_new_runs(spark, scratch_dir):
    rows = [(i, decode.HUMIDITY_ROUTE if i % 3 else "/api/other", "hub", DAY + timedelta(hours=7 * i), f"body {i} ") for i in range(12)]
    frame = spark.createDataFrame(rows + rows[:4], PUSHES)
    folder, out = f"{scratch_dir}/feed_pushes", f"{scratch_dir}/out"
    frame.limit(6).write.parquet(folder)
    collect(spark, scratch_dir, out, frame.schema)
    frame.write.mode("append").parquet(folder)
    collect(spark, scratch_dir, out, frame.schema)
    # A second job over the same pushes, whose checkpoint knows nothing of the first.
    collect(spark, scratch_dir, out, frame.schema, checkpoint=f"{scratch_dir}/another")
    landed = spark.read.parquet(f"{out}/{jobs.RAW_PUSHES}").orderBy("push_id").collect()
    assert [(r["push_id"], r["feed"], r["received_at"], r["body"]) for r in landed] == [
        (r[0], "humidity", r[3], r[4]) for r in rows if r[1] == decode.HUMIDITY_ROUTE]
    rejected = spark.read.parquet(f"{out}/{jobs.REJECTED_PUSHES}")
    assert sorted((r["push_id"], r["route"]) for r in rejected.collect()) == [(i, "/api/other") for i in (0, 3, 6, 9)]


def test_a_backlog_is_worked_off_in_bounded_batches(spark, scratch_dir):
    frame = spark.createDataFrame([(i, decode.CO2_ROUTE, "hub", DAY, "{}") for i in range(40)], PUSHES)
    frame.repartition(8).write.parquet(f"{scratch_dir}/feed_pushes")
    query = streaming.start_push_collection(spark, Landing(scratch_dir), f"{scratch_dir}/out", frame.schema,
                                            {"availableNow": True}, max_files=3)
    query.awaitTermination()
    assert len([p for p in query.recentProgress if p["numInputRows"]]) == 3
    assert spark.read.parquet(f"{scratch_dir}/out/{jobs.RAW_PUSHES}").count() == 40


def light(room: str, minute: int, level: float, offset: int, landed: int) -> tuple:
    body = f'{{"room_id": "{room}", "measurements": {{"timestamp": "{(DAY + timedelta(minutes=minute)).isoformat()}", "light_level": {level}}}}}'
    return 0, offset, DAY + timedelta(minutes=landed), bytearray(body.encode())


@pytest.mark.parametrize("cuts", [[], [5], [17, 18, 30]])
def test_light_history_is_the_same_after_any_runs(spark, scratch_dir, cuts):
    rows = [light(r, m, m + 0.5, 2 * m + i, m) for m in range(25) for i, r in enumerate("ab")]
    rows += [light("late", 24 - k, 9.0, 100 + k, 40) for k in (1, 14, 15, 20)]
    messages = spark.createDataFrame(rows, MESSAGES)
    removed = []
    for cut in [*cuts, 50, 50]:
        removed.append(jobs.retain_light_history(
            spark, messages.where(F.col("broker_ts") <= F.lit(DAY + timedelta(minutes=cut))), scratch_dir))
    kept = VersionedTable(spark, f"{scratch_dir}/{jobs.LIGHT_HISTORY}").read().drop("landed")
    expected = history.retain_recent_minutes(history.light_readings(decode.decode_light(messages)))
    assert multiset(kept) == multiset(expected) and kept.count() == 32
    assert removed[-1] == []
    if cuts == [17, 18, 30]:
        assert [len(r) for r in removed] == [0, 1, 6, 0, 0]


def test_versions_keep_a_few_and_replay_gives_the_same(spark, scratch_dir):
    table = VersionedTable(spark, f"{scratch_dir}/t")
    for version in range(7):
        held = table.before(version)
        rows = spark.range(version, version + 1)
        table.write(rows if held is None else held.union(rows), version)
    assert table.versions() == [4, 5, 6]
    table.write(table.before(6).union(spark.range(6, 7)), 6)
    assert sorted(r["id"] for r in table.read().collect()) == list(range(7))


def test_backfill_of_a_day_without_rows_empties_it(spark, tiny_dir, scratch_dir):
    table = f"{scratch_dir}/merged"
    jobs.backfill_days(spark, tiny_dir, table)
    before = spark.read.parquet(table)
    day = before.agg(F.min("day")).first()[0]
    others = before.where(F.col("day") != F.lit(day)).count()
    without = f"{scratch_dir}/tables"
    for name in FUSION_TABLES:
        rows = spark.read.parquet(f"{tiny_dir}/{name}.parquet")
        (rows.limit(0) if name == "feed_pushes" else rows).write.parquet(f"{without}/{name}.parquet")
    jobs.backfill_days(spark, without, table, [day.isoformat(), "2001-01-01"])
    after = spark.read.parquet(table)
    assert after.count() == others > 0 and after.where(F.col("day") == F.lit(day)).isEmpty()


def test_recovered_minutes_add_to_the_plain_fusion(spark, odd_dir, scratch_dir):
    merged = jobs.fuse_recovered_minutes_job(spark, odd_dir, scratch_dir)
    plain = quality.fuse_sensors_deduped(spark, odd_dir)
    sent = merged.where(~F.col("light_recovered") & ~F.col("temperature_recovered"))
    assert multiset(sent.select("room_id", "date")) == multiset(plain.select("room_id", "date"))
    assert merged.groupBy("room_id", "date").count().where("count > 1").isEmpty()
    assert merged.where("light_recovered").count() > 0 and merged.where("temperature_recovered").count() > 0
