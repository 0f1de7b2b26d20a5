"""Sources, encodings and the write jobs: round trips and rerun behaviour."""

import json
from collections import Counter

from pyspark.sql import functions as F

from roomsense.plans import fusion, ingest, jobs
from roomsense.sources import pushes
from tests import brute


def test_ingest_push_keeps_bodies_and_repeats(spark, odd_dir):
    all_rows = brute.rows(odd_dir, "feed_pushes")
    for feed, route, fn in [("humidity", "/api/moisturemate", jobs.ingest_humidity_push),
                            ("co2", "/api/carbonsense", jobs.ingest_co2_push)]:
        want = Counter((r["push_id"], r["body"]) for r in all_rows if r["route"] == route)
        got = fn(spark, odd_dir)
        assert Counter((r["push_id"], r["body"]) for r in got.collect()) == want
        assert {r["feed"] for r in got.select("feed").distinct().collect()} == {feed}


def test_unknown_feed_name_raises(spark):
    df = spark.createDataFrame([], "push_id bigint, route string, received_at timestamp, body string")
    try:
        pushes.ingest_push(df, "windsense")
    except ValueError:
        return
    raise AssertionError("unknown feed accepted")


def test_push_collect_job_splits_routes(spark, odd_dir, scratch_dir):
    landed = jobs.push_collect_job(spark, odd_dir, scratch_dir)
    all_rows = brute.rows(odd_dir, "feed_pushes")
    known = [r for r in all_rows if r["route"] in ("/api/moisturemate", "/api/carbonsense")]
    assert landed.count() == len(known)
    rejected = spark.read.parquet(f"{scratch_dir}/rejected_pushes")
    assert rejected.count() == len(all_rows) - len(known)
    assert rejected.where(F.col("route").isin("/api/moisturemate", "/api/carbonsense")).count() == 0


def test_scan_temperature_csv_brute(spark, odd_dir):
    want = Counter()
    for r in brute.rows(odd_dir, "thermo_objects"):
        if not r["object_key"].endswith(".csv"):
            continue
        for line, ts, room, t in brute.decode_thermo_value(json.dumps(r["body"]).encode()):
            cells = r["body"].splitlines()[line].split(",")
            idx = int(cells[0]) if cells[0].strip().lstrip("-").isdigit() else None
            want[(r["object_key"], idx, ts, room, brute.norm(t))] += 1
    got = brute.counter_of(ingest.scan_temperature_csv(spark, odd_dir))
    assert got == want


def test_filter_csv_objects_is_exact_suffix(spark, odd_dir):
    keys = {r["object_key"] for r in ingest.filter_csv_objects(spark, odd_dir).collect()}
    all_keys = [r["object_key"] for r in brute.rows(odd_dir, "thermo_objects")]
    assert keys == {k for k in all_keys if k.endswith(".csv")}


def test_bytes_to_text_law(spark, odd_dir):
    rows = ingest.bytes_to_text(spark, odd_dir).collect()
    values = {("luxmeter", r["partition"], r["offset"]): r["value"]
              for r in brute.rows(odd_dir, "luxmeter_messages")}
    checked = 0
    for r in rows:
        if r["topic"] == "luxmeter":
            raw = values[("luxmeter", r["partition"], r["offset"])]
            try:
                raw.decode("utf-8")
                ok = True
            except UnicodeDecodeError:
                ok = False
            assert r["valid"] == ok
            assert r["text"] == raw.decode("utf-8", "replace")
            if ok:
                assert r["text"].encode("utf-8") == raw
            checked += 1
    assert checked == len(values)


def test_parse_json_permissive_flags(spark):
    bodies = ['{"timestamp": "2024-01-01T10:00:00", "room_id": "a", "humidity": 1.5}',
              '{"timestamp": "2024-01-01T10:00:00", "room_id": "a", "humidity": "1.5"}',
              '{"timestamp": 1704103200, "room_id": "a", "humidity": NaN, "fw": "1"}',
              '{"timestamp": "nope"}', '[1]', '{"timest', '', '{"co2": 5}',
              '{"timestamp": 1704103200, "room_id": "b", "humidity": NaN, "humidity_ratio": "0.1"}']
    df = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "push_id bigint, body string")
    from roomsense import schemas
    from roomsense.operators.decode import parse_into_columns
    out = {r["push_id"]: r for r in parse_into_columns(df, ["push_id"], F.col("body"), schemas.HUMIDITY,
                                                        with_corrupt=True).collect()}
    assert [out[i]["corrupt"] for i in range(len(bodies))] == [False, True, False, True, True, True, False, False,
                                                               True]
    assert out[8]["room_id"] == "b" and out[8]["humidity"] != out[8]["humidity"]
    assert out[8]["humidity_ratio"] is None
    assert out[1]["room_id"] == "a" and out[1]["humidity"] is None
    assert out[5]["timestamp"] is None and out[5]["room_id"] is None


def test_encodings_round_trip(spark, odd_dir):
    enc = fusion.encode_json_rows(spark, odd_dir)
    parsed = enc.select("*", F.from_json("value", "date timestamp, Temperature double, Humidity float, "
                                         "Light float, CO2 float, HumidityRatio float, room_id string").alias("p"))
    for c in ["date", "Temperature", "Humidity", "Light", "CO2", "HumidityRatio", "room_id"]:
        bad = parsed.where(~F.col(c).eqNullSafe(F.col(f"p.{c}")) & ~(F.isnan(c) if c not in ("date", "room_id") else F.lit(False)))
        assert bad.count() == 0, c
    first = enc.first()
    assert list(json.loads(first["value"]).keys()) == [k for k in ["date", "Temperature", "Humidity", "Light", "CO2",
                                                                   "HumidityRatio", "room_id"] if first[k] is not None]
    csv = ingest.encode_csv_message(spark, odd_dir).collect()
    bodies = {r["object_key"]: r["body"] for r in brute.rows(odd_dir, "thermo_objects")}
    for r in csv:
        assert r["value"].startswith('"') and json.loads(r["value"]) == bodies[r["object_key"]]


def test_floor_and_snapshot_keys(spark, odd_dir):
    r = ingest.floor_to_minute(spark, odd_dir).first()
    assert r["minute"].second == 0 and r["minute_text"] == r["minute"].strftime("%Y-%m-%dT%H:%M:%S")
    keys = ingest.snapshot_object_key(spark, odd_dir).orderBy("minute").collect()
    assert [k["object_key"] for k in keys] == sorted(k["object_key"] for k in keys)
    assert keys[0]["object_key"] == "smart_thermo/" + keys[0]["minute"].strftime("%Y-%m-%dT%H:%M:%S") + ".csv"


def test_fahrenheit_to_celsius_values(spark):
    from roomsense.functions import to_celsius
    df = spark.createDataFrame([(-40.0,), (32.0,), (212.0,), (None,), (float("nan"),)], "t float")
    out = [r[0] for r in df.select(to_celsius(F.col("t"))).collect()]
    assert out[:4] == [-40.0, 0.0, 100.0, None] and out[4] != out[4]
    assert [r[0] for r in df.select(to_celsius(F.col("t"), "C")).collect()][:3] == [-40.0, 32.0, 212.0]


def test_fuse_sensors_job_writes_table_and_messages(spark, odd_dir, scratch_dir):
    merged = jobs.fuse_sensors_job(spark, odd_dir, scratch_dir)
    want = brute.fused(odd_dir)
    assert brute.counter_of(merged) == want
    from roomsense.sinks.messages import read_merged_messages
    assert brute.counter_of(read_merged_messages(spark, f"{scratch_dir}/merged")) == want


def test_backfill_rerun_replaces_one_day(spark, tiny_dir, scratch_dir):
    table = jobs.backfill_merged_by_day(spark, tiny_dir, scratch_dir)
    want = brute.fused(tiny_dir)
    assert brute.counter_of(table, ["date", "Temperature", "Humidity", "Light", "CO2", "HumidityRatio",
                                    "room_id"]) == want
    days = sorted({r["day"] for r in table.select("day").distinct().collect()})
    jobs.backfill_days(spark, tiny_dir, f"{scratch_dir}/merged_by_day", [days[-1].isoformat()])
    again = jobs.read_day_partitioned(spark, f"{scratch_dir}/merged_by_day")
    assert again.count() == sum(want.values())


def test_extract_jobs_publish_once(spark, odd_dir, scratch_dir):
    first = jobs.light_extract_job(spark, odd_dir, scratch_dir).count()
    assert jobs.light_extract_job(spark, odd_dir, scratch_dir).count() == first
    msgs = jobs.read_light_topic(spark, scratch_dir).collect()
    assert len({m["poll_id"] for m in msgs}) == len(msgs) == first
    env = json.loads(msgs[0]["value"])
    assert set(env) == {"room", "measurement"}
    t1 = jobs.temperature_extract_job(spark, odd_dir, scratch_dir).count()
    written = spark.read.parquet(f"{scratch_dir}/smartthermo").withColumn("file", F.input_file_name()).collect()
    by_file = {}
    for row in written:
        by_file.setdefault(row["file"], []).append(row["source_id"])
    in_turn = [key for name in sorted(by_file) for key in by_file[name]]
    assert in_turn == sorted(in_turn)
    assert jobs.temperature_extract_job(spark, odd_dir, scratch_dir).count() == t1
    topics = jobs.sink_feed_topics(spark, odd_dir, f"{scratch_dir}/both")
    assert Counter(r["topic"] for r in topics.collect()) == {"luxmeter": first, "smartthermo": t1}


def test_snapshot_export_round_trip(spark, tiny_dir, scratch_dir):
    back = jobs.sink_temperature_snapshots(spark, tiny_dir, scratch_dir)
    src = ingest.scan_temperature_csv(spark, tiny_dir).where(F.col("timestamp").isNotNull())
    cols = ["timestamp", "room_id", "temperature"]
    assert brute.counter_of(back, cols) == brute.counter_of(src, cols)
    per_file = back.groupBy("file").agg(F.min("idx").alias("lo"), F.max("idx").alias("hi"),
                                        F.count(F.lit(1)).alias("n")).collect()
    assert all(r["lo"] == 0 and r["hi"] == r["n"] - 1 for r in per_file)


def test_validate_rooms_job(spark, odd_dir, scratch_dir):
    out = jobs.validate_rooms_job(spark, odd_dir, scratch_dir).collect()
    registered = {r["room_id"] for r in brute.rows(odd_dir, "rooms")}
    polls = brute.rows(odd_dir, "light_polls")
    assert len(out) == len(polls)
    for r in out:
        assert r["valid"] == (r["room_id"] in registered)
        assert r["error"] == (None if r["valid"] else f"Room {r['room_id']} not exists!")


def test_wrap_light_message_one_row_per_element(spark, odd_dir):
    out = ingest.wrap_light_message(spark, odd_dir)
    want = 0
    for r in brute.rows(odd_dir, "light_polls"):
        d = brute.load_object(r["body"])
        if d and isinstance(d.get("measurements"), list):
            want += len(d["measurements"])
    assert out.count() == want
    assert out.columns == ["poll_id", "pos", "room", "measurement"]
    assert out.where("pos < 1").count() == 0


def test_command_line_fuse(spark, tiny_dir, scratch_dir):
    from roomsense.__main__ import main
    main(["fuse", "--tables", tiny_dir, "--out", scratch_dir])
    written = jobs.read_day_partitioned(spark, f"{scratch_dir}/{jobs.MERGED_TABLE}")
    assert written.count() == sum(brute.fused(tiny_dir).values())


def test_fuse_job_rerun_does_not_repeat_messages(spark, tiny_dir, scratch_dir):
    from roomsense.sinks.messages import read_merged_messages
    jobs.fuse_sensors_job(spark, tiny_dir, scratch_dir)
    jobs.fuse_sensors_job(spark, tiny_dir, scratch_dir)
    want = brute.fused(tiny_dir)
    assert brute.counter_of(read_merged_messages(spark, f"{scratch_dir}/merged")) == want
    assert brute.counter_of(jobs.read_day_partitioned(spark, f"{scratch_dir}/{jobs.MERGED_TABLE}"),
                            ["date", "Temperature", "Humidity", "Light", "CO2", "HumidityRatio",
                             "room_id"]) == want
