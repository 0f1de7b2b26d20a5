"""Recent-history and latest-reading operators."""

from collections import defaultdict
from datetime import datetime, timedelta

from roomsense.operators import history
from roomsense.plans import history as history_plans
from roomsense.plans import ingest, quality
from tests import brute


def _readings(spark, counts):
    base = datetime(2024, 1, 1, 10, 0)
    data = [(room, base + timedelta(minutes=i), float(i)) for room, n in counts.items() for i in range(n)]
    return spark.createDataFrame(data, "room_id string, timestamp timestamp, light_level float")


def test_last_n_and_collect_history_20_3_0(spark):
    readings = _readings(spark, {"a": 20, "b": 3})
    rooms = spark.createDataFrame([("a",), ("b",), ("c",)], "room_id string")
    kept = history.last_n_per_room(readings, 15)
    nested = {r["room_id"]: r["measurements"] for r in history.collect_light_history(rooms, kept).collect()}
    assert [len(nested[k]) for k in "abc"] == [15, 3, 0]
    a = [m["light_level"] for m in nested["a"]]
    assert a == [float(i) for i in range(5, 20)]


def test_last_n_ties_break_on_level_nulls_lowest(spark):
    ts = datetime(2024, 1, 1, 10, 0)
    df = spark.createDataFrame([("r", ts, None), ("r", ts, 1.0), ("r", ts, 2.0)],
                               "room_id string, timestamp timestamp, light_level float")
    kept = history.last_n_per_room(df, 2).orderBy("pos").collect()
    assert [(r["pos"], r["light_level"]) for r in kept] == [(1, 1.0), (2, 2.0)]


def test_last_n_per_room_brute(spark, odd_dir):
    per = defaultdict(set)
    for r in brute.rows(odd_dir, "luxmeter_messages"):
        room, ts, lvl = brute.decode_light_value(r["value"])
        if room is not None and ts is not None:
            per[room].add((ts, lvl))
    want = set()
    for room, items in per.items():
        ordered = sorted(items, key=lambda x: (x[0], float("-inf") if x[1] is None else x[1]))[-15:]
        for pos, (ts, lvl) in enumerate(ordered, 1):
            want.add((room, pos, ts, brute.norm(lvl)))
    got = set(brute.counter_of(history_plans.last_n_per_room(spark, odd_dir)))
    assert got == want


def test_retain_recent_minutes_counts_keys(spark):
    base = datetime(2024, 1, 1, 10, 0)
    data = [("a", base + timedelta(minutes=i), 1.0) for i in range(20)]
    data.append(("b", base + timedelta(minutes=19, seconds=1), 2.0))
    df = spark.createDataFrame(data, "room_id string, timestamp timestamp, light_level float")
    out = history.retain_recent_minutes(df, 15).collect()
    assert len(out) == 15
    assert min(r["timestamp"] for r in out) == base + timedelta(minutes=6)


def test_lookup_unknown_room_is_empty(spark):
    readings = _readings(spark, {"a": 20})
    rooms = spark.createDataFrame([("a",)], "room_id string")
    assert history.lookup_room_light(readings, rooms, "A").count() == 0
    assert history.lookup_room_light(readings, rooms, "a").count() == 15


def test_latest_light_reading_is_positional(spark):
    df = spark.createDataFrame(
        [(1, "k", [(datetime(2024, 1, 1, 10, 1), 1.0), (datetime(2024, 1, 1, 10, 0), 2.0)]),
         (2, "k", []), (3, "k", None)],
        "poll_id bigint, room_id string, measurements array<struct<timestamp:timestamp,light_level:float>>")
    out = history.latest_light_reading(df).collect()
    assert [(r["poll_id"], r["light_level"]) for r in out] == [(1, 2.0)]


def test_latest_snapshot_per_controller(spark, odd_dir):
    best = {}
    for r in brute.rows(odd_dir, "thermo_objects"):
        k = r["object_key"]
        if k.endswith(".csv"):
            prefix = k[:k.rfind("/") + 1]
            if prefix not in best or k.encode() > best[prefix].encode():
                best[prefix] = k
    got = {r["prefix"]: r["object_key"] for r in ingest.latest_snapshot_per_controller(spark, odd_dir).collect()}
    assert got == best


def test_latest_and_recent_per_room_from_deduped(spark, odd_dir):
    merged = quality.fuse_sensors_deduped(spark, odd_dir).collect()
    latest = {}
    for r in merged:
        if r["room_id"] not in latest or r["date"] > latest[r["room_id"]]:
            latest[r["room_id"]] = r["date"]
    got = {r["room_id"]: r["date"] for r in history_plans.latest_reading_per_room(spark, odd_dir).collect()}
    assert got == latest
    recent = history_plans.recent_history_per_room(spark, odd_dir).collect()
    per_room = defaultdict(list)
    for r in recent:
        per_room[r["room_id"]].append((r["pos"], r["date"]))
    for room, items in per_room.items():
        items.sort()
        assert [p for p, _ in items] == list(range(1, len(items) + 1))
        assert items[-1][1] == latest[room]
        assert len(items) <= 15


def test_recover_light_minutes_flags_poll_only_keys(spark, odd_dir):
    out = history_plans.recover_light_minutes(spark, odd_dir)
    msg_keys = set()
    for r in brute.rows(odd_dir, "luxmeter_messages"):
        room, ts, _ = brute.decode_light_value(r["value"])
        if room is not None and ts is not None:
            msg_keys.add((room, ts))
    rows = out.collect()
    assert len({(r["room_id"], r["timestamp"]) for r in rows}) == len(rows)
    for r in rows:
        assert r["from_polls_only"] == ((r["room_id"], r["timestamp"]) not in msg_keys)


def test_room_conditions_hourly_brute(spark, odd_dir):
    merged = quality.fuse_sensors_deduped(spark, odd_dir).collect()
    groups = defaultdict(list)
    for r in merged:
        groups[(r["room_id"], r["date"].replace(minute=0, second=0, microsecond=0))].append(r)
    got = {(r["room_id"], r["hour"]): r for r in history_plans.room_conditions_hourly(spark, odd_dir).collect()}
    assert set(got) == set(groups)
    for key, rows in groups.items():
        g = got[key]
        assert g["readings"] == len(rows)
        temps = [r["Temperature"] for r in rows if r["Temperature"] is not None]
        if temps and all(t == t for t in temps):
            assert abs(g["max_temperature"] - max(temps)) < 1e-9
            assert abs(g["avg_temperature"] - sum(temps) / len(temps)) < 1e-9


def test_silent_rooms_brute(spark, odd_dir):
    last = {}
    for r in brute.decoded_long(odd_dir):
        if r["room_id"] is not None and r["timestamp"] is not None:
            last[r["room_id"]] = max(last.get(r["room_id"], r["timestamp"]), r["timestamp"])
    newest = max(last.values())
    active = {r["room_id"] for r in brute.rows(odd_dir, "rooms") if r["retired_at"] is None}
    got = {r["room_id"]: (r["last_seen"], r["silent_minutes"])
           for r in history_plans.silent_rooms(spark, odd_dir).collect()}
    assert set(got) == active
    for room, (seen, minutes) in got.items():
        assert seen == last.get(room)
        assert minutes == (None if seen is None else (newest - seen).total_seconds() / 60)
