"""Repeat removal, coverage, unmatched keys and feed reports against brute force."""

import json
import re
from collections import Counter, defaultdict

from roomsense.plans import quality
from tests import brute


def _naive(ts):
    return ts.replace(tzinfo=None) if ts is not None and ts.tzinfo else ts


def test_dedup_feed_readings(spark, odd_dir):
    got = brute.counter_of(quality.dedup_feed_readings(spark, odd_dir))
    want = Counter()
    for (feed, room, ts), r in brute.deduped(odd_dir).items():
        want[(feed, room, ts, *[brute.norm(r.get(m)) for m in brute.MEASURE_NAMES])] += 1
    assert got == want


def test_fuse_deduped_one_row_per_complete_key(spark, odd_dir):
    merged = quality.fuse_sensors_deduped(spark, odd_dir)
    keys = {(k[6], k[0]) for k in brute.fused(odd_dir)}
    got = brute.counter_of(merged, ["room_id", "date"])
    assert set(got) == keys and max(got.values()) == 1


def test_unmatched_and_coverage(spark, odd_dir):
    feeds_of = defaultdict(set)
    for feed, room, ts in brute.deduped(odd_dir):
        feeds_of[(room, ts)].add(feed)
    want = {k for k, f in feeds_of.items() if len(f) < 4}
    got = brute.counter_of(quality.unmatched_feed_keys(spark, odd_dir), ["room_id", "timestamp"])
    assert set(got) == want and max(got.values()) == 1

    cov = defaultdict(lambda: [0, 0, 0, 0, 0])
    order = ["humidity", "co2", "light", "temperature"]
    for (room, ts), f in feeds_of.items():
        c = cov[(room, ts.date())]
        for i, feed in enumerate(order):
            c[i] += feed in f
        c[4] += len(f) == 4
    got = {(r["room_id"], r["day"]): [r["humidity_minutes"], r["co2_minutes"], r["light_minutes"],
                                      r["temperature_minutes"], r["fused_minutes"]]
           for r in quality.feed_coverage_by_room_day(spark, odd_dir).collect()}
    assert got == dict(cov)
    assert all(v[4] <= min(v[:4]) for v in got.values())


def test_duplicate_delivery_report(spark, odd_dir):
    per = defaultdict(lambda: [0, set(), set()])
    for r in brute.rows(odd_dir, "feed_pushes"):
        p = per[r["sender"]]
        p[0] += 1
        p[1].add(r["push_id"])
        p[2].add((r["route"], r["body"]))
    want = {s: (v[0], v[0] - len(v[1]), len(v[1]) - len(v[2])) for s, v in per.items()}
    got = {r["sender"]: (r["rows"], r["duplicate_rows"], r["resent"])
           for r in quality.duplicate_delivery_report(spark, odd_dir).collect()}
    assert got == want


def test_unknown_room_readings(spark, odd_dir):
    registered = {r["room_id"] for r in brute.rows(odd_dir, "rooms")}
    want = Counter((r["feed"], r["room_id"]) for r in brute.decoded_long(odd_dir)
                   if r["room_id"] is not None and r["room_id"] not in registered)
    got = {(r["feed"], r["room_id"]): r["readings"]
           for r in quality.unknown_room_readings(spark, odd_dir).collect()}
    assert got == dict(want)


def check_lags(lags, out):
    """Exact counts and maxima, and quantiles within 1% of the ranks."""
    assert set(out) == set(lags)
    for key, values in lags.items():
        values.sort()
        n = len(values)
        row = out[key]
        assert row["n"] == n
        assert abs(row["max_lag"] - values[-1]) < 1e-6
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            lo = sum(1 for v in values if v < row[col] - 1e-6)
            hi = sum(1 for v in values if v <= row[col] + 1e-6)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (key, col)


def test_lag_quantiles_within_rank_error(spark, odd_dir):
    hubs = {r["room_id"]: f"hub-{r['site_id']}" for r in brute.rows(odd_dir, "rooms")}
    by_feed, by_hub = defaultdict(list), defaultdict(list)
    for r in brute.decoded_long(odd_dir):
        if r["timestamp"] is not None:
            lag = (_naive(r["arrival"]) - r["timestamp"]).total_seconds()
            by_feed[r["feed"]].append(lag)
            by_hub[r["sender"] if "sender" in r else hubs.get(r["room_id"]), r["feed"]].append(lag)
    check_lags(by_feed, {r["feed"]: r for r in quality.feed_arrival_lag_quantiles(spark, odd_dir).collect()})
    found = quality.feed_lag_by_hub(spark, odd_dir).collect()
    assert len(found) == len(by_hub)
    check_lags(by_hub, {(r["hub"], r["feed"]): r for r in found})
