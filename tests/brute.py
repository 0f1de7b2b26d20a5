"""Brute-force decoders in plain Python, used as test oracles.

They follow the documented field rules directly with the json module, row by
row, on small tables only.
"""

from __future__ import annotations

import json
import math
import re
import struct
from collections import Counter
from datetime import datetime, timezone

import pyarrow.parquet as pq

_TS = re.compile(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})?$")


def rows(base: str, name: str) -> list[dict]:
    return pq.read_table(f"{base}/{name}.parquet").to_pylist()


def f32(x):
    """Nearest 32-bit float, as a Python float."""
    if x is None:
        return None
    return struct.unpack("f", struct.pack("f", x))[0]


def parse_ts(v):
    """Timestamp field rule: ISO text ('T' or space, optional fraction and
    offset; naive is UTC) or integer epoch seconds; else None."""
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, int):
        return datetime.fromtimestamp(v, tz=timezone.utc).replace(tzinfo=None)
    if isinstance(v, str) and _TS.match(v.strip()):
        d = datetime.fromisoformat(v.strip().replace("Z", "+00:00"))
        if d.tzinfo is not None:
            d = d.astimezone(timezone.utc).replace(tzinfo=None)
        return d
    return None


def num(v):
    if isinstance(v, bool) or not isinstance(v, (int, float)):
        return None
    return f32(float(v))


def text(v):
    return v if isinstance(v, str) else None


def load_object(body):
    try:
        d = json.loads(body)
    except (ValueError, TypeError):
        return None
    return d if isinstance(d, dict) else None


def decode_push(body: str, measures: list[str]) -> tuple:
    d = load_object(body) or {}
    return (parse_ts(d.get("timestamp")), text(d.get("room_id")), *[num(d.get(m)) for m in measures])


def decode_light_value(value: bytes) -> tuple:
    d = load_object(value.decode("utf-8", "replace")) or {}
    room = d.get("room_id") if isinstance(d.get("room_id"), str) else text(d.get("room"))
    reading = d.get("measurements") if isinstance(d.get("measurements"), dict) else d.get("measurement")
    reading = reading if isinstance(reading, dict) else {}
    return room, parse_ts(reading.get("timestamp")), num(reading.get("light_level"))


def decode_thermo_value(value: bytes) -> list[tuple]:
    """(line, timestamp, room_id, temperature) rows of one temperature message."""
    s = value.decode("utf-8", "replace")
    try:
        d = json.loads(s)
    except ValueError:
        return []
    if isinstance(d, dict):
        return [(0, parse_ts(d.get("timestamp")), text(d.get("room_id")), num(d.get("temperature")))]
    if not isinstance(d, str):
        return []
    out = []
    for i, line in enumerate(re.split(r"\r?\n", d)):
        if i == 0 or not line.strip():
            continue
        cells = line.split(",")
        ts = parse_ts(cells[1]) if len(cells) > 1 else None
        room = cells[2] if len(cells) > 2 else None
        temp = None
        if len(cells) > 3 and cells[3] != "":
            try:
                temp = f32(float(cells[3]))
            except ValueError:
                temp = None
        out.append((i, ts, room, temp))
    return out


def fused(base: str) -> Counter:
    """Multiset of merged rows (date, Temperature, Humidity, Light, CO2,
    HumidityRatio, room_id) by brute force."""
    hum, co2, light, temp = {}, {}, {}, {}
    for r in rows(base, "feed_pushes"):
        if r["route"] == "/api/moisturemate":
            ts, room, h, hr = decode_push(r["body"], ["humidity", "humidity_ratio"])
            if ts is not None and room is not None:
                hum.setdefault((room, ts), []).append((h, hr))
        elif r["route"] == "/api/carbonsense":
            ts, room, c = decode_push(r["body"], ["co2"])
            if ts is not None and room is not None:
                co2.setdefault((room, ts), []).append(c)
    for r in rows(base, "luxmeter_messages"):
        room, ts, lvl = decode_light_value(r["value"])
        if ts is not None and room is not None:
            light.setdefault((room, ts), []).append(lvl)
    for r in rows(base, "thermo_messages"):
        for _, ts, room, t in decode_thermo_value(r["value"]):
            if ts is not None and room is not None:
                temp.setdefault((room, ts), []).append(t)
    out = Counter()
    for key in hum.keys() & co2.keys() & light.keys() & temp.keys():
        room, ts = key
        for h, hr in hum[key]:
            for c in co2[key]:
                for lvl in light[key]:
                    for t in temp[key]:
                        celsius = None if t is None else (float(t) - 32) * 5 / 9
                        out[(ts, norm(celsius), norm(h), norm(lvl), norm(c), norm(hr), room)] += 1
    return out


def norm(x):
    """Comparable form of a float: NaN as a string, floats rounded to 9 digits."""
    if x is None:
        return None
    if isinstance(x, float) and math.isnan(x):
        return "NaN"
    return round(float(x), 9) if isinstance(x, float) else x


def counter_of(df, columns=None) -> Counter:
    """Multiset of a Spark DataFrame's rows, floats normalised like ``norm``."""
    cols = columns or df.columns
    return Counter(tuple(norm(r[c]) for c in cols) for r in df.select(*cols).collect())


def decoded_long(base: str) -> list[dict]:
    """All decoded feed rows with arrival order and measures (brute force)."""
    out = []
    for r in rows(base, "feed_pushes"):
        if r["route"] == "/api/moisturemate":
            ts, room, h, hr = decode_push(r["body"], ["humidity", "humidity_ratio"])
            out.append(dict(feed="humidity", room_id=room, timestamp=ts, arrival=r["received_at"],
                            order=(r["received_at"], r["push_id"], 0, 0), sender=r["sender"],
                            humidity=h, humidity_ratio=hr))
        elif r["route"] == "/api/carbonsense":
            ts, room, c = decode_push(r["body"], ["co2"])
            out.append(dict(feed="co2", room_id=room, timestamp=ts, arrival=r["received_at"],
                            order=(r["received_at"], r["push_id"], 0, 0), sender=r["sender"], co2=c))
    for r in rows(base, "luxmeter_messages"):
        room, ts, lvl = decode_light_value(r["value"])
        out.append(dict(feed="light", room_id=room, timestamp=ts, arrival=r["broker_ts"],
                        order=(r["broker_ts"], r["partition"], r["offset"], 0), light_level=lvl))
    for r in rows(base, "thermo_messages"):
        for line, ts, room, t in decode_thermo_value(r["value"]):
            out.append(dict(feed="temperature", room_id=room, timestamp=ts, arrival=r["broker_ts"],
                            order=(r["broker_ts"], r["partition"], r["offset"], line), temperature=t))
    return out


MEASURE_NAMES = ["humidity", "humidity_ratio", "co2", "light_level", "temperature"]


def deduped(base: str) -> dict:
    """(feed, room_id, timestamp) -> kept row, first arrival wins."""
    best = {}
    for r in decoded_long(base):
        if r["room_id"] is None or r["timestamp"] is None:
            continue
        key = (r["feed"], r["room_id"], r["timestamp"])
        if key not in best or r["order"] < best[key]["order"]:
            best[key] = r
    return best
