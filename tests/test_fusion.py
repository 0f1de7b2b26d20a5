"""Decoders and the four-way fusion against brute-force Python oracles."""

from collections import Counter

from pyspark.sql import Row

from roomsense.operators import decode, fuse
from roomsense.plans import fusion
from tests import brute


def test_fuse_sensors_matches_brute_force(spark, odd_dir):
    got = brute.counter_of(fusion.fuse_sensors(spark, odd_dir))
    assert got == brute.fused(odd_dir)
    assert sum(got.values()) > 0


def test_fuse_sensors_tiny(spark, tiny_dir):
    df = fusion.fuse_sensors(spark, tiny_dir)
    assert df.columns == ["date", "Temperature", "Humidity", "Light", "CO2", "HumidityRatio", "room_id"]
    assert brute.counter_of(df) == brute.fused(tiny_dir)


def test_decode_humidity_rows(spark, odd_dir):
    got = brute.counter_of(fusion.decode_humidity(spark, odd_dir),
                           ["timestamp", "room_id", "humidity", "humidity_ratio"])
    want = Counter()
    for r in brute.rows(odd_dir, "feed_pushes"):
        if r["route"] == "/api/moisturemate":
            want[tuple(brute.norm(x) for x in brute.decode_push(r["body"], ["humidity", "humidity_ratio"]))] += 1
    assert got == want


def test_decode_light_rows(spark, odd_dir):
    got = brute.counter_of(fusion.decode_light(spark, odd_dir), ["room_id", "timestamp", "light_level"])
    want = Counter(tuple(brute.norm(x) for x in brute.decode_light_value(r["value"]))
                   for r in brute.rows(odd_dir, "luxmeter_messages"))
    assert got == want


def test_decode_temperature_csv_rows(spark, odd_dir):
    got = brute.counter_of(fusion.decode_temperature_csv_messages(spark, odd_dir),
                           ["line", "timestamp", "room_id", "temperature"])
    want = Counter()
    for r in brute.rows(odd_dir, "thermo_messages"):
        for row in brute.decode_thermo_value(r["value"]):
            want[tuple(brute.norm(x) for x in row)] += 1
    assert got == want


def _messages(spark, values):
    return spark.createDataFrame(
        [Row(partition=0, offset=i, value=bytearray(v.encode() if isinstance(v, str) else v))
         for i, v in enumerate(values)], "partition int, offset bigint, value binary")


def test_light_both_spellings_and_bad_values(spark):
    msgs = _messages(spark, [
        '{"room_id": "k", "measurements": {"timestamp": "2024-01-01T10:00:00", "light_level": 426.0}}',
        '{"room": "k", "measurement": {"timestamp": "2024-01-01 10:00:00", "light_level": 1.5}}',
        '{"room": "k", "measurement": [{"timestamp": "2024-01-01T10:00:00", "light_level": 1.0}]}',
        '{"room": "k", "meas',
        b'{"room": "s-\xffbed", "measurement": {"timestamp": 1704103200, "light_level": null}}',
    ])
    got = {r["offset"]: (r["room_id"], str(r["timestamp"]), r["light_level"])
           for r in decode.decode_light(msgs).collect()}
    assert got[0] == ("k", "2024-01-01 10:00:00", 426.0)
    assert got[1] == ("k", "2024-01-01 10:00:00", 1.5)
    assert got[2] == ("k", "None", None)
    assert got[3] == (None, "None", None)
    assert got[4] == ("s-�bed", "2024-01-01 10:00:00", None)


def test_attach_parsed_payload_never_null(spark):
    msgs = _messages(spark, ['', '{"room": "k"}', '{"room_id": "k", "measurements": {"light_level": 2}}',
                             '{"room_id": "k", "measurements": {"timest'])
    out = {r["offset"]: r["message_content"] for r in decode.attach_parsed_payload(msgs).collect()}
    assert out[0] is not None and out[0]["room_id"] is None
    assert out[1]["room_id"] is None and out[1]["measurements"] is None
    assert out[2]["room_id"] == "k" and out[2]["measurements"]["light_level"] == 2.0
    assert out[3] is not None and out[3]["room_id"] is None and out[3]["measurements"] is None


def test_temperature_csv_and_object_forms(spark):
    csv = ",timestamp,room_id,temperature\r\n0,2024-01-01T10:00:00,kitchen,68.0\r\n1,2024-01-01T10:00:00,bedroom,\r\n\r\n"
    import json
    msgs = _messages(spark, [json.dumps(csv), '{"timestamp": "2024-01-01T10:00:00", "room_id": "x", "temperature": 32}',
                             '{"broken', '[1]', json.dumps(",timestamp,room_id,temperature\n")])
    got = sorted((r["offset"], r["line"], r["room_id"], r["temperature"])
                 for r in decode.decode_temperature_csv_messages(msgs).collect())
    assert got == [(0, 1, "kitchen", 68.0), (0, 2, "bedroom", None), (1, 0, "x", 32.0)]


def test_join_multiplies_repeats_and_is_exact(spark):
    ts = "2024-01-01 10:00:00"
    hum = spark.createDataFrame([("k", ts, 1.0, 0.1), ("k", ts, 2.0, 0.2), ("K", ts, 3.0, 0.3)],
                                "room_id string, timestamp string, humidity float, humidity_ratio float") \
        .selectExpr("room_id", "cast(timestamp as timestamp) timestamp", "humidity", "humidity_ratio")
    co2 = spark.createDataFrame([("k", ts, 400.0)] * 3 + [(None, ts, 1.0)],
                                "room_id string, timestamp string, co2 float") \
        .selectExpr("room_id", "cast(timestamp as timestamp) timestamp", "co2")
    assert fuse.join_humidity_co2(hum, co2).count() == 6


def test_decode_temperature_objects_only(spark, odd_dir):
    got = brute.counter_of(fusion.decode_temperature(spark, odd_dir), ["timestamp", "room_id", "temperature"])
    want = Counter()
    for r in brute.rows(odd_dir, "thermo_messages"):
        d = brute.load_object(r["value"].decode("utf-8", "replace"))
        d = d or {}
        want[(brute.parse_ts(d.get("timestamp")), brute.text(d.get("room_id")),
              brute.norm(brute.num(d.get("temperature"))))] += 1
    assert got == want


def test_join_steps_keep_counts(spark, odd_dir):
    full = sum(brute.fused(odd_dir).values())
    assert fusion.join_temperature(spark, odd_dir).count() == full
    assert fusion.project_merged_schema(spark, odd_dir).count() == full
    assert fusion.join_light(spark, odd_dir).count() >= full
    assert fusion.join_humidity_co2(spark, odd_dir).count() >= fusion.join_light(spark, odd_dir).count()


def test_light_spelling_precedence(spark):
    msgs = _messages(spark, [
        '{"room_id": "new", "room": "old", "measurements": {"timestamp": "2024-01-01T10:00:00", "light_level": 1},'
        ' "measurement": {"timestamp": "2024-01-01T11:00:00", "light_level": 2}}',
        '{"room_id": null, "room": "old", "measurements": null,'
        ' "measurement": {"timestamp": "2024-01-01T11:00:00", "light_level": 2}}',
        '{"room_id": "", "measurements": {"light_level": null}}',
    ])
    got = {r["offset"]: (r["room_id"], str(r["timestamp"]), r["light_level"])
           for r in decode.decode_light(msgs).collect()}
    assert got[0] == ("new", "2024-01-01 10:00:00", 1.0)
    assert got[1] == ("old", "2024-01-01 11:00:00", 2.0)
    assert got[2] == ("", "None", None)
