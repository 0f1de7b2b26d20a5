"""Inputs that must not be read leniently. All messages are made up for the test."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from roomsense import schemas
from roomsense.operators import decode
from roomsense.operators.quarantine import feed_units


@pytest.mark.parametrize("text, hour", [
    ("2026-03-02T10:15:00", 10), ("2026-03-02 10:15:00.25", 10), ("2026-03-02T10:15:00+02:00", 8),
    ("2026-03-02T10:15", 10), ("2026-03-02T10:15:00Z", 10),
    ("10:15:00", None), ("2026", None), ("2026-03-02", None), ("2026-03-02T10:15:00 Europe/Paris", None)])
def test_only_iso_date_times_are_read(spark, text, hour):
    body = '{"timestamp": "%s", "room_id": "k", "humidity": 1.5}' % text
    pushes = spark.createDataFrame([(1, decode.HUMIDITY_ROUTE, body)], "push_id long, route string, body string")
    row = decode.decode_humidity(pushes).first()
    assert row["room_id"] == "k" and row["humidity"] == 1.5
    line = spark.createDataFrame([(f"0,{text},k,68.0",)], "line string")
    cell = line.select(decode.snapshot_line_fields(F.col("line"))[1].alias("t")).first()["t"]
    for found in (row["timestamp"], cell):
        assert (found and found.hour) == hour
        assert found is None or found.date() == datetime(2026, 3, 2).date()


def test_single_quoted_objects_are_corrupt(spark):
    pushes = spark.createDataFrame([(1, decode.HUMIDITY_ROUTE, "{'room_id': 'k'}")],
                                   "push_id long, route string, body string")
    assert decode.decode_humidity(pushes).first()["room_id"] is None


@pytest.mark.parametrize("blank", ["", " ", "\n", "\t\r\n"])
def test_temperature_messages_may_start_with_any_json_blank(spark, blank):
    rows = [(0, 1, bytearray((blank + '{"timestamp": "2026-03-02T10:15:00", "room_id": "k", "temperature": 68.0}').encode())),
            (0, 2, bytearray((blank + '",timestamp,room_id,temperature\\n0,2026-03-02T10:15:00,k,68.0"').encode()))]
    messages = spark.createDataFrame(rows, "partition int, offset long, value binary")
    found = decode.decode_temperature_csv_messages(messages).collect()
    assert sorted((r["offset"], r["room_id"], r["temperature"]) for r in found) == [(1, "k", 68.0), (2, "k", 68.0)]


@pytest.mark.parametrize("body, room, humidity, corrupt", [
    ('{"room_id": "7", "humidity": 21.37}', "7", 21.37, False),
    ('{"room_id": 7, "humidity": 5}', None, 5.0, True),
    ('{"room_id": ["x"], "humidity": true}', None, None, True),
    ('{"room_id": "k", "humidity": "NaN"}', "k", None, True),
    ('{"room_id": "k", "humidity": NaN}', "k", float("nan"), False),
    ('{"room_id": null}', None, None, False),
    ('{"room_id": "k", "humidity": 5}xyz', None, None, True),
    ('{"room_id": "k"} {"room_id": "k"}', None, None, True),
    ('{"room_id": "k"}, {"room_id": "k"}', None, None, True),
    ('{"room_id": "k"}] {}x', None, None, True), ("null", None, None, True), ("7", None, None, True),
    ("[1]", None, None, True), ("[]", None, None, True),
    ("", None, None, False), ("\n\t ", None, None, False), (None, None, None, False)])
def test_fields_keep_to_their_types(spark, body, room, humidity, corrupt):
    rows = spark.createDataFrame([(1, body)], "push_id long, body string")
    found = decode.parse_into_columns(rows, ["push_id"], F.col("body"), schemas.HUMIDITY, with_corrupt=True).collect()
    assert [(r["room_id"], r["corrupt"]) for r in found] == [(room, corrupt)]
    assert found[0]["humidity"] == (None if humidity is None else pytest.approx(humidity, nan_ok=True))


def test_repeated_keys_inside_a_value_fail_no_task(spark):
    rows = spark.createDataFrame([(1, '{"room_id": {"a": 1, "a": 2}}')], "push_id long, body string")
    assert decode.parse_into_columns(rows, ["push_id"], F.col("body"), schemas.HUMIDITY).first()["room_id"] is None


OUT_OF_RANGE = [1772446500000000, 9223372036854775807, -9223372036854775808, 253402300800]


def test_quarantine_reads_as_strictly_as_the_decoders(spark):
    fine = '{"timestamp": "2026-03-02T10:15:00", "room_id": "k", "humidity": 1.5, "temperature": 68.0}'
    bodies = {fine: None, fine.replace('"k"', "7"): "corrupt", fine + " x": "corrupt", "\n\t": "corrupt", "": "corrupt",
              "null": "corrupt", "{}": "null_key", fine.replace('"2026-03-02T10:15:00"', "1772446500000000"): "null_key"}
    pushes = spark.createDataFrame([(i, decode.HUMIDITY_ROUTE, b) for i, b in enumerate(bodies)],
                                   "push_id long, route string, body string")
    messages = spark.createDataFrame([(0, i, bytearray(b.encode())) for i, b in enumerate(bodies)],
                                     "partition int, offset long, value binary")
    nothing = messages.limit(0)
    for units in (feed_units(pushes, nothing, nothing), feed_units(pushes.limit(0), nothing, messages)):
        assert [r["reason"] for r in units.orderBy("message_id").collect()] == list(bodies.values())
