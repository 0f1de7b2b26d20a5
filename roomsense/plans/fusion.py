"""Decode and fusion queries over the landed feed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roomsense.operators import decode, fuse
from roomsense.plans.common import tables as _tables


def decode_humidity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Humidity pushes as typed rows (push_id, timestamp, room_id, humidity, humidity_ratio)."""
    return decode.decode_humidity(_tables(spark, tables_dir).pushes())


def decode_co2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CO2 pushes as typed rows (push_id, timestamp, room_id, co2)."""
    return decode.decode_co2(_tables(spark, tables_dir).pushes())


def decode_light(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Light messages in either envelope spelling as flat typed rows."""
    return decode.decode_light(_tables(spark, tables_dir).light_messages())


def flatten_light(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Light messages decoded with the reading nested, then lifted to flat columns."""
    nested = decode.decode_light_nested(_tables(spark, tables_dir).light_messages())
    return decode.flatten_light(nested)


def attach_parsed_payload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Light messages with the declared light record parsed beside the raw value."""
    return decode.attach_parsed_payload(_tables(spark, tables_dir).light_messages())


def decode_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Temperature messages that are JSON objects as typed rows (Fahrenheit)."""
    return decode.decode_temperature(_tables(spark, tables_dir).thermo_messages())


def decode_temperature_csv_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Temperature messages of both forms, one row per room reading."""
    return decode.decode_temperature_csv_messages(_tables(spark, tables_dir).thermo_messages())


def join_humidity_co2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Humidity rows paired with CO2 rows of the same room and minute."""
    pushes = _tables(spark, tables_dir).pushes()
    return fuse.join_humidity_co2(decode.decode_humidity(pushes), decode.decode_co2(pushes))


def join_light(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Humidity-CO2 pairs joined with the light reading of the same room and minute."""
    t = _tables(spark, tables_dir)
    pairs = fuse.join_humidity_co2(decode.decode_humidity(t.pushes()), decode.decode_co2(t.pushes()))
    return fuse.join_light(pairs, decode.decode_light(t.light_messages()))


def join_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Humidity-CO2-light rows joined with the Fahrenheit temperature of the same key."""
    t = _tables(spark, tables_dir)
    pairs = fuse.join_humidity_co2(decode.decode_humidity(t.pushes()), decode.decode_co2(t.pushes()))
    with_light = fuse.join_light(pairs, decode.decode_light(t.light_messages()))
    return fuse.join_temperature(with_light,
                                 decode.decode_temperature_csv_messages(t.thermo_messages()))


def project_merged_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The joined feeds in the seven merged output columns, temperature in Celsius."""
    return fuse.project_merged_schema(join_temperature(spark, tables_dir))


def fuse_sensors(spark: SparkSession, tables_dir: str, unit: str = "F") -> DataFrame:
    """Merged Celsius rows per room and minute from the three feed tables."""
    t = _tables(spark, tables_dir)
    return fuse.fuse_sensors(t.pushes(), t.light_messages(), t.thermo_messages(), unit)


def encode_json_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merged rows plus their JSON message text."""
    from roomsense.operators.envelopes import encode_json_rows as encode
    return encode(fuse_sensors(spark, tables_dir))
