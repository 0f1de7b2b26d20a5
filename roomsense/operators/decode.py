"""Decoders: raw feed messages to typed per-feed rows.

Every decoder parses each message once with ``from_json`` against the declared
record. Bad input never fails a task: missing, null or wrong-typed fields are
null, and a message that is not a JSON object gives null fields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql import types as T

from roomsense import schemas
from roomsense.functions.jsonio import (
    JSON_BLANKS, is_blank_json, json_corrupt, json_fields, json_record, json_values, parse_timestamp_text)
from roomsense.functions.text import bytes_to_text

HUMIDITY_ROUTE = "/api/moisturemate"
CO2_ROUTE = "/api/carbonsense"
# Working columns of the parser.
_VALUES, _TEXT = "_values", "_text"


def _pushes_on(pushes: DataFrame, route: str) -> DataFrame:
    return pushes.where(F.col("route") == F.lit(route))


def parse_into_columns(rows: DataFrame, keep: list[str], text: Column, schema: T.StructType,
                       with_corrupt: bool = False, blank_is_corrupt: bool = False) -> DataFrame:
    """``keep`` columns plus the fields of ``text`` parsed against ``schema``.

    The parse runs inside a generator (``inline`` of a one-element array), so
    each text is parsed exactly once: filters on the parsed fields cannot be
    pushed below it, where Catalyst would otherwise re-run ``from_json`` once
    per referenced field. The fields get their types in the projection above,
    which Spark compiles. Blank or null text gives a row of nulls.

    Text that is not one whole JSON object gives all fields null, while a
    wrong-typed field only nulls itself. With ``with_corrupt`` a boolean
    ``corrupt`` column tells whether either was the case; blank text only counts
    as corrupt with ``blank_is_corrupt``.
    """
    parsed = rows.select(*keep, text.alias(_TEXT), F.inline(F.array(F.struct(json_values(text, schema).alias(_VALUES)))))
    fields = json_fields(F.col(_VALUES), _TEXT, schema)
    if with_corrupt:
        corrupt = json_corrupt(F.col(_VALUES), _TEXT, schema)
        blank = F.coalesce(is_blank_json(_TEXT), F.lit(True))
        fields.append((corrupt if blank_is_corrupt else corrupt & ~blank).alias("corrupt"))
    return parsed.select(*keep, *fields)


def decode_humidity(pushes: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Humidity pushes (route exactly /api/moisturemate) as typed rows.

    Columns: push_id, [keep...], timestamp, room_id, humidity, humidity_ratio.
    Repeats kept.
    """
    return parse_into_columns(_pushes_on(pushes, HUMIDITY_ROUTE), ["push_id"] + list(keep or []),
                              F.col("body"), schemas.HUMIDITY)


def decode_co2(pushes: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """CO2 pushes (route exactly /api/carbonsense) as typed rows.

    Columns: push_id, [keep...], timestamp, room_id, co2. Repeats kept.
    """
    return parse_into_columns(_pushes_on(pushes, CO2_ROUTE), ["push_id"] + list(keep or []),
                              F.col("body"), schemas.CO2)


def decode_pushes(pushes: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Humidity and CO2 pushes decoded in one pass over the pushes.

    Columns: push_id, [keep...], feed ('humidity' or 'co2'), timestamp,
    room_id, humidity, humidity_ratio, co2 (measures of the other feed are
    null). Each body is parsed once against both records; the fields of each
    feed follow exactly the rules of ``decode_humidity`` and ``decode_co2``.
    """
    keep = list(keep or [])
    on_routes = pushes.where(F.col("route").isin(HUMIDITY_ROUTE, CO2_ROUTE))
    parsed = parse_into_columns(on_routes, ["push_id", "route"] + keep, F.col("body"), schemas.PUSH_EITHER)
    is_humidity = F.col("route") == F.lit(HUMIDITY_ROUTE)
    return parsed.select(
        "push_id", *keep,
        F.when(is_humidity, F.lit("humidity")).otherwise(F.lit("co2")).alias("feed"),
        "timestamp", "room_id",
        F.when(is_humidity, F.col("humidity")).alias("humidity"),
        F.when(is_humidity, F.col("humidity_ratio")).alias("humidity_ratio"),
        F.when(~is_humidity, F.col("co2")).alias("co2"))


def decode_light_nested(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Light messages as (partition, offset, room_id, measurements struct).

    Both envelope spellings are accepted: room_id wins when it is a non-null
    string, else room; the reading is measurements when that is an object,
    else measurement. ``keep`` names extra message columns to carry along.
    """
    keep = ["partition", "offset"] + list(keep or [])
    parsed = parse_into_columns(messages, keep, bytes_to_text("value"), schemas.LIGHT_EITHER)
    return parsed.select(*keep,
                         F.coalesce("room_id", "room").alias("room_id"),
                         F.coalesce("measurements", "measurement").alias("measurements"))


def flatten_light(nested: DataFrame) -> DataFrame:
    """Lift the nested reading: (partition, offset, room_id, timestamp, light_level).

    No row is dropped; a null reading gives null timestamp and level. Columns
    other than ``measurements`` are carried unchanged.
    """
    others = [c for c in nested.columns if c != "measurements"]
    return nested.select(*others,
                         F.col("measurements.timestamp").alias("timestamp"),
                         F.col("measurements.light_level").alias("light_level"))


def decode_light(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Light messages as flat typed rows, accepting both envelope spellings.

    Columns: partition, offset, [keep...], room_id, timestamp, light_level.
    Repeats kept.
    """
    return flatten_light(decode_light_nested(messages, keep))


def attach_parsed_payload(messages: DataFrame) -> DataFrame:
    """Add ``message_content``: the light value parsed against the declared
    record {room_id, measurements} only. The struct is never null: text that is
    not a JSON object gives a struct of null fields."""
    keep = ["partition", "offset", "value"]
    parsed = parse_into_columns(messages, keep, bytes_to_text("value"), schemas.LIGHT)
    content = F.struct(*[F.col(f.name) for f in schemas.LIGHT.fields])
    return parsed.select(*keep, content.alias("message_content"))


def decode_temperature(messages: DataFrame) -> DataFrame:
    """Temperature messages that are JSON objects as typed rows (Fahrenheit).

    Columns: partition, offset, timestamp, room_id, temperature. A message that
    is a JSON string (a whole CSV snapshot) or anything else gives null fields.
    """
    return parse_into_columns(messages, ["partition", "offset"], bytes_to_text("value"),
                              schemas.TEMPERATURE)


def csv_snapshot_lines(text: Column) -> Column:
    """Lines of a snapshot CSV text, LF or CRLF line ends."""
    return F.split(text, r"\r?\n")


def snapshot_cell_fields(cells: Column) -> tuple[Column, Column, Column, Column]:
    """(index, timestamp, room_id, temperature) from the comma-split cells of
    one snapshot CSV line: no quoting; a missing or empty temperature cell is
    null, timestamp text is read like JSON timestamps, room_id verbatim."""
    idx = F.try_element_at(cells, F.lit(1)).try_cast(T.IntegerType())
    ts = parse_timestamp_text(F.try_element_at(cells, F.lit(2)))
    room = F.try_element_at(cells, F.lit(3))
    temp = F.nullif(F.try_element_at(cells, F.lit(4)), F.lit("")).try_cast(T.FloatType())
    return idx, ts, room, temp


def snapshot_line_fields(line: Column) -> tuple[Column, Column, Column, Column]:
    """(index, timestamp, room_id, temperature) of one snapshot CSV line."""
    return snapshot_cell_fields(F.split(line, ","))


def with_temperature_parts(messages: DataFrame, keep: list[str], with_corrupt: bool = False) -> DataFrame:
    """``keep`` columns plus the message text split by form: ``csv`` is the
    decoded text of a JSON string value, ``obj`` the parsed record of a JSON
    object value; both are null for anything else. ``with_corrupt`` gives every
    message without ``csv`` a record, with the flag ``corrupt`` in it."""
    text = bytes_to_text("value")
    quoted = F.ltrim(text, F.lit(JSON_BLANKS)).startswith('"')
    csv = F.when(quoted, F.get_json_object(text, "$"))
    # A snapshot's text is not parsed a second time as a record.
    other = F.when(~quoted, text)
    values = json_values(other, schemas.TEMPERATURE).alias(_VALUES)
    parsed = messages.select(*keep, other.alias(_TEXT), F.inline(F.array(F.struct(csv.alias("csv"), values))))
    fields = json_fields(F.col(_VALUES), _TEXT, schemas.TEMPERATURE)
    if with_corrupt:
        corrupt = json_corrupt(F.col(_VALUES), _TEXT, schemas.TEMPERATURE).alias("corrupt")
        record = F.when(F.col("csv").isNull(), F.struct(*fields, corrupt))
    else:
        record = F.when(json_record(F.col(_VALUES)).isNotNull(), F.struct(*fields))
    return parsed.select(*keep, "csv", record.alias("obj"))


def decode_temperature_csv_messages(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Temperature messages in both forms, one row per room reading.

    Columns: partition, offset, [keep...], line, timestamp, room_id,
    temperature (Fahrenheit). A snapshot CSV gives one row per nonblank line after
    the header, ``line`` its position after the header (from 1); an object record gives
    one row with ``line`` 0; any other message gives none. Repeated messages give repeated rows.

    Each message is parsed once. Lines become rows before their cells are read, as
    Spark compiles expressions on columns but not those on the elements of an array.
    """
    keep = ["partition", "offset"] + list(keep or [])
    is_csv, text, cells = F.col("_is_csv"), F.col("_line_text"), F.col("_cells")
    lines = (F.when(F.col("csv").isNotNull(), csv_snapshot_lines(F.col("csv")))
             .when(F.col("obj").isNotNull(), F.array(F.lit(""))))
    rows = (with_temperature_parts(messages, keep)
            .select(*keep, "obj", F.col("csv").isNotNull().alias("_is_csv"), F.posexplode(lines).alias("line", "_line_text"))
            .where(~is_csv | ((F.col("line") > 0) & (F.trim(text) != F.lit(""))))
            .select(*keep, "obj", "_is_csv", "line", F.split(text, ",").alias("_cells")))
    fields = zip(("timestamp", "room_id", "temperature"), snapshot_cell_fields(cells)[1:])
    return rows.select(*keep, "line", *(F.when(is_csv, cell).otherwise(F.col("obj")[name]).alias(name)
                                        for name, cell in fields))
