"""Quarantine: feed units that can never join, with the reason.

A unit is a push, a light message, a temperature message (line 0) or one CSV
line of a temperature snapshot message. Its reason is 'corrupt' when its text
is blank or not valid JSON, is not a JSON object (a temperature message may also be a
JSON string holding CSV), or a declared field holds a wrongly typed value;
otherwise 'null_key' when room_id or timestamp decodes to null. Every other
unit is good and continues to the fusion.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from roomsense import schemas
from roomsense.functions.jsonio import parse_timestamp_text
from roomsense.functions.text import bytes_to_text
from roomsense.operators.decode import (
    CO2_ROUTE, HUMIDITY_ROUTE, csv_snapshot_lines, parse_into_columns, with_temperature_parts)

UNIT_COLUMNS = ["feed", "message_id", "line", "reason", "room_id", "timestamp",
                "humidity", "humidity_ratio", "co2", "light_level", "temperature"]


def _reason(corrupt: Column) -> Column:
    null_key = F.col("room_id").isNull() | F.col("timestamp").isNull()
    return F.when(corrupt, F.lit("corrupt")).when(null_key, F.lit("null_key"))


def _units(rows: DataFrame, feed: str, message_id: Column, line: Column, corrupt: Column) -> DataFrame:
    cols = []
    for c in UNIT_COLUMNS:
        if c == "feed":
            cols.append(F.lit(feed).alias(c))
        elif c == "message_id":
            cols.append(message_id.alias(c))
        elif c == "line":
            cols.append(line.cast("int").alias(c))
        elif c == "reason":
            cols.append(_reason(corrupt).alias(c))
        elif c in rows.columns:
            cols.append(F.col(c))
        else:
            cols.append(F.lit(None).cast("float").alias(c))
    return rows.select(*cols)


def _push_units(pushes: DataFrame, route: str, feed: str, schema) -> DataFrame:
    on_route = pushes.where(F.col("route") == F.lit(route))
    parsed = parse_into_columns(on_route, ["push_id"], F.col("body"), schema, with_corrupt=True, blank_is_corrupt=True)
    return _units(parsed, feed, F.col("push_id").cast("string"), F.lit(0), F.col("corrupt"))


def _message_id() -> Column:
    return F.concat_ws(":", F.col("partition").cast("string"), F.col("offset").cast("string"))


def _light_units(messages: DataFrame) -> DataFrame:
    parsed = parse_into_columns(messages, ["partition", "offset"], bytes_to_text("value"), schemas.LIGHT_EITHER,
                                with_corrupt=True, blank_is_corrupt=True)
    flat = parsed.select("partition", "offset", "corrupt", F.coalesce("room_id", "room").alias("room_id"),
                         F.coalesce("measurements", "measurement").alias("m"))
    return _units(flat.select("*", "m.timestamp", "m.light_level"), "light", _message_id(), F.lit(0), F.col("corrupt"))


def _temperature_units(messages: DataFrame) -> DataFrame:
    """Temperature units in one pass: each message is decoded once into an
    array of units (its CSV lines, or itself) that ``inline`` expands."""
    staged = with_temperature_parts(messages, ["partition", "offset"], with_corrupt=True)

    def from_line(s: Column) -> Column:
        cells = F.split(s["text"], ",")
        ts_text = F.try_element_at(cells, F.lit(2))
        t_text = F.nullif(F.try_element_at(cells, F.lit(4)), F.lit(""))
        bad_ts = ts_text.isNotNull() & (ts_text != F.lit("")) & parse_timestamp_text(ts_text).isNull()
        bad_t = t_text.isNotNull() & t_text.try_cast("float").isNull()
        return F.struct(s["line"].cast("int").alias("line"),
                        parse_timestamp_text(ts_text).alias("timestamp"),
                        F.try_element_at(cells, F.lit(3)).alias("room_id"),
                        t_text.try_cast("float").alias("temperature"),
                        (bad_ts | bad_t).alias("bad"))

    numbered = F.transform(csv_snapshot_lines(F.col("csv")),
                           lambda x, i: F.struct(i.alias("line"), x.alias("text")))
    lines = F.transform(F.filter(numbered, lambda u: (u["line"] > 0) & (F.trim(u["text"]) != F.lit(""))),
                        from_line)
    obj = F.col("obj")
    whole = F.array(F.struct(F.lit(0).alias("line"), obj["timestamp"].alias("timestamp"),
                             obj["room_id"].alias("room_id"), obj["temperature"].alias("temperature"),
                             obj["corrupt"].alias("bad")))
    units = staged.select("partition", "offset",
                          F.inline(F.when(F.col("csv").isNotNull(), lines).otherwise(whole)))
    return _units(units, "temperature", _message_id(), F.col("line"), F.col("bad"))


def feed_units(pushes: DataFrame, light_messages: DataFrame, thermo_messages: DataFrame) -> DataFrame:
    """Every unit of the four feeds with its decoded key, measures and reason
    (null for a good unit). Columns: see UNIT_COLUMNS."""
    return (_push_units(pushes, HUMIDITY_ROUTE, "humidity", schemas.HUMIDITY)
            .unionByName(_push_units(pushes, CO2_ROUTE, "co2", schemas.CO2))
            .unionByName(_light_units(light_messages))
            .unionByName(_temperature_units(thermo_messages)))


def quarantined(units: DataFrame) -> DataFrame:
    """Bad units: feed, message_id, line, reason."""
    return units.where(F.col("reason").isNotNull()).select("feed", "message_id", "line", "reason")


def good_units(units: DataFrame) -> DataFrame:
    """Units that may join, in the long-table shape (feed, key, measures)."""
    return units.where(F.col("reason").isNull()).drop("reason")
