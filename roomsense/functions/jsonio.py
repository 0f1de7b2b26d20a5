"""JSON parsing and encoding of feed messages."""

from functools import reduce

from pyspark.sql import Column, functions as F
from pyspark.sql import types as T

# ISO-8601 date-times only: 'T' or a space, optional seconds, fraction and offset. A pattern
# turns off Spark's fallback parser, which would read "10:15:00" as a time of today.
_FRACTIONS = "".join(f"[.{'S' * n}]" for n in range(9, 0, -1))
TIMESTAMP_PATTERN = f"yyyy-MM-dd['T'][ ]HH:mm[:ss]{_FRACTIONS}[XXX][XX][X]"
# Naive timestamp text is UTC; single quotes are not JSON.
JSON_READ_OPTIONS = {"timeZone": "UTC", "timestampFormat": TIMESTAMP_PATTERN, "allowSingleQuotes": "false"}
# Characters that may stand before a JSON value.
JSON_BLANKS = " \t\r\n"
# Epoch seconds of the first and last second of the years 1 to 9999.
EPOCH_SECONDS = (-62_135_596_800, 253_402_300_799)
# Timestamps written as ISO-8601 text in UTC.
JSON_WRITE_OPTIONS = {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
                      "ignoreNullFields": "true"}


def _as_column(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def json_values(text, schema: T.StructType, exact: bool = False) -> Column:
    """The text read as an array of one record, for one whole JSON object.

    ``exact`` gives its fields as VARIANT, which tells 7 from "7" and NaN from "NaN". Otherwise
    fields are plain types, which parse faster: times and texts as strings, numbers as floats.
    In brackets, text after the object gives a second element or breaks the array instead of being
    ignored. Parse inside a generator, so that each text is parsed once.
    """
    text = _as_column(text)
    loose = T.StructType([T.StructField(f.name, T.VariantType() if exact else _plain(f.dataType))
                          for f in schema.fields])
    closed = F.when(F.rtrim(text, F.lit(JSON_BLANKS)).endswith("}"), F.concat(F.lit("["), text, F.lit("]")))
    return F.from_json(closed, T.ArrayType(loose), JSON_READ_OPTIONS)


def json_record(values: Column) -> Column:
    """The record in ``json_values``; null unless the text was one whole JSON object."""
    return F.when(F.size(values) == 1, F.get(values, F.lit(0)))


def json_fields(values: Column, text, schema: T.StructType) -> list[Column]:
    """The typed fields of plain ``json_values`` of ``text``, named as in ``schema``.

    A missing, null or wrong-typed field is null, and so are all fields of a text that is not one
    whole JSON object. A few plain values can stem from different JSON values, such as the text 7;
    only for these is the text parsed again exactly.
    """
    one = json_record(values)

    def exact(field: T.StructField) -> Column:
        return _typed(json_record(json_values(text, T.StructType([field]), exact=True))[field.name], field.dataType)

    return [_settled(one[f.name], f.dataType, exact(f)).alias(f.name) for f in schema.fields]


def json_corrupt(values: Column, text, schema: T.StructType) -> Column:
    """Whether ``text``, read as plain ``json_values``, is not one whole JSON object or holds a
    field value of the wrong type.

    A wrong value is null, so only texts that name a field whose value is null are parsed again
    exactly. Integer timestamps count as timestamps even where no such time exists.
    """
    text = _as_column(text)
    fields = json_fields(values, text, schema)

    def missing(value: Column, field) -> Column:
        named = value.isNull() & text.contains(f'"{field.name}"')
        inner = field.dataType.fields if isinstance(field.dataType, T.StructType) else []
        return named | reduce(Column.__or__, [value.isNotNull() & missing(value[f.name], f) for f in inner], F.lit(False))

    def wrong(exact: Column) -> Column:
        return reduce(Column.__or__, [_wrong(json_record(exact)[f.name], f.dataType) for f in schema.fields])

    # Names can be written with escapes.
    doubtful = reduce(Column.__or__, map(missing, fields, schema.fields), text.contains("\\"))
    exact = F.get(F.transform(F.array(json_values(text, schema, exact=True)), wrong), F.lit(0))
    return F.when(json_record(values).isNull(), True).when(doubtful, exact).otherwise(False)


def _plain(kind: T.DataType) -> T.DataType:
    """The plain type that a field is parsed as; arrays are left as VARIANT."""
    if isinstance(kind, T.StructType):
        return T.StructType([T.StructField(f.name, _plain(f.dataType)) for f in kind.fields])
    if isinstance(kind, T.ArrayType):
        return T.VariantType()
    return T.StringType() if isinstance(kind, T.TimestampType) else kind


def _settled(plain: Column, kind: T.DataType, exact: Column) -> Column:
    """A plain value as ``kind``, or the ``exact`` value where the plain one leaves doubt."""
    if isinstance(kind, T.StructType):
        parts = [_settled(plain[f.name], f.dataType, exact[f.name]).alias(f.name) for f in kind.fields]
        return F.when(plain.isNotNull(), F.struct(*parts))
    if isinstance(kind, T.ArrayType):
        return _typed(plain, kind)
    if isinstance(kind, T.TimestampType):
        return F.when(plain.rlike("^-?[0-9]+$"), exact).otherwise(parse_timestamp_text(plain))
    if isinstance(kind, T.StringType):
        unquoted = F.ascii(plain).isin(*map(ord, "-0123456789[{")) | plain.isin("true", "false", "NaN", "Infinity")
        return F.when(unquoted, exact).otherwise(plain)
    return F.when(F.isnan(plain) | (F.abs(plain) == float("inf")), exact).otherwise(plain)


def is_blank_json(text) -> Column:
    """Whether a text holds nothing but characters that may stand around a JSON value."""
    return F.btrim(_as_column(text), F.lit(JSON_BLANKS)) == F.lit("")


def _part(value: Column, name: str) -> Column:
    return F.try_variant_get(value, f"$.{name}", "variant")


def _typed(value: Column, kind: T.DataType) -> Column:
    """A VARIANT as ``kind`` if it holds such a value, else null."""
    held = F.schema_of_variant(value)
    if isinstance(kind, T.StructType):
        parts = F.struct(*[_typed(_part(value, f.name), f.dataType).alias(f.name) for f in kind.fields])
        return F.when(held.startswith("OBJECT"), parts)
    if isinstance(kind, T.ArrayType):
        items = value.try_cast(T.ArrayType(T.VariantType()))
        return F.when(held.startswith("ARRAY"), F.transform(items, lambda item: _typed(item, kind.elementType)))
    if isinstance(kind, T.TimestampType):
        return (F.when(held == "STRING", parse_timestamp_text(value.try_cast("string")))
                .when(held == "BIGINT", epoch_timestamp(value.try_cast("bigint"))))
    if isinstance(kind, T.StringType):
        return F.when(held == "STRING", value.try_cast(kind))
    # By way of text, which Spark casts faster than a VARIANT.
    return F.when(_is_number(held), value.try_cast("string").try_cast(kind))


def _is_number(held: Column) -> Column:
    return held.isin("BIGINT", "DOUBLE") | held.startswith("DECIMAL")


def _wrong(value: Column, kind: T.DataType) -> Column:
    """Whether a VARIANT holds something other than null that is not of ``kind``."""
    held = F.schema_of_variant(value)
    if isinstance(kind, T.StructType):
        parts = [_wrong(_part(value, f.name), f.dataType) for f in kind.fields]
        fits = held.startswith("OBJECT") & ~reduce(Column.__or__, parts)
    elif isinstance(kind, T.ArrayType):
        fits = held.startswith("ARRAY")
    elif isinstance(kind, T.TimestampType):
        fits = (held == "BIGINT") | _typed(value, kind).isNotNull()
    elif isinstance(kind, T.StringType):
        fits = held == "STRING"
    else:
        fits = _is_number(held)
    return F.coalesce((held != "VOID") & ~fits, F.lit(False))


def epoch_timestamp(seconds: Column) -> Column:
    """Epoch seconds as a timestamp; null outside the years 1 to 9999, for example for microseconds."""
    return F.when(seconds.between(*EPOCH_SECONDS), F.timestamp_seconds(seconds))


def parse_timestamp_text(text) -> Column:
    """ISO-8601 date-time text ('T' or space, optional fraction and offset) to a
    timestamp, naive text read in the session zone (UTC); anything else is null.
    The same rules as for timestamp fields of JSON records."""
    whole = _as_column(text).rlike(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?$")
    return F.when(whole, _as_column(text).try_cast(T.TimestampType()))


def encode_json_row(*cols) -> Column:
    """The row as one JSON object text, fields in column order, nulls omitted,
    timestamps as ISO-8601 UTC text, NaN as the token NaN."""
    return F.to_json(F.struct(*[_as_column(c) for c in cols]), JSON_WRITE_OPTIONS)


def json_string_literal(text) -> Column:
    """The text as a JSON string literal (quoted and escaped)."""
    wrapped = F.to_json(F.array(_as_column(text)))
    return wrapped.substr(F.lit(2), F.length(wrapped) - 2)


def bare_non_finite(json_text, numeric_fields: list[str]) -> Column:
    """Rewrite quoted "NaN"/"Infinity"/"-Infinity" values of the given numeric
    fields as bare JSON tokens (Spark's writer quotes them). Only key-value
    pairs are touched: inside a string value the quotes would be escaped."""
    names = "|".join(numeric_fields)
    pattern = r'([{,])"(' + names + r')":"(NaN|Infinity|-Infinity)"'
    return F.regexp_replace(_as_column(json_text), pattern, '$1"$2":$3')
