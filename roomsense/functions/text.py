"""UTF-8 conversions between message bytes and text."""

from pyspark.sql import Column, functions as F


def _as_column(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def bytes_to_text(value) -> Column:
    """Message bytes as UTF-8 text; invalid byte sequences become U+FFFD.

    A plain cast keeps bad bytes and ``decode`` raises on them, so the cast is
    followed by ``make_valid_utf8``; no row ever fails on bad bytes.
    """
    return F.make_valid_utf8(_as_column(value).cast("string"))


def is_valid_text(value) -> Column:
    """True when the message bytes are well-formed UTF-8."""
    return F.is_valid_utf8(_as_column(value).cast("string"))


def text_to_bytes(text) -> Column:
    """UTF-8 bytes of a text column (the inverse of ``bytes_to_text`` on valid input)."""
    return F.encode(_as_column(text), "UTF-8")
