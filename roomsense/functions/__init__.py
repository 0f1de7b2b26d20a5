"""Column expressions built from Spark's built-in functions (no Python UDFs)."""

from roomsense.functions.text import bytes_to_text, is_valid_text, text_to_bytes
from roomsense.functions.jsonio import (
    encode_json_row, json_string_literal, parse_timestamp_text)
from roomsense.functions.units import fahrenheit_to_celsius, to_celsius

__all__ = [
    "bytes_to_text", "is_valid_text", "text_to_bytes",
    "encode_json_row", "json_string_literal", "parse_timestamp_text",
    
    "fahrenheit_to_celsius", "to_celsius",
]
