"""Temperature unit conversion."""

from pyspark.sql import Column, functions as F


def fahrenheit_to_celsius(temperature) -> Column:
    """(t - 32) * 5 / 9 in double, in that order, unrounded.

    The float input is widened to double first so the arithmetic never runs in
    32 bits; 5/9 is not pre-folded because that changes the rounding.
    """
    t = F.col(temperature) if isinstance(temperature, str) else temperature
    return (t.cast("double") - F.lit(32.0)) * F.lit(5.0) / F.lit(9.0)


def to_celsius(temperature, unit: str = "F") -> Column:
    """Celsius from a temperature given in ``unit`` ('F' or 'C')."""
    t = F.col(temperature) if isinstance(temperature, str) else temperature
    unit = unit.upper()
    if unit == "F":
        return fahrenheit_to_celsius(t)
    if unit == "C":
        return t.cast("double")
    raise ValueError(f"unknown temperature unit {unit!r}; expected 'F' or 'C'")
