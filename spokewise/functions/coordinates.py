"""Coordinates written with a decimal comma.

Shop exports write latitude and longitude with ',' as the decimal separator
and sometimes with '.'. Parsing turns every ',' into '.'; an empty field is a
missing coordinate and any other text must be a plain decimal number.
Formatting goes the other way with enough digits to read back the same
double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from spokewise.functions.numbers import PLAIN_DECIMAL_TEXT

# Fraction digits used when writing a double in plain notation. Java's %f
# pads the shortest round-trip digits with zeros, so this only needs to be
# large enough for tiny magnitudes.
_FORMAT_DIGITS = 60


def coordinate_text(text: Column) -> Column:
    return F.translate(text, ",", ".")


def coordinate_is_valid(text: Column) -> Column:
    """True for a blank coordinate or a decimal number, else False."""
    dotted = coordinate_text(text)
    return (dotted == "") | dotted.rlike(PLAIN_DECIMAL_TEXT)


def parse_coordinate(text: Column) -> Column:
    """A double from a coordinate field, null when blank or invalid."""
    dotted = coordinate_text(text)
    return F.when(dotted.rlike(PLAIN_DECIMAL_TEXT), dotted.try_cast("double"))


def plain_decimal(value: Column) -> Column:
    """A double as plain decimal text (no exponent), trailing zeros removed."""
    padded = F.format_string(f"%.{_FORMAT_DIGITS}f", value)
    text = F.regexp_replace(F.regexp_replace(padded, "0+$", ""), r"\.$", "")
    return F.when(value.isNotNull(), text)


def plain_decimal_comma(value: Column) -> Column:
    """A double as plain decimal text with ',' as decimal separator."""
    return F.translate(plain_decimal(value), ".", ",")
