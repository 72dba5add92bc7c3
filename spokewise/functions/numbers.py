"""Strict numeric parsing of payload fields.

A field is an integer when, after trimming spaces, it is an optional sign and
digits only ('3.0', '' and 'A12' are not). A price is a plain decimal number:
optional sign, digits, then optionally '.' and digits. Anything else parses
to null, which the validators report as a bad field.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted shapes, as Java regular expressions. There ``$`` would also match
# before a final line end, ``\z`` only matches at the end of the text.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
PLAIN_DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
# Half-up rounding to cents depends only on the first three fraction digits,
# so a price is cut to those before it is rounded; this makes the rounding
# exact for any number of fraction digits.
_CENTS_PREFIX = r"^[+-]?[0-9]+(\.[0-9]{1,3})?"


def parse_integer(text: Column) -> Column:
    """A bigint from an integer field, null when invalid or out of range."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(INTEGER_TEXT), trimmed.try_cast("bigint"))


def parse_price(text: Column) -> Column:
    """A decimal(18,2) from a plain decimal field, rounded half up to cents."""
    trimmed = F.trim(text)
    cut = F.regexp_extract(trimmed, _CENTS_PREFIX, 0).try_cast("decimal(38,3)")
    return F.when(
        trimmed.rlike(PLAIN_DECIMAL_TEXT),
        F.round(cut, 2).try_cast("decimal(18,2)"),
    )
