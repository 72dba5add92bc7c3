"""Positional fields of a delimited payload.

Payloads are split on every separator with no quoting rules, so a quote
character or a decimal comma is ordinary text. Trailing empty fields are
kept, and fields past the ones asked for are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _literal_pattern(sep: str) -> str:
    # Java regex quoting: the separator is matched literally.
    return "\\Q" + sep + "\\E"


def split_fields(value: Column | str, sep: str = ";") -> Column:
    """Split a payload into an array of text fields, keeping empty ones."""
    col = F.col(value) if isinstance(value, str) else value
    return F.split(col, _literal_pattern(sep), -1)


def field(fields: Column, position: int) -> Column:
    """The field at a 0-based position, or null when the payload is short."""
    return F.get(fields, position)


def field_count(fields: Column) -> Column:
    return F.size(fields)
