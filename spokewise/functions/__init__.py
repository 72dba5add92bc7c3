"""Column expressions used by the parsers, encoders and reports."""

from spokewise.functions.coordinates import parse_coordinate, plain_decimal_comma
from spokewise.functions.dates import date_parts, parse_order_date, timestamp_ntz
from spokewise.functions.fields import field, field_count, split_fields
from spokewise.functions.numbers import parse_integer, parse_price

__all__ = [
    "date_parts",
    "field",
    "field_count",
    "parse_coordinate",
    "parse_integer",
    "parse_order_date",
    "parse_price",
    "plain_decimal_comma",
    "split_fields",
    "timestamp_ntz",
]
