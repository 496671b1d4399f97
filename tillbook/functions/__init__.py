"""Column-level helpers. Every helper returns a built-in Spark expression, so
it stays inside whole-stage code generation; none of them is a Python UDF."""

from tillbook.functions.text import cp1252_decode, strip_quotes, split_fields, field_at
from tillbook.functions.parse import (
    strict_integer,
    strict_decimal,
    lenient_integer,
    lenient_decimal,
    lenient_text_integer,
    lenient_text_decimal,
    lenient_text_date,
    lenient_iso_timestamp,
    day_of,
    month_of,
)
from tillbook.functions.json import payload_text, json_fields

__all__ = [
    "cp1252_decode", "strip_quotes", "split_fields", "field_at",
    "strict_integer", "strict_decimal", "lenient_integer", "lenient_decimal",
    "lenient_text_integer", "lenient_text_decimal", "lenient_text_date",
    "lenient_iso_timestamp", "day_of", "month_of", "payload_text", "json_fields",
]
