"""Top-level field extraction from JSON payload text.

``json_tuple`` parses each payload once for all requested keys (instead of
once per key), matches keys case-sensitively, and gives NULL for a missing
key, a JSON null, or a payload that is not an object. String values come back
unescaped; other values as their JSON text, ready for a typed cast.
"""

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import VariantType


def payload_text(df: DataFrame, column: str = "payload") -> Column:
    """The payload as JSON text, whether it is stored as a string or a variant."""
    if isinstance(df.schema[column].dataType, VariantType):
        return F.to_json(F.col(column))
    return F.col(column)


def json_fields(df: DataFrame, keys: list[str], keep: list[str], column: str = "payload") -> DataFrame:
    """Select ``keep`` columns plus one string column per top-level JSON key."""
    return df.select(*keep, F.json_tuple(payload_text(df, column), *keys).alias(*keys))
