"""Surrogate keys and row hashes."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    md5,
    octet_length,
    sha2,
    unhex,
    unix_micros,
)
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    StructField,
    StructType,
    TimestampType,
)

# Existing warehouse keys use this separator and null placeholder; changing either invalidates them.
KEY_SEPARATOR = "-"
NULL_KEY_PART = "_dbt_utils_surrogate_key_null_"


def surrogate_key(*columns: str) -> Column:
    """Return the hex MD5 of the columns cast to strings. A placeholder distinguishes nulls from empty strings."""
    parts = [coalesce(col(name).cast("string"), lit(NULL_KEY_PART)) for name in columns]
    return md5(concat_ws(KEY_SEPARATOR, *parts))


def row_digest(schema: StructType) -> Column:
    """Return a 32-byte SHA-256 hash of the flat columns in ``schema``, consistent with ``groupBy`` equality.

    Each value is serialized in full with a length prefix, so nulls and column boundaries are unambiguous.
    """

    def serialize_field(field: StructField) -> Column:
        value = col(field.name)
        if isinstance(field.dataType, (FloatType, DoubleType)):
            # Adding zero normalizes -0.0 to 0.0.
            value = value + 0.0
        elif isinstance(field.dataType, TimestampType):
            value = unix_micros(value)
        text = value.cast("string")
        return concat_ws(
            ":", coalesce(octet_length(text), lit(-1)).cast("string"), text
        )

    return unhex(sha2(concat_ws(",", *map(serialize_field, schema)), 256))
