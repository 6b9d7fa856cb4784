"""Type checks and accessors for individual JSON values stored as VARIANT.

VARIANT preserves distinctions that a typed JSON reader would lose: an absent key is SQL NULL, a
JSON null is a variant null, and the number 10001 is not the string "10001".
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def json_string(value: Column) -> Column:
    """Extract a JSON string. Other types return null, as only strings cast to binary."""
    return value.try_cast("binary").cast("string")


def json_integer(value: Column) -> Column:
    """Extract a JSON number with no fraction or exponent as a bigint; otherwise return null."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def is_present(value: Column) -> Column:
    """Return whether the key is present and its value is not JSON null."""
    return value.isNotNull() & ~F.is_variant_null(value)


def json_type(value: Column) -> Column:
    """Return 'string', 'number', 'boolean', 'null', 'array' or 'object'; null if absent."""
    sql_type = F.schema_of_variant(value)
    return (
        F.when(sql_type == "STRING", "string")
        .when(sql_type == "VOID", "null")
        .when(sql_type == "BOOLEAN", "boolean")
        .when(sql_type.startswith("ARRAY"), "array")
        .when(sql_type.startswith("OBJECT"), "object")
        .when(value.isNotNull(), "number")
    )
