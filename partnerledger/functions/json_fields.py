"""Parsing of JSON request bodies, which may be truncated, incorrectly typed or not JSON at all.

Fields whose JSON type matters are declared as ``variant``, which distinguishes ``1e3`` from ``"1e3"``
and avoids converting amounts to floating point.
"""

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from partnerledger.functions.text import PLAIN_DECIMAL_PATTERN

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
END_FIELD = "_end_of_body"
END_SECRET = secrets.token_hex(16)


def with_column_computed_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column that is evaluated only once per row.

    The optimizer inlines a regular column's expression into every filter that references it,
    but cannot do so across a generator.
    """
    return df.withColumn(name, F.explode(F.array(expr)))


def with_json_fields(df: DataFrame, schema: str) -> DataFrame:
    """Parse ``body`` into ``fields`` using a struct or string-map ``schema``; null unless it is exactly one JSON object.

    Spark ignores trailing content, so the body is wrapped in an array with a sentinel that must parse
    as the second and last element. The sentinel contains a secret so that a body cannot forge it.
    """
    element_type = DataType.fromDDL(schema)
    if isinstance(element_type, StructType):
        element_type.add(END_FIELD, "string")
    wrapped_json = F.concat(
        F.lit("["), "body", F.lit(f',{{"{END_FIELD}":"{END_SECRET}"}}]')
    )
    is_valid = (F.size("fields") == 2) & (F.get("fields", 1)[END_FIELD] == END_SECRET)
    parsed_df = with_column_computed_once(
        df,
        "fields",
        F.from_json(wrapped_json, ArrayType(element_type), STRICT_JSON_OPTIONS),
    )
    return parsed_df.withColumn("fields", F.when(is_valid, F.get("fields", 0)))


def with_json_members(df: DataFrame) -> DataFrame:
    """Parse ``body`` into the variant map ``members``; null unless it is exactly one JSON object (see ``with_json_fields``)."""
    wrapped_json = F.concat(F.lit("["), "body", F.lit(f',{{"{END_SECRET}":0}}]'))
    parsed_df = with_column_computed_once(
        df,
        "members",
        F.from_json(wrapped_json, "array<map<string, variant>>", STRICT_JSON_OPTIONS),
    )
    is_valid = (F.size("members") == 2) & F.map_contains_key(
        F.get("members", 1), END_SECRET
    )
    return parsed_df.withColumn("members", F.when(is_valid, F.get("members", 0)))


def explode_json_array(df: DataFrame, column: str) -> DataFrame:
    """Explode ``column`` into ``position`` and a variant ``element``, dropping rows where it is not exactly one JSON array.

    Trailing content is detected with a sentinel, as in ``with_json_fields``.
    """
    wrapped_json = F.concat(F.lit("["), column, F.lit(f',["{END_SECRET}"]]'))
    parsed_df = with_column_computed_once(
        df,
        column,
        F.from_json(wrapped_json, "array<array<variant>>", STRICT_JSON_OPTIONS),
    )
    is_valid = (F.size(column) == 2) & (
        as_type(F.get(F.get(column, 1), 0), "string") == END_SECRET
    )
    elements = F.posexplode(F.when(is_valid, F.get(column, 0))).alias(
        "position", "element"
    )
    return parsed_df.select(*(name for name in df.columns if name != column), elements)


def as_type(field: Column | str, data_type: str) -> Column:
    """Cast a variant field to ``data_type``, returning null if it is missing, null or not convertible."""
    return F.try_variant_get(field, "$", data_type)


def has_type(field: Column | str, *json_types: str) -> Column:
    """Check whether a variant field is missing, null or of one of the given types."""
    return F.coalesce(F.schema_of_variant(field), F.lit("VOID")).isin(
        "VOID", *json_types
    )


def is_unparseable(field: str, parsed_col: str) -> Column:
    """Check whether a variant field is non-null but its parsed value in ``parsed_col`` is null."""
    return F.col(parsed_col).isNull() & ~has_type(field)


def as_decimal(field: Column | str, data_type: str) -> Column:
    """Round a JSON number or plain decimal string to ``data_type``, returning null for other input or on overflow."""
    text = as_type(field, "string")
    return F.when(
        text.rlike(PLAIN_DECIMAL_PATTERN) | (F.schema_of_variant(field) == "DOUBLE"),
        text.try_cast(data_type),
    )


def is_unset(field: Column | str) -> Column:
    """Check whether an amount is missing, null, empty or zero, which forms use interchangeably."""
    return F.coalesce(as_type(field, "string"), F.lit("")).rlike(r"\A(-?0+(\.0+)?)?\z")
