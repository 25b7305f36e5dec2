"""Profile JSON bodies without a schema to discover which fields they contain.

Each body is traversed breadth-first within its own row, to any depth, so there is no shuffle before aggregation.
"""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from partnerledger.functions.json_fields import as_type
from partnerledger.functions.text import (
    PLAIN_DECIMAL_PATTERN,
    first_matching_label,
    read_date,
)

ROOT_PATH = "$"
NODES_SCHEMA = "array<struct<path: string, value: variant>>"

# Maps Spark variant type prefixes to JSON type names. All other non-string types are numbers.
JSON_TYPES = {
    "OBJECT": "object",
    "ARRAY": "array",
    "VOID": "null",
    "BOOLEAN": "boolean",
}


def count_shapes(
    messages: DataFrame, group_keys: list[str], *aggregations: Column
) -> DataFrame:
    """Aggregate messages by ``group_keys`` and by each ``path`` and ``shape`` found in their ``members`` column.

    Paths look like ``$.resource.id``. Array elements are normalized to ``[]`` and digits in field names to ``#``,
    so IDs used as keys map to a single path. Each message is counted once per distinct path and shape.
    The root path ``$`` is the body itself, whose shape is either ``object`` or ``broken``.
    """
    parsed_shapes = F.array_append(
        _collect_nested_shapes(F.col("members"), _depth_bound("body")),
        f"object {ROOT_PATH}",
    )
    shapes = F.when(
        F.col("members").isNull(), F.lit([f"broken {ROOT_PATH}"])
    ).otherwise(parsed_shapes)
    aggregated = (
        messages.withColumn("found", F.explode(shapes))
        .groupBy(*group_keys, "found")
        .agg(*aggregations)
    )
    parts = F.split("found", " ", 2)
    return aggregated.withColumns({"path": parts[1], "shape": parts[0]}).drop("found")


def iter_schema_paths(data_type: DataType, path: str = ROOT_PATH) -> Iterator[str]:
    """Yield every JSON path covered by a schema."""
    yield path
    if isinstance(data_type, ArrayType):
        yield from iter_schema_paths(data_type.elementType, f"{path}[]")
    elif isinstance(data_type, StructType):
        for field in data_type:
            yield from iter_schema_paths(field.dataType, f"{path}.{field.name}")


def _collect_nested_shapes(members: Column, max_depth: Column) -> Column:
    """Collect each distinct ``<shape> <path>`` under an object. Unlike structs, strings are deduplicated by hashing."""

    def visit_level(state: Column, _: Column) -> Column:
        level_shapes = F.transform(
            state["level"],
            lambda node: F.concat_ws(" ", _infer_shape(node["value"]), node["path"]),
        )
        next_level = F.flatten(F.transform(state["level"], _child_nodes))
        return F.when(
            F.size(state["level"]) > 0,
            _traversal_state(F.array_union(state["found"], level_shapes), next_level),
        ).otherwise(state)

    initial_state = _traversal_state(
        F.array(), _member_nodes(F.lit(ROOT_PATH), members)
    ).try_cast(f"struct<found: array<string>, level: {NODES_SCHEMA}>")
    return F.aggregate(
        F.sequence(F.lit(1), max_depth),
        initial_state,
        visit_level,
        lambda state: state["found"],
    )


def _traversal_state(shapes: Column, level_nodes: Column) -> Column:
    return F.struct(shapes.alias("found"), level_nodes.alias("level"))


def _depth_bound(json_column: str) -> Column:
    """Count opening brackets and braces to get an upper bound on nesting depth."""
    return F.regexp_count(json_column, F.lit(r"[\[{]"))


def _child_nodes(node: Column) -> Column:
    def to_element_node(element: Column) -> Column:
        return _node_struct(F.concat(node["path"], F.lit("[]")), element)

    members, elements = (
        as_type(node["value"], container_type)
        for container_type in ("map<string, variant>", "array<variant>")
    )
    return F.coalesce(
        _member_nodes(node["path"], members),
        F.transform(elements, to_element_node),
        F.array(),
    )


def _member_nodes(path: Column, members: Column) -> Column:
    def to_member_node(member: Column) -> Column:
        return _node_struct(
            F.concat_ws(".", path, F.regexp_replace(member["key"], "[0-9]+", "#")),
            member["value"],
        )

    return F.transform(F.map_entries(members), to_member_node)


def _node_struct(path: Column, value: Column) -> Column:
    return F.struct(path.alias("path"), value.alias("value"))


def _infer_shape(value: Column) -> Column:
    """Infer a value's JSON type. Strings are further classified by how the jobs could parse them."""
    variant_type = F.substring_index(
        F.coalesce(F.schema_of_variant(value), F.lit("VOID")), "<", 1
    )
    text = as_type(value, "string")
    string_shape = first_matching_label(
        empty_text=text == "",
        decimal_text=text.rlike(PLAIN_DECIMAL_PATTERN),
        date_text=read_date(text).isNotNull(),
    )
    non_string_shape = first_matching_label(
        **{
            json_type: variant_type == prefix
            for prefix, json_type in JSON_TYPES.items()
        }
    )
    return F.when(variant_type == "STRING", string_shape.otherwise("text")).otherwise(
        non_string_shape.otherwise("number")
    )
