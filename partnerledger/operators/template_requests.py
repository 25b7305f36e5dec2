"""Validation of requests that update email templates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partnerledger.functions.json_fields import (
    as_type,
    has_type,
    is_unparseable,
    with_json_fields,
)
from partnerledger.functions.text import first_matching_label

# Email template column -> (request body field, column data type, allowed JSON types).
TEMPLATE_FIELD_SPECS = {
    "template_name": ("name", "string", ["STRING"]),
    "subject": ("subject", "string", ["STRING"]),
    "html_body": ("html_body", "string", ["STRING"]),
    "variables": ("variables", "array<string>", ["ARRAY<STRING>", "ARRAY<VOID>"]),
    "is_active": ("is_active", "boolean", ["BOOLEAN"]),
    "send_delay_days": ("send_delay_days", "int", ["BIGINT"]),
}


def validate_template_edits(requests: DataFrame) -> DataFrame:
    """Validate partial template updates. The whole request is rejected if any field has the wrong JSON type."""
    fields_ddl = ", ".join(
        f"{field}: variant" for field, _, _ in TEMPLATE_FIELD_SPECS.values()
    )
    parsed_cols = {
        column: as_type(f"fields.{field}", data_type)
        for column, (field, data_type, _) in TEMPLATE_FIELD_SPECS.items()
    }
    is_invalid = F.exists("variables", lambda name: name.isNull())
    for column, (field, _, json_types) in TEMPLATE_FIELD_SPECS.items():
        is_invalid |= ~has_type(f"fields.{field}", *json_types) | is_unparseable(
            f"fields.{field}", column
        )
    parsed = with_json_fields(requests, f"struct<{fields_ddl}>").withColumns(
        parsed_cols
    )
    rejection_reason = first_matching_label(
        bad_body=F.col("fields").isNull(), invalid_value=is_invalid
    )
    return parsed.withColumn("reason", rejection_reason).drop("fields")
