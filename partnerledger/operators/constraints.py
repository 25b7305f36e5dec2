"""Declarative integrity constraints and violation detection."""

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from partnerledger.operators.rows import union_by_name
from partnerledger.sources import schemas
from partnerledger.sources.tables import Tables

RULE_KEY = ("table_name", "column_name", "rule_name")

ALLOWED_VALUES = (
    ("partners", "commission_type", schemas.COMMISSION_TYPES),
    ("invoice_line_items", "commission_type", schemas.COMMISSION_TYPES),
    ("bookings", "status", schemas.BOOKING_STATUSES),
    ("invoices", "status", schemas.INVOICE_STATUSES),
    ("verification_forms", "status", schemas.FORM_STATUSES),
    ("email_activity_log", "status", schemas.EMAIL_STATUSES),
    ("notifications", "notification_type", schemas.NOTIFICATION_TYPES),
)
SECONDARY_KEYS = (
    ("partners", ("partner_email",)),
    ("invoice_line_items", ("invoice_id", "booking_id")),
    ("verification_forms", ("form_id",)),
    ("verification_forms", ("partner_id", "report_month")),
    ("monthly_traffic_reports", ("partner_id", "report_month")),
    ("email_templates", ("template_key",)),
)
NAME_COLUMNS = (
    ("partners", "partner_name"),
    ("partners", "partner_email"),
    ("bookings", "guest_name"),
    ("invoice_line_items", "guest_name"),
)


@dataclass(frozen=True)
class ConstraintRule:
    """A constraint on one or more columns of a table. Violations are reported under the last column.

    If ``broken`` is set, it is a row-level SQL predicate that matches violations. If ``parent`` is set, the
    column is a foreign key to that table. If neither is set, the columns must form a unique key.
    """

    table: str
    columns: tuple[str, ...]
    name: str
    broken: str | None = None
    parent: str | None = None


def core_rules() -> list[ConstraintRule]:
    """Return the foreign key, allowed value, one invoice per partner and cycle, not-null and primary key rules."""
    return [
        *(
            ConstraintRule(table, (column,), "reference", parent=parent)
            for table, column, parent in schemas.FOREIGN_KEYS
        ),
        *(
            ConstraintRule(
                table, (column,), "allowed_values", f"{column} NOT IN {values}"
            )
            for table, column, values in ALLOWED_VALUES
        ),
        ConstraintRule("invoices", ("partner_id", "billing_cycle"), "unique"),
        *(
            ConstraintRule(name, table.key, "unique")
            for name, table in schemas.CORE_TABLES.items()
        ),
        *(
            ConstraintRule(name, (field.name,), "not_null", f"{field.name} IS NULL")
            for name, table in schemas.CORE_TABLES.items()
            for field in StructType.fromDDL(table.columns)
            if not field.nullable
        ),
    ]


def strict_rules() -> list[ConstraintRule]:
    """Return the secondary unique key and maximum name length rules."""
    return [
        *(
            ConstraintRule(table, columns, "unique")
            for table, columns in SECONDARY_KEYS
        ),
        *(
            ConstraintRule(
                table,
                (column,),
                "length",
                f"length({column}) > {schemas.MAX_NAME_LENGTH}",
            )
            for table, column in NAME_COLUMNS
        ),
    ]


def violations(tables: Tables, rules: Sequence[ConstraintRule]) -> DataFrame:
    """Return one row per rule and ``bad_value``, with the number of violating rows in ``row_count``.

    A single scan per table extracts the candidate values for all its rules, and these are pre-aggregated before
    any shuffle. Each foreign key value is therefore looked up once, however many rows reference it.
    """
    values = union_by_name(
        *(
            _find_candidate_violations(table, tables[table], rules)
            for table in sorted({rule.table for rule in rules})
        )
    )
    counts = values.groupBy("rule", "id", "text").agg(F.count("*").alias("row_count"))
    candidates = counts.withColumn("rule", _rules_literal(rules)[F.col("rule")]).select(
        "rule.*", "id", "text", "row_count"
    )
    violations_df = candidates.filter("rule_name != 'unique' OR row_count > 1")
    parent_ids = [
        tables[parent].select(
            F.lit(parent).alias("parent"),
            F.col(schemas.TABLES[parent].id_column).alias("id"),
        )
        for parent in sorted({rule.parent for rule in rules if rule.parent})
    ]
    if parent_ids:
        violations_df = violations_df.join(
            union_by_name(*parent_ids), ["parent", "id"], "left_anti"
        )
    return violations_df.select(
        *RULE_KEY,
        F.coalesce(F.col("id").cast("string"), "text").alias("bad_value"),
        "row_count",
    )


def count_violations_per_rule(
    violations_df: DataFrame, rules: Sequence[ConstraintRule]
) -> DataFrame:
    """Count the violating rows per rule, including rules with no violations."""
    zero_counts = violations_df.sparkSession.tvf.inline(
        _rules_literal(rules)
    ).withColumn("row_count", F.lit(0))
    return (
        union_by_name(zero_counts, violations_df)
        .groupBy(*RULE_KEY)
        .agg(F.sum("row_count").alias("row_count"))
    )


def _rules_literal(rules: Sequence[ConstraintRule]) -> Column:
    """Encode the rules as a literal array of structs."""
    entries = [
        dict(
            zip(
                (*RULE_KEY, "parent"),
                (rule.table, rule.columns[-1], rule.name, rule.parent),
            )
        )
        for rule in rules
    ]
    fields = ", ".join(f"{name}: string" for name in (*RULE_KEY, "parent"))
    return F.from_json(F.lit(json.dumps(entries)), f"array<struct<{fields}>>")


def _find_candidate_violations(
    table: str, df: DataFrame, rules: Sequence[ConstraintRule]
) -> DataFrame:
    """Return the values that may violate this table's rules, as an index into ``rules`` and an ``id`` or ``text``."""
    bigint_keys = {(name,) for name, data_type in df.dtypes if data_type == "bigint"}
    entries = []
    for rule_index, rule in enumerate(rules):
        if rule.table == table:
            text_sql = " || '/' || ".join(
                f"string({column})" for column in rule.columns
            )
            value_sql = (
                f"{rule.columns[0]}, string(NULL)"
                if rule.columns in bigint_keys
                else f"bigint(NULL), {text_sql}"
            )
            predicate = rule.broken or " AND ".join(
                f"{column} IS NOT NULL" for column in rule.columns
            )
            entries.append(f"{rule_index}, {value_sql}, {predicate}")
    stacked = df.selectExpr(
        f"stack({len(entries)}, {', '.join(entries)}) AS (rule, id, text, suspect)"
    )
    return stacked.filter("suspect")
