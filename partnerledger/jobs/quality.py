"""Data quality checks for constraints that the database enforced but plain files do not."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partnerledger.operators import constraints
from partnerledger.sources.ledger import Ledger
from partnerledger.sources.scratch import materialize


def constraint_violations(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    strict: bool = False
) -> DataFrame:
    """Find orphaned foreign keys, disallowed or missing values, duplicate keys and duplicate invoices per cycle.

    ``strict`` also checks secondary unique keys and the name length limit. Returns and exports one row per
    rule and violating value. Also exports a count for every rule, including those with no violations.
    """
    rules = constraints.core_rules() + (constraints.strict_rules() if strict else [])
    with Ledger(spark, data_dir, out_dir).commit("constraint_violations") as commit:
        violations = materialize(constraints.violations(commit.before, rules))
        commit.export("violations", violations.write.parquet)
        commit.export(
            "violations_per_rule",
            constraints.count_violations_per_rule(violations, rules).write.json,
        )
        commit.summarize(
            violations,
            rules=F.lit(len(rules)),
            bad_values=F.count("*"),
            bad_rows=F.coalesce(F.sum("row_count"), F.lit(0)),
        )
    return violations
