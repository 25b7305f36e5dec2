"""Test the physical plan properties that the jobs rely on at scale."""

import re

import pytest
from pyspark.sql import functions as F

from partnerledger.jobs.chasing import (
    rendered_form_reminders,
    rendered_payment_reminders,
)
from partnerledger.jobs.invoicing import consolidated_invoicing_run
from partnerledger.models.conversion import lead_conversion_model
from partnerledger.operators.joins import (
    lookup_join,
    sparse_lookup_join,
    with_partner_contact,
)
from partnerledger.operators.ordering import with_running_totals
from partnerledger.plans.audits import lifecycle_violations
from partnerledger.plans.bookings import bookings_awaiting_invoice, upcoming_bookings
from partnerledger.plans.finance import commission_forecast, top_partners
from partnerledger.plans.forms import overdue_forms
from partnerledger.plans.invoices import (
    commission_lines,
    invoice_line_view,
    invoice_search,
)
from partnerledger.plans.lookups import form_token_lookup, partner_report_lookup
from partnerledger.plans.messages import email_activity_feed, notification_feed
from partnerledger.plans.partners import partner_metrics
from tests.support import values

ROW_COUNT = 90_000


@pytest.fixture
def skewed(spark, configure):
    """Return a DataFrame with a third of its rows on one key, and scale Spark's size thresholds down to match."""
    configure(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        }
    )
    return spark.range(ROW_COUNT, numPartitions=8).withColumn(
        "key", F.expr("if(id % 3 = 0, 0, id % 997)")
    )


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_skew_join_applies_between_aggregations_on_join_key(skewed):
    counts_df = skewed.groupBy("key").count()
    result_df = (
        lookup_join(skewed, counts_df, "key")
        .groupBy("key")
        .agg(F.sum(F.col("id") * F.col("count")))
    )
    result_df.collect()
    assert "skew=true" in get_executed_plan(result_df)


def test_partner_contact_lookup_uses_skew_join(spark, skewed):
    partners_df = spark.range(997).selectExpr(
        "id AS partner_id", "string(id) AS partner_name", "'' AS partner_email"
    )
    joined_df = with_partner_contact(
        skewed.withColumnRenamed("key", "partner_id"), partners_df
    )
    result_df = joined_df.agg(F.sum("id"), F.max("partner_name"))
    result_df.collect()
    assert "skew=true" in get_executed_plan(result_df)


def test_null_join_keys_are_spread_across_partitions(spark, skewed, configure):
    configure({"spark.sql.adaptive.skewJoin.enabled": "false"})
    sparse_df = skewed.withColumn("key", F.nullif("key", F.lit(0)))
    joined_df = sparse_lookup_join(
        sparse_df, spark.range(997).selectExpr("id AS key", "id AS found"), "key"
    )
    row_counts = values(
        joined_df.groupBy(F.spark_partition_id()).agg(
            F.count("*").alias("rows"), F.max("found")
        ),
        "rows",
    )
    assert sum(row_counts) == ROW_COUNT and max(row_counts) < ROW_COUNT / 10


def test_running_totals_split_skewed_group_across_partitions(skewed):
    totals_df = with_running_totals(skewed, ["key"], ["id"], total=F.col("id"))
    row_counts = values(
        totals_df.groupBy(F.spark_partition_id()).agg(
            F.count_if(F.col("total") >= 0).alias("rows")
        ),
        "rows",
    )
    assert sum(row_counts) == ROW_COUNT and max(row_counts) < ROW_COUNT / 5


def test_per_partner_feed_limit_is_applied_before_shuffle(spark, awkward):
    assert re.search(
        r"WindowGroupLimit \[partner_id.*50, Partial",
        get_executed_plan(email_activity_feed(spark, awkward)),
    )


def test_top_partners_uses_top_k_sort(spark, awkward):
    assert "TakeOrderedAndProject(limit=10" in get_executed_plan(
        top_partners(spark, awkward)
    )


def test_lookup_join_preserves_predicate_pushdown_and_column_pruning(
    spark, awkward, configure
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    (scan,) = [
        line
        for line in get_executed_plan(upcoming_bookings(spark, awkward)).splitlines()
        if "bookings.parquet" in line
    ]
    assert (
        "EqualTo(status,scheduled)" in scan
        and "GreaterThan(service_date,2025-06-15)" in scan
    )
    assert "notes" not in scan


def test_partner_metrics_shuffles_each_table_once(spark, awkward, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert get_executed_plan(partner_metrics(spark, awkward)).count("Exchange") == 3


@pytest.mark.parametrize("report", [commission_forecast, notification_feed])
def test_global_aggregates_avoid_cross_join_and_forced_broadcast(
    spark, awkward, configure, report
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert not re.search(
        "Cartesian|Broadcast", get_executed_plan(report(spark, awkward))
    )


@pytest.mark.parametrize(
    ("report", "shuffles"),
    [
        (bookings_awaiting_invoice, 6),
        (lifecycle_violations, 4),
        (overdue_forms, 3),
        (invoice_search, 6),
        (lead_conversion_model, 6),
    ],
)
def test_joins_on_unique_keys_reuse_shuffles(
    spark, awkward, configure, report, shuffles
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert get_executed_plan(report(spark, awkward)).count("Exchange") == shuffles


def test_reminder_filters_are_pushed_down(spark, awkward, scans_of):
    with scans_of("invoices") as invoice_scans, scans_of(
        "email_templates"
    ) as template_scans:
        rendered_payment_reminders(spark, awkward)
    with scans_of("verification_forms") as form_scans:
        rendered_form_reminders(spark, awkward)
    assert (
        "In(status, [pending,sent])" in invoice_scans[0]
        and "In(status, [overdue,sent])" in form_scans[0]
    )
    assert "EqualTo(send_trigger,payment_overdue)" in template_scans[0]


def test_partner_filter_is_pushed_down(spark, awkward, scans_of):
    with scans_of("bookings") as booking_scans, scans_of("partners") as partner_scans:
        commission_lines(spark, awkward).filter("partner_id = 7").collect()
        partner_report_lookup(spark, awkward, partner_id=7).collect()
    assert len(booking_scans) >= 2 and all(
        "EqualTo(partner_id,7)" in scan for scan in booking_scans + partner_scans
    )
    with scans_of("bookings") as booking_scans:
        consolidated_invoicing_run(spark, awkward, partner_id=7)
    assert "EqualTo(partner_id,7)" in booking_scans[0]


def test_token_filter_is_pushed_down(spark, awkward, scans_of):
    with scans_of("verification_forms") as form_scans, scans_of(
        "bookings"
    ) as booking_scans:
        form_token_lookup(spark, awkward, token="token-3").collect()
    assert all("EqualTo(unique_token,token-3)" in scan for scan in form_scans)
    assert booking_scans and all(
        "EqualTo(partner_id," in scan for scan in booking_scans
    )


def test_invoice_id_filter_is_pushed_down(spark, awkward, scans_of):
    all_lines_df = invoice_line_view(spark, awkward)
    estimated_df = all_lines_df.filter("estimated AND service_date IS NOT NULL")
    for invoice_id in (
        all_lines_df.filter("line_number = 2").first().invoice_id,
        estimated_df.first().invoice_id,
    ):
        with scans_of("invoices") as invoice_scans, scans_of(
            "invoice_line_items"
        ) as line_scans, scans_of("bookings") as booking_scans:
            actual = values(invoice_line_view(spark, awkward, invoice_id=invoice_id))
        assert actual == values(all_lines_df.filter(F.col("invoice_id") == invoice_id))
        assert (
            invoice_scans
            and line_scans
            and all(
                f"EqualTo(invoice_id,{invoice_id})" in scan
                for scan in invoice_scans + line_scans
            )
        )
        assert all("EqualTo(booking_id," in scan for scan in booking_scans)
