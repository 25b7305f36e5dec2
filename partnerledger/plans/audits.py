"""Audits that reconcile billing against bookings, commission terms and the payment provider."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from partnerledger.functions import rules
from partnerledger.functions.dates import moment, month_start
from partnerledger.functions.money import (
    LINE_AMOUNT,
    round_to_cents,
    null_to_zero,
    percent_of,
    sum_if,
)
from partnerledger.functions.rules import status_is, status_is_not
from partnerledger.functions.text import all_matching_labels, first_matching_label
from partnerledger.operators.billing import with_commission_terms
from partnerledger.operators.charges import (
    get_billed_booking_ids,
    get_booking_charges,
    aggregate_line_totals,
    exclude_failed_invoices,
)
from partnerledger.operators.figures import aggregate_completed_bookings
from partnerledger.operators.joins import flagged, lookup_join, semi_join
from partnerledger.operators.ordering import paginate, concat_pages
from partnerledger.operators.payments import is_payment, parse_events
from partnerledger.operators.rows import last_per_key, named, union_by_name
from partnerledger.operators.submissions import explode_form_verdicts
from partnerledger.policy import BILLING_TIME, DEFAULT_POLICY, TODAY, Policy
from partnerledger.sources.schemas import TABLES
from partnerledger.sources.scratch import materialize
from partnerledger.sources.tables import open_tables

WIDE_DECIMAL_TYPE = "decimal(38,2)"


def invoice_total_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each consolidated invoice's amount with the sum of its line items.

    Each line item and the total are rounded separately, so the tolerance is half a cent per rounded value.
    """
    tables = open_tables(spark, data_dir)
    consolidated = tables["invoices"].filter(rules.is_consolidated())
    line_count = F.coalesce("line_count", F.lit(0))
    lines_total = null_to_zero("lines_total")
    difference = round_to_cents(F.col("amount") - lines_total)
    finding = first_matching_label(
        no_lines=line_count == 0,
        equal=difference == 0,
        rounding=F.abs(difference) * 200 <= line_count + 1,
    )
    return consolidated.join(
        aggregate_line_totals(tables["invoice_line_items"]), "invoice_id", "left"
    ).select(
        "invoice_id",
        "amount",
        line_count.alias("line_count"),
        lines_total.alias("lines_total"),
        difference.alias("difference"),
        finding.otherwise("mismatch").alias("finding"),
    )


def double_billing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bookings charged on multiple invoices, with the amount in excess of the first charge.

    Charges are counted first so that invoice IDs are only collected for the few bookings with duplicates.
    """
    tables = open_tables(spark, data_dir)
    charges = get_booking_charges(
        exclude_failed_invoices(tables["invoices"]), tables["invoice_line_items"]
    )
    charges = materialize(
        charges.select("booking_id", "invoice_id", "billed_amount", "status")
    )
    duplicate_counts = materialize(
        charges.groupBy("booking_id").count().filter("count > 1")
    )
    duplicate_charges = semi_join(charges, duplicate_counts.select("booking_id"))
    total_charged = F.sum("billed_amount")
    totals = duplicate_charges.groupBy("booking_id").agg(
        round_to_cents(total_charged).alias("total_charged"),
        round_to_cents(total_charged - F.min_by("billed_amount", "invoice_id")).alias(
            "excess_charged"
        ),
        null_to_zero(sum_if(status_is("paid"), "billed_amount")).alias("total_paid"),
    )
    collected_ids = concat_pages(
        paginate(
            duplicate_charges,
            ["booking_id"],
            ["invoice_id"],
            F.col("invoice_id"),
            sizes=duplicate_counts,
        )
    )
    invoice_ids_by_booking = collected_ids.selectExpr(
        "booking_id", "item_count AS charge_count", "items AS invoice_ids"
    )
    return invoice_ids_by_booking.join(totals, "booking_id")


def billing_adjustments(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute credits and extra charges for bookings changed after invoicing, using each line item's stored terms."""
    tables = open_tables(spark, data_dir)
    current_bookings = tables["bookings"].select(
        "booking_id", F.lit(True).alias("stored"), "status", "final_net_revenue"
    )
    revenue = F.col("final_net_revenue")
    billed_amount = F.col("line_item_amount")
    reason = first_matching_label(
        booking_missing=F.col("stored").isNull(),
        not_completed=status_is_not("completed"),
        revenue_changed=revenue != F.col("revenue"),
    )
    repriced_amount = F.when(
        F.col("commission_type") == "flat_rate", billed_amount
    ).otherwise(percent_of(revenue, rules.effective_rate(policy)))
    correct_amount = round_to_cents(
        F.when(F.col("reason") == "revenue_changed", repriced_amount).otherwise(0),
        LINE_AMOUNT,
    )
    comparison = lookup_join(
        tables["invoice_line_items"], current_bookings, "booking_id", "left"
    ).withColumn("reason", reason)
    return comparison.filter(F.col("reason").isNotNull()).select(
        "line_item_id",
        "invoice_id",
        "booking_id",
        "reason",
        billed_amount.alias("billed_amount"),
        correct_amount.alias("correct_amount"),
        round_to_cents(correct_amount - billed_amount, LINE_AMOUNT).alias("adjustment"),
    )


def declared_verdict_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest verdict a partner declared for each booking, where it differs from the current booking.

    Used to resolve commission disputes. The latest verdict is selected by submission time, then form token,
    then position within the form. ``finding`` is the first match among ``booking_missing`` (which includes
    another partner's booking), ``status_changed``, ``revenue_changed`` and ``date_changed``.
    """
    tables = open_tables(spark, data_dir)
    join_keys = ["partner_id", "booking_id"]
    form_columns = (
        "partner_id",
        "form_id",
        "submitted_date",
        "unique_token",
        "status",
        "form_data",
    )
    verdicts = explode_form_verdicts(tables["verification_forms"].select(*form_columns))
    latest_verdicts = last_per_key(
        verdicts, join_keys, ["submitted_date", "unique_token", "position"]
    )
    booking_columns = ("status", "final_net_revenue", "rescheduled_date")
    comparison = latest_verdicts.join(
        tables["bookings"].select(
            *join_keys, *booking_columns, F.lit(True).alias("found")
        ),
        join_keys,
        "left",
    )
    finding = first_matching_label(
        booking_missing=F.col("found").isNull(),
        status_changed=F.expr("status IS DISTINCT FROM declared_status"),
        revenue_changed=status_is("completed")
        & F.expr("final_net_revenue IS DISTINCT FROM declared_revenue"),
        date_changed=status_is("rescheduled")
        & F.expr("rescheduled_date IS DISTINCT FROM declared_date"),
    )
    return comparison.filter(finding.isNotNull()).select(
        *join_keys,
        "form_id",
        finding.alias("finding"),
        "declared_status",
        "declared_revenue",
        "declared_date",
        *booking_columns,
    )


def commission_formula_gaps(
    spark: SparkSession, data_dir: str, *, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compare each partner's commission under the billing, status dashboard, trend and ranking formulas."""
    tables = open_tables(spark, data_dir)
    revenue = null_to_zero("total_revenue")
    booking_count = F.col("booking_count")
    formulas = {
        "billing_commission": round_to_cents(
            rules.commission(revenue, policy, booking_count)
        ),
        "overview_commission": round_to_cents(
            rules.board_commission(revenue, policy, booking_count)
        ),
        "trend_commission": round_to_cents(percent_of(revenue, policy.standard_rate)),
        "ranking_commission": round_to_cents(
            percent_of(revenue, F.col("commission_rate"))
        ),
    }
    comparison = with_commission_terms(
        aggregate_completed_bookings(tables["bookings"], "partner_id"),
        tables["partners"],
    ).withColumns(formulas)
    max_gap = round_to_cents(F.greatest(*formulas) - F.least(*formulas))
    return comparison.select(
        "partner_id",
        "booking_count",
        revenue.alias("revenue"),
        *formulas,
        max_gap.alias("max_gap"),
    )


def flat_join_overcounts(
    spark: SparkSession,
    data_dir: str,
    *,
    today: date = TODAY,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Compare the status dashboard's totals with those from a fan-out join of partners, bookings and invoices.

    Dashboards built on that join count each booking once per partner invoice and each invoice once
    per booking. This inflates every sum, including revenue and the percentage commission owed on it.
    The inflated totals are reproduced from row counts, without running the fan-out join.

    ``commission_paid_per_booking`` reproduces dashboards that join invoices through bookings: it is attributed
    to the booking's partner and excludes consolidated invoices and those whose booking no longer exists.
    """
    tables = open_tables(spark, data_dir)
    bookings = tables["bookings"]
    invoices = tables["invoices"]
    booking_totals = bookings.groupBy("partner_id").agg(
        F.count("*").alias("bookings"),
        F.count_if(status_is("completed")).alias("completed"),
        sum_if(status_is("completed"), "final_net_revenue").alias("total_revenue"),
    )
    invoice_totals = invoices.groupBy("partner_id").agg(
        F.count("*").alias("invoices"),
        sum_if(rules.payment_is_overdue(today, policy), "amount").alias(
            "overdue_amount"
        ),
        sum_if(status_is("paid"), "amount").alias("commission_paid"),
    )
    paid_by_booking = (
        invoices.filter(status_is("paid"))
        .groupBy("booking_id")
        .agg(F.sum("amount").alias("amount"))
    )
    paid_by_booking_partner = (
        paid_by_booking.join(bookings, "booking_id")
        .groupBy("partner_id")
        .agg(round_to_cents(F.sum("amount")).alias("commission_paid_per_booking"))
    )
    fanout_columns = {
        "total_revenue": "invoices",
        "overdue_amount": "bookings",
        "commission_paid": "bookings",
    }
    inflated_totals = {
        f"{name}_joined": round_to_cents(
            F.col(name) * F.coalesce(count_column, F.lit(1)), WIDE_DECIMAL_TYPE
        )
        for name, count_column in fanout_columns.items()
    }

    def compute_commission(revenue: Column) -> Column:
        return rules.board_commission(
            revenue, policy, F.coalesce("completed", F.lit(0))
        )

    partner_totals = tables["partners"]
    for aggregate_df in (booking_totals, invoice_totals, paid_by_booking_partner):
        partner_totals = partner_totals.join(aggregate_df, "partner_id", "left")
    return partner_totals.select(
        "partner_id",
        *fanout_columns,
        round_to_cents(compute_commission(F.col("total_revenue"))).alias("total_owed"),
        *named(inflated_totals),
        round_to_cents(
            compute_commission(
                round_to_cents(inflated_totals["total_revenue_joined"], "decimal(28,2)")
            ),
            WIDE_DECIMAL_TYPE,
        ).alias("total_owed_joined"),
        "commission_paid_per_booking",
    )


def billing_cycle_replay(
    spark: SparkSession,
    data_dir: str,
    *,
    run_at: datetime = BILLING_TIME,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Replay monthly billing up to ``run_at`` under current terms and compare it with the stored amounts.

    Runs occur on the billing day, at the same time of day as ``run_at``. Each booking's billing run
    is derived from its own dates, so all months are replayed in a single pass.
    """
    tables = open_tables(spark, data_dir)

    def get_run_timestamp(month: Column) -> Column:
        offset = F.make_dt_interval(
            F.lit(policy.billing_day - 1), F.lit(run_at.hour), F.lit(run_at.minute)
        )
        return month.cast("timestamp_ntz") + offset

    billable_at = F.greatest(
        F.date_add("service_date", policy.billing_wait_days).cast("timestamp_ntz"),
        "verification_date",
    )
    run_month = F.add_months(
        month_start(billable_at),
        (billable_at > get_run_timestamp(month_start(billable_at))).cast("int"),
    )
    confirmed_bookings = tables["bookings"].filter(
        status_is("completed") & F.col("final_net_revenue").isNotNull()
    )
    replayed = confirmed_bookings.groupBy(
        "partner_id", run_month.alias("run_month")
    ).agg(F.count("*").alias("lines"), F.sum("final_net_revenue").alias("revenue"))
    replayed = replayed.filter(
        get_run_timestamp(F.col("run_month")) <= moment(run_at)
    ).withColumn("billing_cycle", F.add_months("run_month", 1))
    stored_invoices = (
        tables["invoices"]
        .filter(rules.is_consolidated())
        .select("partner_id", "billing_cycle", "amount")
    )
    cycle_totals = (
        union_by_name(replayed, stored_invoices)
        .groupBy("partner_id", "billing_cycle")
        .agg(
            F.coalesce(F.sum("lines"), F.lit(0)).alias("line_count"),
            null_to_zero(F.sum("revenue")).alias("revenue"),
            null_to_zero(F.sum("amount")).alias("stored_amount"),
        )
    )
    replayed_amount = round_to_cents(
        rules.commission(F.col("revenue"), policy, F.col("line_count"))
    ).alias("replayed_amount")
    return with_commission_terms(cycle_totals, tables["partners"]).select(
        "partner_id", "billing_cycle", "line_count", replayed_amount, "stored_amount"
    )


def provider_ledger_mismatches(
    spark: SparkSession, data_dir: str, *, feed_start: date = date(2024, 7, 1)
) -> DataFrame:
    """Reconcile provider payments with invoices by external invoice ID and return mismatches on either side.

    Payments made before ``feed_start`` cannot have an event, so they are not reported as missing one.
    """
    tables = open_tables(spark, data_dir)
    payments = (
        parse_events(tables["payment_events"])
        .filter(is_payment())
        .groupBy("external_invoice_id")
        .agg(
            F.count_distinct("event_id").alias("payment_count"),
            F.max("provider_amount").alias("provider_amount"),
        )
    )
    invoices = (
        tables["invoices"]
        .filter(F.col("external_invoice_id").isNotNull())
        .groupBy("external_invoice_id")
        .agg(
            F.count("*").alias("invoice_count"),
            round_to_cents(F.sum("amount")).alias("invoice_amount"),
            F.bool_or(status_is_not("paid")).alias("unpaid"),
            F.bool_or(
                status_is("paid") & (F.col("paid_date") >= moment(feed_start))
            ).alias("event_expected"),
        )
    )
    payment_count, invoice_count = (
        F.coalesce(name, F.lit(0)) for name in ("payment_count", "invoice_count")
    )
    finding = first_matching_label(
        unknown_invoice=invoice_count == 0,
        shared_id=invoice_count > 1,
        no_payment_event=(payment_count == 0) & F.col("event_expected"),
        not_marked_paid=(payment_count > 0) & F.col("unpaid"),
        paid_twice=payment_count > 1,
        amount_differs=F.col("provider_amount") != F.col("invoice_amount"),
    )
    comparison = payments.join(invoices, "external_invoice_id", "full").select(
        "external_invoice_id",
        finding.alias("finding"),
        payment_count.alias("payment_count"),
        "provider_amount",
        invoice_count.alias("invoice_count"),
        "invoice_amount",
    )
    return comparison.filter(F.col("finding").isNotNull())


def lifecycle_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bookings, invoices and forms whose columns are inconsistent with their status, one row per violation."""
    tables = open_tables(spark, data_dir)

    def is_null_for_status(status: str, column: str) -> Column:
        return status_is(status) & F.col(column).isNull()

    def find_violations(
        table_name: str, df: DataFrame, **conditions: Column
    ) -> DataFrame:
        row_key = F.col(TABLES[table_name].key[0]).cast("string").alias("row_key")
        return df.select(
            F.explode(all_matching_labels(**conditions)).alias("rule_name"),
            row_key,
            F.lit(table_name).alias("table_name"),
            "partner_id",
        )

    billed_ids = get_billed_booking_ids(
        exclude_failed_invoices(tables["invoices"]), tables["invoice_line_items"]
    )
    return union_by_name(
        find_violations(
            "bookings",
            flagged(tables["bookings"], billed_ids, "billed", unique=True),
            completed_without_revenue=is_null_for_status(
                "completed", "final_net_revenue"
            ),
            rescheduled_without_date=is_null_for_status(
                "rescheduled", "rescheduled_date"
            ),
            billed_not_completed=F.col("billed") & status_is_not("completed"),
            flagged_not_billed=F.col("invoiced") & ~F.col("billed"),
        ),
        find_violations(
            "invoices",
            tables["invoices"],
            paid_without_date=is_null_for_status("paid", "paid_date"),
            sent_without_external_id=is_null_for_status("sent", "external_invoice_id"),
        ),
        find_violations(
            "verification_forms",
            tables["verification_forms"],
            submitted_without_date=is_null_for_status("submitted", "submitted_date"),
        ),
    )
