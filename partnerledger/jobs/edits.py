"""Jobs that merge administrator edits into the tables.

Each job writes its table and returns it. Rejected requests are quarantined with a reason,
and reapplying the same requests is idempotent.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partnerledger.functions.text import blank_to_null
from partnerledger.jobs.bookkeeping import (
    get_new_and_accepted_requests,
    get_new_requests,
    record_processed_requests,
)
from partnerledger.operators.booking_requests import (
    BOOKING_VALUE_COLUMNS,
    validate_booking_edits,
)
from partnerledger.operators.joins import flagged
from partnerledger.operators.merging import (
    apply_edits,
    apply_partial_edits,
    get_effective_edits,
)
from partnerledger.operators.partner_requests import (
    PARTNER_VALUE_COLUMNS,
    validate_new_notes,
    validate_partner_edits,
)
from partnerledger.operators.requests import (
    is_accepted,
    get_referenced_ids,
    matches_route,
    reject_unknown_keys,
)
from partnerledger.operators.rows import union_by_name, update_where
from partnerledger.operators.template_requests import (
    TEMPLATE_FIELD_SPECS,
    validate_template_edits,
)
from partnerledger.plans.messages import partner_notes_feed
from partnerledger.sources.filing import period
from partnerledger.sources.ledger import Commit, Ledger
from partnerledger.sources.scratch import materialize


def booking_changes_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply booking updates and deletes. A delete takes precedence; otherwise the latest valid update applies.

    Only the bookings table changes. Run ``cascade_delete`` first to also remove dependent rows.
    """
    ledger = Ledger(spark, data_dir, out_dir)
    with ledger.commit("booking_changes_merge") as commit:
        bookings = commit["bookings"]
        validated = validate_booking_edits(
            get_new_and_accepted_requests(commit, "booking_update", "booking_delete")
        )
        edits = _resolve_edits(
            commit,
            reject_unknown_keys(validated, bookings.select("booking_id")),
            "booking_id",
        )
        affected_periods = bookings.join(edits, "booking_id", "left_semi").select(
            period("bookings")
        )
        commit.rewrite(
            "bookings",
            affected_periods,
            partial(
                apply_edits,
                edits=edits,
                key="booking_id",
                columns=BOOKING_VALUE_COLUMNS,
            ),
        )
    return ledger["bookings"].select(
        "booking_id",
        "partner_id",
        "guest_name",
        "service_date",
        "status",
        "expected_net_revenue",
        "final_net_revenue",
        "invoiced",
        "updated_at",
    )


def partner_changes_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply partner updates and deletes, rejecting updates that would duplicate another partner's email address."""
    ledger = Ledger(spark, data_dir, out_dir)
    with ledger.commit("partner_changes_merge") as commit:
        partners = commit["partners"]
        validated = validate_partner_edits(
            get_new_and_accepted_requests(commit, "partner_update", "partner_delete"),
            partners,
        )
        commit.replace(
            "partners",
            apply_edits(
                partners,
                _resolve_edits(commit, validated, "partner_id"),
                "partner_id",
                PARTNER_VALUE_COLUMNS,
            ),
        )
    return ledger["partners"].drop("created_at")


def template_partial_update(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply partial updates to the email templates. Missing or null fields keep their stored values."""
    ledger = Ledger(spark, data_dir, out_dir)
    with ledger.commit("template_partial_update") as commit:
        templates = commit["email_templates"]
        validated = validate_template_edits(
            get_new_and_accepted_requests(commit, "template_update")
        )
        validated = materialize(
            reject_unknown_keys(validated, templates.select("template_key").distinct())
        )
        record_processed_requests(commit, validated.filter(~F.col("seen")))
        updated = apply_partial_edits(
            templates,
            validated.filter(is_accepted()),
            "template_key",
            list(TEMPLATE_FIELD_SPECS),
        )
        commit.replace("email_templates", updated)
    return ledger["email_templates"].select(
        "template_key", *TEMPLATE_FIELD_SPECS, "updated_at"
    )


def notification_inbox_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply mark-read, mark-all-read and delete requests to the inbox.

    Mark-all-read covers the unread notifications that existed at request time, so only the latest one matters.
    """
    with Ledger(spark, data_dir, out_dir).commit("notification_inbox_merge") as commit:
        requests = commit["api_requests"]
        cleared_at = (
            requests.filter(matches_route("notification_read_all"))
            .agg(F.max("received_at"))
            .scalar()
        )
        deleted_ids = get_referenced_ids(
            requests, "notification_delete", "notification_id"
        )
        remaining = commit["notifications"].join(
            deleted_ids, "notification_id", "left_anti"
        )
        read_ids = get_referenced_ids(requests, "notification_read", "notification_id")
        remaining = flagged(remaining, read_ids, "opened", unique=True).withColumn(
            "cleared_at", cleared_at
        )
        covered_by_read_all = ~F.col("is_read") & (
            F.coalesce("created_at", "cleared_at") <= F.col("cleared_at")
        )
        is_newly_read = covered_by_read_all.eqNullSafe(True) | (
            F.col("opened") & ~F.col("is_read").eqNullSafe(True)
        )
        inbox = update_where(
            remaining.withColumn("newly_read", is_newly_read),
            F.col("newly_read"),
            is_read=F.lit(True),
        )
        commit.replace("notifications", inbox)
    return inbox.select(
        "notification_id", "notification_type", "is_read", "read_at", "newly_read"
    )


def partner_notes_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Add and delete internal partner notes, and return the notes feed. A delete may arrive before its note."""
    ledger = Ledger(spark, data_dir, out_dir)
    with ledger.commit("partner_notes_merge") as commit:
        requests = commit["api_requests"]
        validated = materialize(
            validate_new_notes(
                get_new_requests(commit, requests, "note_add"), commit["partners"]
            )
        )
        record_processed_requests(commit, validated)
        new_notes = validated.filter(is_accepted()).select(
            F.col("request_id").alias("note_id"),
            "partner_id",
            "note",
            F.coalesce(blank_to_null("actor"), F.lit("admin")).alias("created_by"),
            F.col("received_at").alias("created_at"),
        )
        notes = union_by_name(commit["partner_notes"], new_notes)
        commit.replace(
            "partner_notes",
            notes.join(
                get_referenced_ids(requests, "note_delete", "note_id"),
                "note_id",
                "left_anti",
            ),
        )
    return partner_notes_feed(spark, ledger.folder)


def _resolve_edits(commit: Commit, validated: DataFrame, key: str) -> DataFrame:
    """Record new requests as processed and return the effective edit per key, unless it was already applied."""
    validated = materialize(validated)
    record_processed_requests(commit, validated.filter(~F.col("seen")))
    return get_effective_edits(
        validated.filter(is_accepted()).drop("body"), key
    ).filter(~F.col("seen"))
