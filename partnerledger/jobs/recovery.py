"""Recovery jobs for failed invoices, rescheduled bookings that were never rebooked, and undelivered emails."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partnerledger.functions import rules
from partnerledger.functions.dates import moment
from partnerledger.functions.rules import status_is, status_is_not
from partnerledger.functions.text import first_matching_label, guest_key
from partnerledger.jobs.bookkeeping import with_new_ids
from partnerledger.jobs.invoicing import mark_invoices_sent, pending_invoice_dispatch
from partnerledger.operators.attempts import with_attempt
from partnerledger.operators.joins import (
    flagged,
    lookup_join,
    semi_join,
    filter_by_keys,
)
from partnerledger.operators.ordering import with_global_row_number
from partnerledger.operators.rows import split, union_by_name, update_where
from partnerledger.plans.invoices import invoice_attempts
from partnerledger.policy import (
    BILLING_TIME,
    INTAKE_TIME,
    DEFAULT_POLICY,
    TODAY,
    Policy,
)
from partnerledger.sources.ledger import Commit, Ledger
from partnerledger.sources.schemas import EMAIL_STATUSES
from partnerledger.sources.scratch import materialize, scratch_scope

# Delivery attempts that match on all of these columns (null-safe) belong to the same email.
EMAIL_DEDUP_KEY = (
    "recipient_email",
    "subject",
    "template_key",
    "related_booking_id",
    "related_invoice_id",
)


def failed_invoice_retry_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_at: datetime = BILLING_TIME,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Reset failed invoices that are still billable to pending, with a new due date.

    An invoice is exported to ``invoices_to_review`` instead if its partner is unknown, it has no bookings,
    or a booking is no longer completed or is on another invoice (among failed invoices, the oldest owns it).
    Each retry is appended to ``invoice_retries`` and starts a new attempt, whose document and emails
    ``pending_invoice_dispatch`` sends under per-attempt keys. Returns every invoice that had failed.
    """
    is_requeued = F.col("outcome") == "requeued"
    retry_updates = {
        "status": F.lit("pending"),
        "external_invoice_id": F.lit(None),
        "sent_date": F.lit(None),
        "due_date": rules.due_date(moment(run_at), policy),
        "updated_at": moment(run_at),
    }
    with Ledger(spark, data_dir, out_dir).commit("failed_invoice_retry_run") as commit:
        failed = commit["invoices"].filter(status_is("failed"))
        failed = failed.withColumn("failed_external_id", F.col("external_invoice_id"))
        classified = materialize(
            update_where(
                _with_retry_outcome(commit, failed), is_requeued, **retry_updates
            )
        )
        commit.merge("invoices", classified.filter(is_requeued))
        to_review = classified.filter(~is_requeued).select(
            "invoice_id", "partner_id", "amount", "booking_count", "outcome"
        )
        commit.export("invoices_to_review", to_review.write.json)
        retried = with_attempt(
            classified.filter(is_requeued), commit["invoice_retries"]
        )
        next_attempt = {"attempt": F.col("attempt") + 1, "requeued_at": moment(run_at)}
        commit.append("invoice_retries", retried.withColumns(next_attempt))
        commit.summarize(
            classified,
            requeued=F.count_if(is_requeued),
            to_review=F.count_if(~is_requeued),
        )
    return classified.select(
        "invoice_id", "partner_id", "amount", "booking_count", "outcome", *retry_updates
    )


def invoice_redelivery_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_at: datetime = BILLING_TIME,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Advance every unsent invoice to its next delivery step between monthly billing cycles.

    Requeues failed invoices that are still billable, marks invoices as sent from the receipts of their
    current attempt, and dispatches pending invoices not yet dispatched. Each step is an idempotent
    commit, so an interrupted run can safely be restarted. Returns all ``invoice_attempts``.
    """
    ledger_dir = Ledger(spark, data_dir, out_dir).folder
    with scratch_scope(spark):
        failed_invoice_retry_run(
            spark, data_dir, ledger_dir, run_at=run_at, policy=policy
        )
        mark_invoices_sent(
            spark, data_dir, ledger_dir, run_at=run_at, since_retry=True, policy=policy
        )
        pending_invoice_dispatch(
            spark, data_dir, ledger_dir, run_at=run_at, policy=policy
        )
    return invoice_attempts(spark, ledger_dir)


def rescheduled_rebooking_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_at: datetime = INTAKE_TIME,
) -> DataFrame:
    """Create a booking on each rescheduled stay's new date, if none exists, so that it is verified and billed.

    Guest names are matched ignoring case and whitespace. If several bookings were rescheduled to the same
    stay, the lowest id is ``created`` and the others are ``duplicate``. Returns every rescheduled booking.
    """
    is_created = F.col("outcome") == "created"
    with Ledger(spark, data_dir, out_dir).commit("rescheduled_rebooking_run") as commit:
        commit.prepare_ids("bookings")
        rescheduled = materialize(
            _with_reschedule_outcome(commit["bookings"], commit["partners"])
        )
        new_bookings = with_new_ids(
            commit, rescheduled.filter(is_created), ["booking_id"], "bookings"
        )
        initial_values = {
            "service_date": F.col("new_service_date"),
            "status": F.lit("scheduled"),
            "invoiced": F.lit(False),
        }
        timestamps = dict.fromkeys(
            ("reported_date", "created_at", "updated_at"), moment(run_at)
        )
        commit.append("bookings", new_bookings.withColumns(initial_values | timestamps))
        commit.summarize(
            rescheduled, rescheduled=F.count("*"), created=F.count_if(is_created)
        )
    copied_columns = ("guest_name", "new_service_date", "expected_net_revenue")
    result = rescheduled.withColumns(
        {name: F.when(is_created, F.col(name)) for name in copied_columns}
    )
    return result.select(
        "booking_id", "partner_id", "outcome", "existing_booking_id", *copied_columns
    )


def undelivered_mail_queue(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    today: date = TODAY,
    daily_quota: int = 2000,
) -> DataFrame:
    """Schedule a resend of every email whose last attempt failed or bounced, oldest first, within the daily quota.

    An email is held if its address has bounced since its last successful delivery. The schedule is exported
    as ``resend_queue`` and the bounced addresses as ``addresses_to_fix``. Returns both queued and held emails.
    """
    if daily_quota < 1:
        raise ValueError("the quota must allow at least one mail a day")
    with Ledger(spark, data_dir, out_dir).commit("undelivered_mail_queue") as commit:
        attempts = commit["email_activity_log"].filter(status_is(*EMAIL_STATUSES))
        attempts = attempts.withColumn("place", F.struct("sent_at", "email_id"))
        by_recipient = attempts.filter(status_is("sent", "bounced")).groupBy(
            "recipient_email"
        )
        bounced = (
            by_recipient.agg(F.max_by("status", "place").alias("status"))
            .filter(status_is("bounced"))
            .drop("status")
        )
        held, to_resend = split(
            materialize(flagged(_get_undelivered_emails(attempts), bounced, "dead")),
            F.col("dead"),
        )
        send_date = F.date_add(
            F.lit(today), F.expr(f"int((queue_position - 1) div {daily_quota})")
        )
        queue = with_global_row_number(
            to_resend, ["sent_at", "email_id"], "queue_position"
        ).rows.withColumn("send_on", send_date)
        commit.export("resend_queue", queue.drop("dead").write.parquet)
        addresses_to_fix = held.groupBy("recipient_email").agg(
            F.count("*").alias("held_mails")
        )
        commit.export("addresses_to_fix", addresses_to_fix.write.json)
    action = F.when(F.col("dead"), "fix_address").otherwise("resend").alias("action")
    output_columns = (
        "email_id",
        "partner_id",
        "recipient_email",
        "subject",
        "status",
        "attempt_count",
    )
    return union_by_name(queue, held).select(
        *output_columns, action, "queue_position", "send_on"
    )


def _with_retry_outcome(commit: Commit, failed: DataFrame) -> DataFrame:
    """Add ``booking_count`` and ``outcome`` to failed invoices. Other invoices are only checked for shared bookings."""
    invoices = commit["invoices"]
    link_key = ["invoice_id", "booking_id"]
    links = (
        commit["invoice_line_items"]
        .select(link_key)
        .union(invoices.select(link_key).dropna())
    )
    failed_links = materialize(semi_join(links, failed.select("invoice_id")).distinct())
    related_links = lookup_join(
        filter_by_keys(links, failed_links.select("booking_id")),
        invoices.select("invoice_id", "status"),
        "invoice_id",
    )
    owner_invoice_id = F.when(
        ~F.bool_or(status_is_not("failed")), F.min("invoice_id")
    ).alias("holder")
    bookings = filter_by_keys(
        commit["bookings"], failed_links.select("booking_id")
    ).select("booking_id", "status")
    booking_states = (
        related_links.groupBy("booking_id")
        .agg(owner_invoice_id)
        .join(bookings, "booking_id", "left")
    )
    checks = (
        lookup_join(failed_links, booking_states, "booking_id")
        .groupBy("invoice_id")
        .agg(
            F.count("*").alias("booking_count"),
            F.bool_or(~F.col("holder").eqNullSafe(F.col("invoice_id"))).alias(
                "contested"
            ),
            F.bool_or(status_is_not("completed")).alias("changed"),
        )
    )
    outcome = first_matching_label(
        unknown_partner=~F.col("known"),
        no_bookings=F.col("booking_count") == 0,
        billed_elsewhere=F.col("contested"),
        booking_changed=F.col("changed"),
    )
    enriched = flagged(
        failed.join(checks, "invoice_id", "left"),
        commit["partners"].select("partner_id"),
        "known",
    )
    return enriched.fillna({"booking_count": 0}).withColumn(
        "outcome", outcome.otherwise("requeued")
    )


def _with_reschedule_outcome(bookings: DataFrame, partners: DataFrame) -> DataFrame:
    """Return the rescheduled bookings with ``outcome`` and ``existing_booking_id``.

    Prefiltering on a hash of the stay key drops nearly all existing bookings before guest names are shuffled.
    """
    normalized_guest = F.coalesce(guest_key(), F.lit("")).alias("guest")

    def with_stay_key(df: DataFrame, date_column: str) -> DataFrame:
        keyed = df.withColumn(
            "stay",
            F.struct("partner_id", normalized_guest, F.col(date_column).alias("day")),
        )
        return keyed.withColumn("stay_hash", F.xxhash64("stay"))

    is_date_unchanged = F.coalesce("rescheduled_date", "service_date") == F.col(
        "service_date"
    )
    rescheduled = flagged(
        bookings.filter(status_is("rescheduled")),
        partners.select("partner_id"),
        "known",
    ).select(
        "booking_id",
        "partner_id",
        "guest_name",
        F.col("rescheduled_date").alias("new_service_date"),
        "expected_net_revenue",
        first_matching_label(
            unknown_partner=~F.col("known"), no_new_date=is_date_unchanged
        ).alias("outcome"),
    )
    eligible, ineligible = split(
        materialize(with_stay_key(rescheduled, "new_service_date")),
        F.col("outcome").isNull(),
    )
    existing = with_stay_key(bookings, "service_date")
    hash_matches = materialize(
        filter_by_keys(
            existing.select("booking_id", "stay_hash"), eligible.select("stay_hash")
        )
    )
    candidates = existing.join(hash_matches, "booking_id", "left_semi").selectExpr(
        "stay", "booking_id AS existing_booking_id"
    )
    min_ids = (
        union_by_name(eligible.select("stay", "booking_id"), candidates)
        .groupBy("stay")
        .agg(
            F.min("booking_id").alias("first_moved"),
            F.min("existing_booking_id").alias("existing_booking_id"),
        )
    )
    outcome = first_matching_label(
        already_booked=F.col("existing_booking_id").isNotNull(),
        created=F.col("booking_id") == F.col("first_moved"),
    )
    return union_by_name(
        lookup_join(eligible, min_ids, "stay").withColumn(
            "outcome", outcome.otherwise("duplicate")
        ),
        ineligible,
    )


def _get_undelivered_emails(attempts: DataFrame) -> DataFrame:
    """Return each email's latest attempt if unsuccessful, with the ``attempt_count`` since its last delivery, if any."""
    sent, unsent = split(
        attempts.withColumn("mail", F.struct(*EMAIL_DEDUP_KEY)), status_is("sent")
    )
    last_delivered = sent.groupBy("mail").agg(F.max("place").alias("delivered"))
    failures = lookup_join(unsent, last_delivered, "mail", "left").filter(
        "delivered IS NULL OR place > delivered"
    )
    last_attempt = F.max(F.struct("sent_at", "email_id", "partner_id", "status")).alias(
        "last"
    )
    emails = failures.groupBy("mail").agg(
        last_attempt, F.count("*").alias("attempt_count")
    )
    return emails.select("mail.*", "last.*", "attempt_count")
