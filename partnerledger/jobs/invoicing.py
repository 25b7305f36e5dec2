"""Jobs that create invoices and dispatch them to the payment provider."""

from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partnerledger.functions import rules
from partnerledger.functions.dates import moment, next_month
from partnerledger.functions.money import null_to_zero, sum_if
from partnerledger.functions.text import (
    blank_to_null,
    format_template,
    first_matching_label,
    is_blank,
)
from partnerledger.jobs.bookkeeping import build_quarantine_rows, with_new_ids
from partnerledger.operators import notifications
from partnerledger.operators.attempts import with_attempt
from partnerledger.operators.billing import determine_bill_outcomes, price_bookings
from partnerledger.operators.charges import (
    get_billed_booking_ids,
    aggregate_line_totals,
    exclude_failed_invoices,
)
from partnerledger.operators.documents import (
    build_consolidated_pages,
    document_id_columns,
    build_provider_documents,
    build_single_booking_pages,
)
from partnerledger.operators.joins import (
    fetch_by_keys,
    flagged,
    lookup_join,
    semi_join,
    filter_by_keys,
    sparse_lookup_join,
    with_partner_contact,
)
from partnerledger.operators.mail import (
    INVOICE_SUBJECT,
    invoice_email_id_columns,
    build_invoice_emails,
    build_payment_link_emails,
)
from partnerledger.operators.ordering import concat_pages
from partnerledger.operators.rows import (
    split,
    union_by_name,
    update_where,
    apply_optional_filters,
)
from partnerledger.policy import BILLING_TIME, DEFAULT_POLICY, TODAY, Policy
from partnerledger.sources.filing import OPEN_PERIOD, PERIOD, period
from partnerledger.sources.json_lines import (
    validate_lines,
    read_lines,
    parse_valid_rows,
    count_validated_lines,
)
from partnerledger.sources.ledger import Commit, Ledger
from partnerledger.sources.scratch import materialize

INVOICE_RECIPIENT_COLUMNS = (
    "invoice_id",
    "invoice_number",
    "recipient_name",
    "recipient_email",
    "due_date",
)


def consolidated_invoicing_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_at: datetime = BILLING_TIME,
    partner_id: int | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Consolidate billable bookings into one invoice per partner for next month's cycle, optionally for one partner.

    Invoices, line items, booking flags and notifications are committed atomically before provider
    documents and emails are published to the outbox. A partner is therefore never partially billed,
    and a restart never bills a booking twice. Settled bookings are neither read nor rewritten.

    Returns one row per partner with billable bookings: ``created``, ``exists`` if it already has an
    invoice for the cycle, or ``failed`` if one of the bookings has no final revenue.
    """
    today, now = run_at.date(), moment(run_at)
    is_created = F.col("outcome") == "created"
    with Ledger(spark, data_dir, out_dir).commit(
        "consolidated_invoicing_run"
    ) as commit:
        commit.prepare_ids("invoices", "invoice_line_items", "notifications")
        sources = (
            commit["partners"],
            commit.before.open_bookings(),
            commit["invoices"],
        )
        partners, bookings, existing_invoices = (
            apply_optional_filters(df, partner_id=partner_id) for df in sources
        )
        priced = materialize(
            price_bookings(
                bookings.filter(rules.is_billable(today, policy)), partners, policy
            )
        )
        bills = with_partner_contact(
            determine_bill_outcomes(priced, existing_invoices, next_month(today)),
            partners,
        )
        bills = materialize(
            bills.withColumn(
                "due_date", F.when(is_created, rules.due_date(now, policy))
            )
        )
        _summarize_bills(commit, bills, next_month(today))

        to_issue = bills.filter(is_created).withColumn("created_at", now)
        billed_ids = semi_join(priced, to_issue.select("partner_id")).select(
            "booking_id"
        )
        flag_invoiced = partial(_flag_invoiced, billed=billed_ids, run_at=run_at)
        commit.meanwhile(
            lambda: commit.rewrite(
                "bookings",
                to_issue.withColumn(PERIOD, F.lit(OPEN_PERIOD)),
                flag_invoiced,
            )
        )
        invoices, lines = issue_invoices(commit, to_issue, priced, "notifications")
        commit.meanwhile(
            lambda: commit.append("invoice_line_items", with_line_ids(commit, lines))
        )
        documents = build_provider_documents(
            build_consolidated_pages(invoices, lines, policy), today, policy
        )
        commit.post(invoices=documents, mail=build_invoice_emails(invoices, policy))
        commit.append("invoices", invoices)
        commit.append(
            "notifications", notifications.build_invoice_created_notifications(invoices)
        )
    eligible_count = F.col("line_count").alias("eligible_count")
    return bills.select(
        "partner_id",
        "billing_cycle",
        "outcome",
        eligible_count,
        "amount",
        "lines_total",
        "due_date",
    )


def issue_invoices(
    commit: Commit, bills: DataFrame, priced: DataFrame, *further_ids: str
) -> tuple[DataFrame, DataFrame]:
    """Build a pending invoice from each partner's bill, and line items (no ids yet) from its priced bookings."""
    commit.prepare_ids("invoice_line_items")
    initial_state = {
        "status": F.lit("pending"),
        "attempt": F.lit(1),
        "updated_at": F.col("created_at"),
    }
    invoices = with_new_ids(commit, bills, ["partner_id"], "invoices", *further_ids)
    invoices = invoices.withColumns(
        initial_state | {"booking_id": F.lit(None).cast("bigint")}
    )
    lines = lookup_join(
        priced.drop("commission"),
        invoices.select("partner_id", "invoice_id", "created_at"),
        "partner_id",
    )
    return invoices, lines.withColumn("line_item_id", F.lit(None).cast("bigint"))


def with_line_ids(commit: Commit, lines: DataFrame) -> DataFrame:
    """Assign increasing ids to new line items in the order they appear on their invoices."""
    return with_new_ids(
        commit,
        lines,
        ["invoice_id", "service_date", "booking_id"],
        "invoice_line_items",
    )


def pending_invoice_dispatch(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_at: datetime = BILLING_TIME,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Create any missing document, email or notification for pending invoices, consolidated or per-booking.

    These invoices come from real-time invoicing, a retry, or an interrupted application run. A document
    lists the invoice's line items or the single booking it references. Returns the incomplete invoices with
    an outcome: ``dispatched``, or skipped with ``unknown_partner``, ``no_lines`` (no line items and no
    booking) or ``no_revenue`` (the booking is missing or has no final revenue).
    """
    is_dispatched = F.col("outcome") == "dispatched"
    with Ledger(spark, data_dir, out_dir).commit("pending_invoice_dispatch") as commit:
        pending = materialize(_get_incomplete_invoices(commit))
        lines = materialize(
            semi_join(commit["invoice_line_items"], pending.select("invoice_id"))
        )
        priced = commit["bookings"].filter(F.col("final_net_revenue").isNotNull())
        priced = priced.select(
            "booking_id", "guest_name", "service_date", "final_net_revenue"
        )
        bookings = materialize(fetch_by_keys(priced, pending.select("booking_id")))
        outcomes = materialize(
            _with_dispatch_outcome(
                with_partner_contact(pending, commit["partners"], "left"),
                lines,
                bookings,
            )
        )
        amount = null_to_zero(sum_if(is_dispatched, "amount"))
        commit.summarize(
            outcomes,
            dispatched=F.count_if(is_dispatched),
            held_back=F.count_if(~is_dispatched),
            amount=amount,
        )

        dispatch_columns = {
            "created_at": moment(run_at),
            "line_count": F.expr("if(itemized, line_count, 1)"),
        }
        invoices = outcomes.filter(is_dispatched).withColumns(dispatch_columns)
        new_notifications = notifications.build_invoice_created_notifications(
            invoices.filter("NOT announced")
        )
        commit.append(
            "notifications",
            with_new_ids(commit, new_notifications, ["invoice_id"], "notifications"),
        )
        itemized, single_booking = split(invoices, F.col("itemized"))
        itemized = itemized.withColumn(
            "billing_cycle",
            F.coalesce("billing_cycle", F.lit(next_month(run_at.date()))),
        )
        pages = union_by_name(
            build_consolidated_pages(
                itemized, semi_join(lines, itemized.select("invoice_id")), policy
            ),
            build_single_booking_pages(single_booking, bookings, policy),
        )
        commit.post(
            invoices=build_provider_documents(pages, run_at.date(), policy),
            mail=build_invoice_emails(invoices, policy),
        )
    return outcomes.select(
        "invoice_id",
        "partner_id",
        "partner_email",
        "billing_cycle",
        "line_count",
        "amount",
        "due_date",
        "outcome",
    )


def invoiced_flag_backfill(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_at: datetime = BILLING_TIME,
) -> DataFrame:
    """Backfill the ``invoiced`` flag on bookings already on an invoice, so they are not billed again.

    Other null flags default to false, which makes those bookings billable. A true flag is never cleared.
    """
    is_unflagged = ~F.col("invoiced").eqNullSafe(True)
    is_flag_null = F.col("invoiced").isNull()

    def backfill(bookings: DataFrame) -> DataFrame:
        with_original_flag = bookings.withColumn("before", F.struct("invoiced"))
        defaulted = update_where(
            with_original_flag,
            is_flag_null,
            invoiced=F.lit(False),
            updated_at=moment(run_at),
        )
        return _flag_invoiced(defaulted, to_flag.select("booking_id"), run_at)

    with Ledger(spark, data_dir, out_dir).commit("invoiced_flag_backfill") as commit:
        candidates = (
            commit["bookings"]
            .filter(is_unflagged)
            .select("booking_id", period("bookings"), "invoiced")
        )
        billed_ids = get_billed_booking_ids(
            exclude_failed_invoices(commit["invoices"]), commit["invoice_line_items"]
        )
        to_flag = materialize(candidates.join(billed_ids, "booking_id", "left_semi"))
        get_written_rows = commit.rewrite(
            "bookings", to_flag.union(candidates.filter(is_flag_null)), backfill
        )
        commit.summarize(to_flag, flagged=F.count("*"))
    invoiced_before = F.coalesce("before", F.struct("invoiced"))["invoiced"]
    invoiced = F.col("invoiced")
    effect = first_matching_label(
        kept=invoiced == invoiced_before, flagged=invoiced
    ).otherwise("defaulted")
    return get_written_rows().select(
        "booking_id",
        invoiced_before.alias("invoiced_before"),
        "invoiced",
        effect.alias("effect"),
    )


def invoice_payloads(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    today: date = TODAY,
    status: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Queue a provider document once for each consolidated invoice, optionally filtered by ``status``.

    Returns the contents of each document. An invoice's line items are collected into a single value only
    in this result, and only if ``items`` is selected.
    """
    with Ledger(spark, data_dir, out_dir).commit("invoice_payloads") as commit:
        invoices = _get_invoices_with_recipients(commit, status)
        pages = materialize(
            build_consolidated_pages(invoices, commit["invoice_line_items"], policy)
        )
        commit.post(invoices=build_provider_documents(pages, today, policy))
    return concat_pages(pages).select(
        *INVOICE_RECIPIENT_COLUMNS, "note", "items", "total"
    )


def single_booking_invoice_payloads(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    today: date = TODAY,
    status: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Queue a provider document once for each per-booking invoice, optionally filtered by ``status``.

    An invoice whose booking has no final revenue is returned with a null description and is not queued.
    """
    with Ledger(spark, data_dir, out_dir).commit(
        "single_booking_invoice_payloads"
    ) as commit:
        invoices = _get_invoices_with_recipients(commit, status)
        pages = materialize(
            build_single_booking_pages(invoices, commit["bookings"], policy)
        )
        commit.post(
            invoices=build_provider_documents(
                pages.filter(F.col("description").isNotNull()), today, policy
            )
        )
    return pages.select(*INVOICE_RECIPIENT_COLUMNS, "description", "total")


def mark_invoices_sent(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_at: datetime = BILLING_TIME,
    link_base: str = "https://pay.example/invoice/p/#",
    receipts_dir: str | None = None,
    since_retry: bool = False,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Mark pending invoices as sent based on provider receipts, and email each partner its payment link.

    Receipts come from the ``provider_receipts`` feed, or from JSON Lines with the same schema in ``receipts_dir``.
    The earliest receipt supplies the invoice's external id, the join key for payments. If that receipt has no
    payment URL, one is built from ``link_base`` and the external id. Receipts that are incomplete or reference
    an unknown invoice are quarantined. Returns every invoice, with email fields set if an email was queued.

    With ``since_retry``, receipts sent before their invoice was last requeued are also quarantined: they
    belong to the failed attempt and would restore its stale payment link.
    """
    has_receipt = F.col("receipt").isNotNull()
    sent_updates = {
        "status": F.lit("sent"),
        "external_invoice_id": F.col("receipt.external_invoice_id"),
        "sent_date": F.col("receipt.sent_date"),
        "updated_at": moment(run_at),
    }
    payment_url = F.coalesce(
        blank_to_null("receipt.payment_url"),
        F.concat(F.lit(link_base), "external_invoice_id"),
    )
    should_email = has_receipt & F.col("partner_email").isNotNull()
    email_columns = {
        "recipient_email": F.col("partner_email"),
        "subject": format_template(INVOICE_SUBJECT),
        "payment_url": payment_url,
    }
    with Ledger(spark, data_dir, out_dir).commit("mark_invoices_sent") as commit:
        pending, others = split(commit["invoices"], rules.status_is("pending"))
        receipts = _process_receipts(commit, receipts_dir, since_retry)
        invoices = with_attempt(pending, commit["invoice_retries"]).join(
            receipts, "invoice_id", "left"
        )
        invoices = with_partner_contact(
            update_where(invoices, has_receipt, **sent_updates),
            commit["partners"],
            "left",
        )
        invoices = materialize(
            invoices.withColumns(
                {
                    name: F.when(should_email, value)
                    for name, value in email_columns.items()
                }
            )
        )
        commit.merge("invoices", invoices.filter(has_receipt))
        commit.summarize(
            invoices,
            sent=F.count_if(has_receipt),
            still_pending=F.count_if(~has_receipt),
        )
        commit.post(
            mail=build_payment_link_emails(invoices.filter(should_email), policy)
        )
    effect = F.when(has_receipt, "sent").otherwise("kept").alias("effect")
    return union_by_name(others, invoices).select(
        "invoice_id", "partner_id", effect, *sent_updates, *email_columns
    )


def _get_invoices_with_recipients(commit: Commit, status: str | None) -> DataFrame:
    invoices = with_attempt(
        apply_optional_filters(commit["invoices"], status=status),
        commit["invoice_retries"],
    )
    return with_partner_contact(invoices, commit["partners"])


def _process_receipts(
    commit: Commit, receipts_dir: str | None, since_retry: bool
) -> DataFrame:
    """Quarantine invalid receipts and return the earliest valid ``receipt`` for each pending invoice."""
    if receipts_dir:
        lines = read_lines(commit.spark.read, receipts_dir)
        malformed = validate_lines(lines, "provider_receipts").filter(
            "fault IS NOT NULL"
        )
        commit.merge("feed_dead_letters", count_validated_lines(malformed))
        receipts = parse_valid_rows(lines, "provider_receipts")
    else:
        receipts = commit["provider_receipts"]
    invoice_states = commit["invoices"].select(
        "invoice_id", F.col("status").eqNullSafe("pending").alias("pending")
    )
    invoice_states = with_attempt(invoice_states, commit["invoice_retries"])
    reason = first_matching_label(
        missing_external_id=is_blank("external_invoice_id"),
        missing_sent_date=F.col("sent_date").isNull(),
        unknown_invoice=F.col("pending").isNull(),
        before_retry=F.lit(since_retry) & (F.col("sent_date") < F.col("requeued_at")),
    )
    validated = receipts.join(invoice_states, "invoice_id", "left").withColumn(
        "reason", reason
    )
    validated = materialize(
        validated.filter("pending OR reason IS NOT NULL").dropDuplicates(["receipt_id"])
    )
    content = F.to_json(F.struct(*receipts.columns))
    commit.merge(
        "quarantine",
        build_quarantine_rows(
            validated, "provider_receipts", "receipt_id", F.lit(""), content
        ),
    )
    earliest_receipt = F.min(
        F.struct("sent_date", "receipt_id", "external_invoice_id", "payment_url")
    ).alias("receipt")
    return (
        validated.filter("reason IS NULL").groupBy("invoice_id").agg(earliest_receipt)
    )


def _get_incomplete_invoices(commit: Commit) -> DataFrame:
    """Return pending invoices missing the current attempt's document or email, or a notification (``announced``)."""
    pending = with_attempt(
        commit["invoices"].filter(rules.status_is("pending")), commit["invoice_retries"]
    )
    inbox = apply_optional_filters(
        commit["notifications"], notification_type=notifications.INVOICE_CREATED[0]
    )
    notified_ids = filter_by_keys(
        inbox.selectExpr("related_invoice_id AS invoice_id"),
        pending.select("invoice_id"),
    )
    unposted = union_by_name(
        commit.unposted(
            "invoices", pending.select("invoice_id", *document_id_columns())
        ),
        commit.unposted(
            "mail", pending.select("invoice_id", *invoice_email_id_columns())
        ),
    )
    for name, ids in {"announced": notified_ids, "unposted": unposted}.items():
        pending = flagged(
            pending, ids.select("invoice_id").distinct(), name, unique=True
        )
    return pending.filter("unposted OR NOT announced")


def _with_dispatch_outcome(
    pending: DataFrame, lines: DataFrame, bookings: DataFrame
) -> DataFrame:
    """Add ``line_count``, ``outcome`` and ``itemized`` (whether the document lists line items) to each invoice."""
    with_totals = pending.join(
        aggregate_line_totals(lines), "invoice_id", "left"
    ).fillna({"line_count": 0})
    with_revenue = sparse_lookup_join(
        with_totals, bookings.select("booking_id", "final_net_revenue"), "booking_id"
    )
    is_itemized = (F.col("line_count") > 0) & (
        rules.is_consolidated() | F.col("final_net_revenue").isNull()
    )
    outcome = first_matching_label(
        unknown_partner=F.col("partner_email").isNull(),
        dispatched=is_itemized | F.col("final_net_revenue").isNotNull(),
        no_lines=F.col("booking_id").isNull(),
    )
    return with_revenue.withColumns(
        {"itemized": is_itemized, "outcome": outcome.otherwise("no_revenue")}
    )


def _summarize_bills(commit: Commit, bills: DataFrame, billing_cycle: date) -> None:
    outcome = F.col("outcome")
    error = format_template(
        "{unpriced_count} completed booking(s) have no final revenue"
    ).alias("error")
    failures = bills.filter(outcome == "failed").select(
        "partner_id", "partner_name", error
    )
    commit.export("failed_bills", failures.write.json)
    commit.summarize(
        bills,
        billing_cycle=F.lit(billing_cycle),
        partners=F.count("*"),
        created=F.count_if(outcome == "created"),
        already_invoiced=F.count_if(outcome == "exists"),
        failed=F.count_if(outcome == "failed"),
        amount=null_to_zero(F.sum("amount")),
    )


def _flag_invoiced(
    bookings: DataFrame, billed: DataFrame, run_at: datetime
) -> DataFrame:
    """Set ``invoiced`` to true for bookings whose ids are in ``billed``."""
    flagged_bookings = flagged(bookings, billed, "billed", unique=True)
    return update_where(
        flagged_bookings,
        F.col("billed"),
        invoiced=F.lit(True),
        updated_at=moment(run_at),
    ).drop("billed")
