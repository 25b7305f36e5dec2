"""Real-time invoicing: apply each verification form as it arrives and bill its partner immediately.

Submissions are applied in the order they were received, not logged. An in-order submission is
applied to the current tables. An out-of-order submission triggers a replay for its partner:
bookings are rolled back to their state before this billing cycle changed them, any later invoice is
withdrawn, and the submissions are reapplied in order. The result is therefore independent of
arrival order and batch boundaries. An invoice already sent to the provider is never withdrawn.
"""

from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partnerledger.functions import rules
from partnerledger.functions.dates import next_month
from partnerledger.jobs.bookkeeping import (
    get_new_requests,
    build_request_quarantine_rows,
    build_verdict_quarantine_rows,
)
from partnerledger.jobs.invoicing import issue_invoices, with_line_ids
from partnerledger.operators.billing import (
    get_invoiced_partners,
    price_bookings,
    aggregate_bills,
)
from partnerledger.operators.documents import document_id_columns
from partnerledger.operators.joins import (
    fetch_by_keys,
    flagged,
    anti_join,
    lookup_join,
    semi_join,
    filter_by_keys,
)
from partnerledger.operators.requests import REQUEST_ORDER, is_accepted, matches_route
from partnerledger.operators.rows import (
    union_by_name,
    update_where,
    apply_optional_filters,
)
from partnerledger.operators.submissions import (
    VERDICT_COLUMNS,
    apply_verdicts,
    find_first_billable_submissions,
    validate_submissions,
    validate_verdicts,
    close_forms,
    parse_verdicts,
)
from partnerledger.policy import DEFAULT_POLICY, TODAY, Policy
from partnerledger.sources.ledger import Commit, Ledger
from partnerledger.sources.scratch import materialize
from partnerledger.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    file_searched_tables,
    read_feed_stream,
    run_stream,
)

POSTED_REQUEST_COLUMNS = ("request_id", "received_at", "route", "token", "body")


class ReplayPlan(NamedTuple):
    """The records to roll back and replay for partners with an out-of-order submission."""

    submissions: DataFrame
    earlier_bookings: DataFrame
    invoices: DataFrame
    lines: DataFrame
    standing_lines: DataFrame


def submission_invoicing_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    today: date = TODAY,
    policy: Policy = DEFAULT_POLICY,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Apply incoming forms and invoice each partner after the first form that makes it billable.

    A partner that cannot be billed keeps its verdicts and is retried after its next form, or by
    the monthly run. New invoices are sent later by ``pending_invoice_dispatch``. Returns
    the invoices this stream issued for the cycle, each with the request that triggered it.
    """
    ledger = Ledger(spark, data_dir, out_dir)
    posted = (
        read_feed_stream(ledger, "api_requests", pace)
        .filter(matches_route("form_submit"))
        .select(*POSTED_REQUEST_COLUMNS)
    )
    process_batch = partial(_process_submissions_batch, today=today, policy=policy)
    file_searched_tables(ledger, pace, "verification_forms", "bookings")
    run_stream(
        ledger,
        "submission_invoicing_stream",
        posted,
        process_batch,
        pace,
        "api_requests",
    )
    issued_invoices = apply_optional_filters(
        ledger["submission_invoices"], billing_cycle=next_month(today)
    )
    return issued_invoices.select(
        "partner_id", "request_id", "line_count", "amount", "due_date"
    )


def _process_submissions_batch(
    commit: Commit, posted: DataFrame, today: date, policy: Policy
) -> None:
    cycle = next_month(today)
    forms = fetch_by_keys(
        commit["verification_forms"],
        posted.select(F.col("token").alias("unique_token")),
    )
    validated = _validate_batch(commit, posted, forms, cycle)
    accepted = validated.filter(is_accepted())
    replay_plan = _plan_replay(commit, accepted, cycle)
    submissions = union_by_name(accepted, replay_plan.submissions)
    verdicts = parse_verdicts(submissions)
    bookings = _load_affected_bookings(
        commit, accepted, verdicts, replay_plan.earlier_bookings, replay_plan.lines
    )
    verdicts = materialize(validate_verdicts(verdicts, bookings))
    _record_submissions(commit, forms, validated, verdicts, cycle)

    accepted_verdicts = verdicts.filter(is_accepted())
    baseline_bookings = _get_baseline_bookings(
        bookings, accepted, accepted_verdicts, replay_plan
    )
    invoiced_partners = get_invoiced_partners(
        anti_join(commit["invoices"], replay_plan.invoices), cycle
    )
    lines = _invoice_partners(
        commit,
        baseline_bookings,
        invoiced_partners,
        submissions,
        accepted_verdicts,
        replay_plan,
        today,
        policy,
    )
    billing_times = union_by_name(lines, replay_plan.standing_lines).select(
        "booking_id", F.col("created_at").alias("billed_at")
    )
    is_billed = F.col("billed_at").isNotNull()
    changed_bookings = baseline_bookings.join(
        billing_times, "booking_id", "left"
    ).filter(F.expr("named OR restored OR released") | is_billed)
    _snapshot_bookings(
        commit, changed_bookings.filter(F.col("named") | is_billed), cycle
    )
    updated_at = F.greatest("billed_at", F.when(F.col("named"), F.col("updated_at")))
    updated_bookings = update_where(
        apply_verdicts(changed_bookings, accepted_verdicts),
        is_billed,
        invoiced=F.lit(True),
        updated_at=updated_at,
    )
    commit.merge("bookings", updated_bookings)


def _validate_batch(
    commit: Commit, posted: DataFrame, forms: DataFrame, cycle: date
) -> DataFrame:
    """Return validation results for new requests and for those superseded by an earlier request for the same form."""
    new_requests = get_new_requests(commit, posted, "form_submit").withColumn(
        "fresh", F.lit(True)
    )
    existing_submissions = filter_by_keys(
        apply_optional_filters(commit["accepted_submissions"], billing_cycle=cycle),
        posted.select("token"),
    )
    forms = flagged(
        forms,
        existing_submissions.select(F.col("token").alias("unique_token")),
        "contested",
        unique=True,
    )
    reopened_forms = update_where(forms, F.col("contested"), status=F.lit("sent"))
    validated = validate_submissions(
        union_by_name(
            new_requests, existing_submissions.select(*POSTED_REQUEST_COLUMNS)
        ),
        reopened_forms,
    )
    return materialize(validated.filter(F.col("fresh") | ~is_accepted()))


def _load_affected_bookings(
    commit: Commit, accepted: DataFrame, *referencing_dfs: DataFrame
) -> DataFrame:
    """Load the open bookings of the batch's partners, plus any other bookings referenced by id.

    Only those partners' sections are scanned and, since the files are sorted by partner, only their row groups are read.
    """
    open_bookings = materialize(
        fetch_by_keys(
            commit.before.open_bookings(accepted), accepted.select("partner_id")
        )
    )
    remaining_ids = anti_join(
        union_by_name(*(df.select("booking_id") for df in referencing_dfs)),
        open_bookings.select("booking_id"),
    )
    return union_by_name(
        open_bookings, materialize(fetch_by_keys(commit["bookings"], remaining_ids))
    )


def _record_submissions(
    commit: Commit,
    forms: DataFrame,
    validated: DataFrame,
    verdicts: DataFrame,
    cycle: date,
) -> None:
    """Log the requests, close their forms and quarantine rejected requests and verdicts.

    When a request is superseded, its previously rejected verdicts are removed from quarantine.
    """
    accepted = validated.filter(is_accepted())
    commit.merge("request_log", validated)
    commit.merge(
        "accepted_submissions", accepted.withColumn("billing_cycle", F.lit(cycle))
    )
    commit.merge(
        "verification_forms",
        close_forms(forms, accepted, verdicts.filter(is_accepted())),
    )
    rejected = build_request_quarantine_rows(validated)
    obsolete_verdicts = semi_join(
        commit["quarantine"].filter("item != ''"),
        rejected.select("source", "source_id"),
    )
    commit.merge(
        "quarantine",
        union_by_name(rejected, build_verdict_quarantine_rows(verdicts)),
        remove=obsolete_verdicts,
    )


def _snapshot_bookings(commit: Commit, bookings: DataFrame, cycle: date) -> None:
    """Snapshot each booking before its first change in this billing cycle."""
    snapshotted_ids = apply_optional_filters(
        commit["bookings_before_verdicts"], billing_cycle=cycle
    ).select("booking_id")
    new_snapshots = anti_join(
        bookings, semi_join(snapshotted_ids, bookings.select("booking_id"))
    )
    commit.append(
        "bookings_before_verdicts",
        new_snapshots.withColumn("billing_cycle", F.lit(cycle)),
    )


def _plan_replay(commit: Commit, accepted: DataFrame, cycle: date) -> ReplayPlan:
    """Plan the replay for out-of-order submissions. There are usually none, and an empty plan avoids further scans."""
    earliest_per_partner = accepted.groupBy("partner_id").agg(
        F.min(F.struct(*REQUEST_ORDER)).alias("earliest")
    )

    def filter_after_earliest(df: DataFrame) -> DataFrame:
        return lookup_join(df, earliest_per_partner, "partner_id").filter(
            F.struct(*REQUEST_ORDER) > F.col("earliest")
        )

    existing_submissions, booking_snapshots, issued_invoices = (
        apply_optional_filters(commit[table], billing_cycle=cycle)
        for table in (
            "accepted_submissions",
            "bookings_before_verdicts",
            "submission_invoices",
        )
    )
    lines = commit["invoice_line_items"]
    partners = (
        filter_after_earliest(existing_submissions).select("partner_id").distinct()
    )
    if partners.isEmpty():
        return ReplayPlan(
            *(
                df.limit(0)
                for df in (
                    existing_submissions,
                    booking_snapshots,
                    issued_invoices.select("invoice_id"),
                    lines,
                    lines,
                )
            )
        )
    partners = materialize(partners)
    first_attempt_documents = (
        filter_after_earliest(issued_invoices)
        .withColumn("attempt", F.lit(1))
        .select("invoice_id", *document_id_columns())
    )
    unsent_documents = commit.unposted("invoices", first_attempt_documents)
    pending_invoices = (
        commit["invoices"].filter(rules.status_is("pending")).select("invoice_id")
    )
    withdrawn_invoices = materialize(
        semi_join(pending_invoices, unsent_documents.select("invoice_id"))
    )
    replay_submissions = anti_join(
        semi_join(existing_submissions, partners), accepted.select("token")
    )
    retained_invoices = anti_join(
        semi_join(issued_invoices, partners).select("invoice_id"), withdrawn_invoices
    )
    return ReplayPlan(
        replay_submissions,
        semi_join(booking_snapshots, partners),
        withdrawn_invoices,
        semi_join(lines, withdrawn_invoices),
        semi_join(lines, retained_invoices),
    )


def _get_baseline_bookings(
    bookings: DataFrame,
    accepted: DataFrame,
    verdicts: DataFrame,
    replay_plan: ReplayPlan,
) -> DataFrame:
    """Return the bookings the batch may change or bill, after any rollback and before its verdicts are applied."""
    bookings = semi_join(bookings, accepted.select("partner_id").distinct())
    snapshots = replay_plan.earlier_bookings.select(
        "booking_id", F.struct(*VERDICT_COLUMNS).alias("earlier")
    )
    bookings = bookings.join(snapshots, "booking_id", "left").withColumn(
        "restored", F.col("earlier").isNotNull()
    )
    bookings = update_where(
        bookings,
        F.col("restored"),
        **{name: F.col("earlier")[name] for name in VERDICT_COLUMNS},
    )
    bookings = flagged(
        bookings, replay_plan.lines.select("booking_id"), "released", unique=True
    )
    bookings = update_where(bookings, F.col("released"), invoiced=F.lit(False))
    bookings = flagged(
        bookings.drop("earlier"),
        verdicts.select("booking_id").distinct(),
        "named",
        unique=True,
    )
    return materialize(bookings.filter("named OR restored OR NOT invoiced"))


def _invoice_partners(
    commit: Commit,
    bookings: DataFrame,
    invoiced_partners: DataFrame,
    submissions: DataFrame,
    verdicts: DataFrame,
    replay_plan: ReplayPlan,
    today: date,
    policy: Policy,
) -> DataFrame:
    """Bill each uninvoiced partner as of its first billable submission, delete withdrawn invoices and return the new lines."""
    cycle = next_month(today)
    candidates = bookings.filter(rules.billable_if_completed(today, policy))
    first_billable = materialize(
        anti_join(
            find_first_billable_submissions(candidates, submissions, verdicts),
            invoiced_partners,
        )
    )
    cutoffs = first_billable.select(
        "partner_id", F.struct(*REQUEST_ORDER).alias("moment")
    )
    verdicts_to_cutoff = lookup_join(verdicts, cutoffs, "partner_id").filter(
        F.struct(*REQUEST_ORDER) <= F.col("moment")
    )
    bookings_at_cutoff = apply_verdicts(
        semi_join(candidates, first_billable.select("partner_id")), verdicts_to_cutoff
    )
    priced_bookings = materialize(
        price_bookings(
            bookings_at_cutoff.filter(rules.status_is("completed")),
            commit["partners"],
            policy,
        )
    )
    issued_at = F.col("received_at")
    invoice_columns = {
        "billing_cycle": F.lit(cycle),
        "created_at": issued_at,
        "due_date": rules.due_date(issued_at, policy),
    }
    invoices, lines = issue_invoices(
        commit,
        aggregate_bills(priced_bookings)
        .join(first_billable, "partner_id")
        .withColumns(invoice_columns),
        priced_bookings,
    )
    commit.merge("invoices", invoices, remove=replay_plan.invoices)
    commit.meanwhile(
        lambda: commit.merge(
            "invoice_line_items", with_line_ids(commit, lines), remove=replay_plan.lines
        )
    )
    commit.merge("submission_invoices", invoices, remove=replay_plan.invoices)
    return lines
