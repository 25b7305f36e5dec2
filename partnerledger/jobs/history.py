"""Rebuild booking history by replaying requests from all routes in the order they were received."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partnerledger.jobs.bookkeeping import (
    get_new_and_accepted_requests,
    build_verdict_quarantine_rows,
    record_processed_requests,
)
from partnerledger.operators.booking_requests import validate_booking_edits
from partnerledger.operators.history import (
    STATE_COLUMNS,
    VERSIONED_COLUMNS,
    build_booking_versions,
)
from partnerledger.operators.joins import (
    lookup_join,
    semi_join,
    detach_key_partitioning,
)
from partnerledger.operators.requests import (
    REQUEST_ORDER,
    is_accepted,
    matches_route,
    reject_unknown_keys,
)
from partnerledger.operators.rows import (
    first_per_key,
    split,
    union_by_name,
    update_where,
)
from partnerledger.operators.submissions import (
    validate_submissions,
    validate_verdicts,
    close_forms,
    parse_verdicts,
)
from partnerledger.sources.filing import period
from partnerledger.sources.ledger import Commit, Ledger
from partnerledger.sources.scratch import materialize


def booking_history_replay(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply edits, verdicts and deletes together in chronological order, recording every version of each booking.

    When the edit and verdict jobs run separately, the later job overwrites the earlier regardless of request time.
    Here the latest change takes precedence, and changes after a booking or its partner was deleted are ignored.
    Bookings are updated to their latest versions, forms are closed and rejected input is quarantined.

    Each run replays from the first recorded version of each booking, so reruns are idempotent and
    late-arriving requests are applied in the correct order. Returns ``booking_history``.
    """
    ledger = Ledger(spark, data_dir, out_dir)
    with ledger.commit("booking_history_replay") as commit:
        bookings = commit["bookings"]
        initial_versions = commit["booking_history"].filter("version = 0")
        baseline = union_by_name(
            initial_versions, bookings.join(initial_versions, "booking_id", "left_anti")
        ).select("booking_id", *STATE_COLUMNS)
        edits = validate_booking_edits(
            get_new_and_accepted_requests(commit, "booking_update", "booking_delete")
        )
        edits = materialize(reject_unknown_keys(edits, baseline.select("booking_id")))
        submissions, verdicts = _process_form_submissions(commit, baseline)
        newly_rejected = build_verdict_quarantine_rows(
            semi_join(verdicts, submissions.select("request_id"))
        )
        record_processed_requests(
            commit, union_by_name(edits.filter("NOT seen"), submissions), newly_rejected
        )

        direct_deletes, updates = split(edits.filter(is_accepted()), F.col("deleted"))
        deletes = union_by_name(direct_deletes, _get_cascaded_deletes(commit, baseline))
        history = materialize(
            build_booking_versions(
                baseline, updates, verdicts.filter(is_accepted()), deletes
            )
        )
        commit.replace("booking_history", history)
        latest_versions = history.filter("version > 0 AND valid_to IS NULL")
        affected_periods = bookings.join(
            latest_versions, "booking_id", "left_semi"
        ).select(period("bookings"))
        commit.rewrite(
            "bookings",
            affected_periods,
            partial(_apply_latest_versions, last=latest_versions),
        )
    return ledger["booking_history"]


def _process_form_submissions(
    commit: Commit, baseline: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Close newly submitted forms. Returns the validated new submissions and the verdicts of all accepted to date."""
    forms = commit["verification_forms"]
    previous, new_submissions = split(
        get_new_and_accepted_requests(commit, "form_submit"), F.col("seen")
    )
    validated = materialize(validate_submissions(new_submissions, forms))
    accepted = validated.filter(is_accepted())
    previous = lookup_join(
        previous.drop("partner_id"),
        forms.selectExpr("unique_token AS token", "partner_id"),
        "token",
    )
    verdicts = materialize(
        validate_verdicts(parse_verdicts(union_by_name(accepted, previous)), baseline)
    )
    commit.merge(
        "verification_forms",
        close_forms(forms, accepted, verdicts.filter(is_accepted())),
    )
    return validated, verdicts


def _get_cascaded_deletes(commit: Commit, baseline: DataFrame) -> DataFrame:
    """Return booking deletes cascaded from partners, plus all recorded deletes, since a partner may no longer exist."""
    requests = (
        commit["api_requests"]
        .filter(matches_route("partner_delete"))
        .select("partner_id", *REQUEST_ORDER)
    )
    earliest_requests = first_per_key(requests, ["partner_id"], REQUEST_ORDER).join(
        commit["partners"], "partner_id", "left_semi"
    )
    recorded_deletes = commit["booking_history"].filter("change_kind = 'delete'")
    return union_by_name(
        lookup_join(
            baseline.select("booking_id", "partner_id"), earliest_requests, "partner_id"
        ),
        recorded_deletes.selectExpr(
            "booking_id", "valid_from AS received_at", "request_id"
        ),
    )


def _apply_latest_versions(bookings: DataFrame, last: DataFrame) -> DataFrame:
    """Update bookings to their versions in ``last`` and drop deleted ones, preserving later writes by billing."""
    versions = last.select(
        "booking_id",
        F.struct("change_kind", "valid_from", *VERSIONED_COLUMNS).alias("last"),
    )
    joined = bookings.join(
        detach_key_partitioning(versions, ["booking_id"]), "booking_id", "left"
    )
    remaining = joined.filter(~F.col("last.change_kind").eqNullSafe("delete"))
    values = {name: F.col("last")[name] for name in VERSIONED_COLUMNS}
    updated_at = F.greatest("updated_at", "last.valid_from")
    return update_where(
        remaining, F.col("last").isNotNull(), **values, updated_at=updated_at
    ).drop("last")
