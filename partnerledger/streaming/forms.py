"""Join the stream of sent forms with the stream of submissions."""

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from partnerledger.functions.dates import hours_interval, moment
from partnerledger.functions.rules import status_is_not
from partnerledger.functions.text import first_matching_label
from partnerledger.operators.joins import (
    find_logged_keys,
    fetch_by_keys,
    anti_join,
    lookup_join,
    filter_by_keys,
)
from partnerledger.operators.requests import matches_route
from partnerledger.operators.rows import last_per_key, union_by_name
from partnerledger.policy import INTAKE_TIME, DEFAULT_POLICY, Policy
from partnerledger.sources.ledger import Commit, Ledger
from partnerledger.sources.scratch import materialize, scratch_scope
from partnerledger.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    get_changes_since,
    read_feed_stream,
    run_stream,
)

FORM_COLUMNS = ("unique_token", "partner_id", "sent_date")
SUBMISSION_COLUMNS = ("request_id", "unique_token", "received_at")
FORMS_SEEN_MARKER = "form_response_stream forms seen"


def form_response_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_at: datetime = INTAKE_TIME,
    policy: Policy = DEFAULT_POLICY,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Track which open forms are answered within the grace period, and return their states as of ``run_at``.

    Spark's built-in stream-stream outer join would require watermarks, drop late data and delay output for
    the newest forms. Both sides are persisted instead, so they can arrive in any order, with any delay.

    Forms that other jobs add or close in the ledger are picked up on startup and in every batch.
    """
    ledger = Ledger(spark, data_dir, out_dir)
    period_end = F.col("sent_date") + hours_interval(policy.form_grace_days * 24)
    is_answered = F.col("response_count") > 0
    state = first_matching_label(
        answered=is_answered, waiting=period_end > moment(run_at)
    ).otherwise("timed_out")
    stale_responses = ledger["form_responses"].filter(F.col("response_state") != state)
    if not stale_responses.isEmpty():
        with ledger.commit("form_response_timeouts") as commit:
            commit.merge(
                "form_responses", stale_responses.withColumn("response_state", state)
            )

    forms = read_feed_stream(ledger, "verification_forms", pace).filter(
        _is_awaiting_submission()
    )
    submissions = read_feed_stream(ledger, "api_requests", pace).filter(
        matches_route("form_submit") & F.col("token").isNotNull()
    )
    arrivals = union_by_name(
        forms.select(*FORM_COLUMNS),
        submissions.withColumnRenamed("token", "unique_token").select(
            *SUBMISSION_COLUMNS
        ),
    )
    process_batch = partial(_update_form_state, period_end=period_end, state=state)
    if _has_forms_table_changed(ledger):
        with scratch_scope(spark), ledger.commit("form_response_catch_up") as commit:
            process_batch(commit, spark.read.schema(arrivals.schema).parquet().limit(0))
    run_stream(
        ledger, "form_response_stream", arrivals, process_batch, pace, "api_requests"
    )
    return ledger["form_responses"]


def _is_awaiting_submission() -> Column:
    return F.col("sent_date").isNotNull() & status_is_not("submitted")


def _has_forms_table_changed(ledger: Ledger) -> bool:
    """Return whether a job has written to the forms table since the stream last read it."""
    last_seen_version = ledger.tables.manifest.marks.get(FORMS_SEEN_MARKER)
    previous_layouts = (
        ledger.tables_at(last_seen_version).manifest.tables if last_seen_version else {}
    )
    return ledger.tables.manifest.tables.get(
        "verification_forms"
    ) != previous_layouts.get("verification_forms")


def _get_form_changes(
    commit: Commit, streamed_forms: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the forms to start tracking and the tokens of the forms to stop tracking.

    The streamed forms are sufficient until a job writes to the forms table, which then becomes the source of
    truth. Only its added and changed rows are compared with the tracked forms, unless it was rewritten.
    """
    tracked_forms = commit["form_responses"]
    forms = commit["verification_forms"]
    changes = get_changes_since(commit, FORMS_SEEN_MARKER, "verification_forms")
    if "verification_forms" not in commit.manifest.tables:
        return streamed_forms, tracked_forms.select("unique_token").limit(0)
    if changes:
        tokens = changes.keys.union(streamed_forms.select("unique_token"))
        tracked_forms = fetch_by_keys(tracked_forms, tokens)
        forms = fetch_by_keys(forms, tokens)
    open_forms = forms.filter(_is_awaiting_submission()).select(*FORM_COLUMNS)
    closed_tokens = tracked_forms.join(open_forms, "unique_token", "left_anti").select(
        "unique_token"
    )
    return open_forms.join(tracked_forms, list(FORM_COLUMNS), "left_anti"), materialize(
        closed_tokens
    )


def _update_form_state(
    commit: Commit, arrivals: DataFrame, period_end: Column, state: Column
) -> None:
    """Recompute the state of every form that is new or whose token appears in the batch."""
    seen_submissions = commit["form_submissions_seen"]
    is_form = F.col("request_id").isNull()
    submissions = arrivals.filter(~is_form).select(*SUBMISSION_COLUMNS).distinct()
    new_submissions = anti_join(
        submissions, find_logged_keys(seen_submissions, arrivals.select("request_id"))
    )
    commit.append("form_submissions_seen", new_submissions)

    new_forms, closed_tokens = _get_form_changes(commit, arrivals.filter(is_form))
    tracked_forms = anti_join(
        filter_by_keys(commit["form_responses"], arrivals.select("unique_token")),
        closed_tokens,
    )
    forms = materialize(
        last_per_key(
            union_by_name(tracked_forms, new_forms).select(*FORM_COLUMNS),
            ["unique_token"],
            ["sent_date"],
        )
    )
    recent_submissions = seen_submissions.filter(
        F.col("received_at") >= forms.agg(F.min("sent_date")).scalar()
    )
    responses = lookup_join(
        union_by_name(recent_submissions, new_submissions), forms, "unique_token"
    ).filter(F.col("received_at").between(F.col("sent_date"), period_end))
    response_stats = responses.groupBy("unique_token").agg(
        F.count("*").alias("response_count"),
        F.min("received_at").alias("first_response_at"),
    )
    form_states = forms.join(response_stats, "unique_token", "left").fillna(
        {"response_count": 0}
    )
    commit.merge(
        "form_responses",
        form_states.withColumn("response_state", state),
        remove=closed_tokens,
    )
