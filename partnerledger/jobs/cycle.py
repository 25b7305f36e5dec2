"""Orchestration of the monthly jobs, each running on the tables committed by the previous steps."""

from collections.abc import Callable
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partnerledger.functions.json_fields import as_type
from partnerledger.functions.money import TOTAL
from partnerledger.jobs import (
    chasing,
    dead_letters,
    intake,
    invoicing,
    recovery,
    reporting,
    traffic,
    verification,
)
from partnerledger.jobs.bookkeeping import retry_on_conflict
from partnerledger.operators.rows import union_by_name
from partnerledger.policy import BILLING_TIME, DEFAULT_POLICY, Policy
from partnerledger.sources.ledger import Ledger
from partnerledger.sources.schemas import FEED_TABLES
from partnerledger.sources.scratch import scratch_scope
from partnerledger.sources.tables import Manifest, Tables, latest_version, read_manifest


def monthly_cycle_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    run_at: datetime = BILLING_TIME,
    receipts_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Run the monthly close: import, intake, reports, submissions, billing, reminders, payments and alerts.

    Each step commits separately. A rerun for the same date skips the steps already committed to the
    ledger and resumes from the next one. A step that conflicts with a concurrent commit, such as one
    from a stream, is retried on the latest snapshot, for up to three attempts in total.

    Failed invoices that are still valid are requeued. Any receipts in ``receipts_dir`` or the
    ``provider_receipts`` feed mark pending invoices as sent after billing, so their payments are
    reconciled in the same run, including those dead-lettered by a stream. Invoices that are still pending
    and undispatched are then dispatched. Malformed lines in JSON feeds are recorded before all other steps.

    Returns the metrics from each step's summary as ``step``, ``job``, ``measure`` and ``value``.
    """
    ledger = Ledger(spark, data_dir, out_dir)
    version = retry_on_conflict(partial(_begin, ledger, run_at.date()))
    steps = _build_steps(ledger.tables_at(version), run_at, receipts_dir, policy)
    summary_dfs = []
    for step, (job, job_kwargs) in enumerate(steps, start=1):
        if not (manifest := _find_next_commit(ledger, job.__name__, version)):
            with scratch_scope(spark):
                retry_on_conflict(
                    partial(job, spark, data_dir, ledger.folder, **job_kwargs)
                )
            manifest = _find_next_commit(ledger, job.__name__, version)
        version = manifest.version
        summary_df = spark.read.text(manifest.exports[f"{job.__name__}_summary"])
        summary_dfs.append(
            summary_df.select(
                F.lit(step).alias("step"), F.lit(job.__name__).alias("job"), "value"
            )
        )
    metrics_df = union_by_name(*summary_dfs).select(
        "step",
        "job",
        F.explode(F.from_json("value", "map<string, variant>")).alias(
            "measure", "value"
        ),
    )
    return metrics_df.withColumn("value", as_type("value", TOTAL)).filter(
        F.col("value").isNotNull()
    )


def _build_steps(
    snapshot: Tables, run_at: datetime, receipts_dir: str | None, policy: Policy
) -> list[tuple[Callable[..., DataFrame], dict[str, object]]]:
    """Build the ordered ``(job, kwargs)`` pairs from the ``snapshot`` taken at the start of the cycle.

    Invoiced flags are backfilled after requeueing and before billing to prevent double billing. Receipts
    are applied before dispatch to avoid sending the provider duplicate invoices. Forms sent during this
    run are not marked overdue.
    """
    time_kwargs = {"run_at": run_at}
    policy_kwargs = {"run_at": run_at, "policy": policy}
    has_receipts = receipts_dir or snapshot.has_feed("provider_receipts")
    has_dead_letters = snapshot.manifest.tables.keys() & {
        "payment_dead_letters",
        "webhook_dead_letters",
    }
    receipt_kwargs = policy_kwargs | {"receipts_dir": receipts_dir, "since_retry": True}
    return [
        *(
            [(dead_letters.feed_audit_run, {})]
            if any(map(snapshot.json_path, FEED_TABLES))
            else []
        ),
        (traffic.traffic_csv_import, time_kwargs),
        (intake.partner_intake, {"policy": policy}),
        (intake.booking_intake, {}),
        (intake.portal_booking_intake, {}),
        (reporting.monthly_report_run, policy_kwargs),
        (verification.verification_submission_run, {}),
        (recovery.failed_invoice_retry_run, policy_kwargs),
        (invoicing.invoiced_flag_backfill, time_kwargs),
        (invoicing.consolidated_invoicing_run, policy_kwargs),
        *([(invoicing.mark_invoices_sent, receipt_kwargs)] if has_receipts else []),
        *([(dead_letters.payment_replay_run, {})] if has_dead_letters else []),
        (invoicing.pending_invoice_dispatch, policy_kwargs),
        (
            verification.verification_reminder_run,
            policy_kwargs | {"spare_since": run_at.date()},
        ),
        (chasing.payment_reconciliation_run, time_kwargs),
        (chasing.overdue_alert_run, policy_kwargs),
    ]


def _begin(ledger: Ledger, day: date) -> int:
    """Return the ledger version at which the cycle for ``day`` started, recording it on the first run."""
    marker_key = f"monthly_cycle_run {day}"
    if marker_key not in ledger.tables.manifest.marks:
        with ledger.commit("monthly_cycle_run") as commit:
            commit.manifest.marks.setdefault(marker_key, commit.manifest.version)
    return ledger.tables.manifest.marks[marker_key]


def _find_next_commit(
    ledger: Ledger, job_name: str, after_version: int
) -> Manifest | None:
    """Return the manifest of the first commit by ``job_name`` after ``after_version``, or ``None``."""
    later_versions = range(
        after_version + 1, latest_version(ledger.spark, ledger.folder) + 1
    )
    manifests = (
        read_manifest(ledger.spark, ledger.folder, version)
        for version in later_versions
    )
    return next((manifest for manifest in manifests if manifest.job == job_name), None)
