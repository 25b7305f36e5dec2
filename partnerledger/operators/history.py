"""Build booking version history (SCD Type 2) by applying edits, verdicts and deletions in chronological order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partnerledger.functions.rules import status_is
from partnerledger.operators.booking_requests import BOOKING_VALUE_COLUMNS
from partnerledger.operators.joins import lookup_join
from partnerledger.operators.ordering import forward_fill
from partnerledger.operators.requests import REQUEST_ORDER
from partnerledger.operators.rows import named, union_by_name
from partnerledger.sources.scratch import materialize

# Columns that a change event can update.
VERSIONED_COLUMNS = (
    *BOOKING_VALUE_COLUMNS,
    "rescheduled_date",
    "verification_date",
    "notes",
)
STATE_COLUMNS = ("partner_id", *VERSIONED_COLUMNS)


def build_booking_versions(
    base_bookings: DataFrame,
    edits: DataFrame,
    verdicts: DataFrame,
    deletions: DataFrame,
) -> DataFrame:
    """Return version 0 of each booking, plus one version per accepted change up to its first deletion.

    Each version holds the booking's state after a change and is valid from when that change was received
    until the next one. Every change must reference a row in ``base_bookings``. Unchanged bookings skip
    the sort, and a booking with many changes is distributed across tasks.
    """
    first_deletions = deletions.groupBy("booking_id").agg(
        F.min(F.struct(*REQUEST_ORDER)).alias("end")
    )
    verdict_assignments = {
        "status": _wrap_update_value("status"),
        "notes": _wrap_update_value("notes"),
        "verification_date": _wrap_update_value("received_at"),
        "final_net_revenue": F.when(
            status_is("completed"), _wrap_update_value("final_revenue")
        ),
        "rescheduled_date": F.when(
            status_is("rescheduled"), _wrap_update_value("rescheduled_date")
        ),
    }
    updates = union_by_name(
        _to_change_events(
            edits,
            "edit",
            {name: _wrap_update_value(name) for name in BOOKING_VALUE_COLUMNS},
        ),
        _to_change_events(verdicts, "verdict", verdict_assignments),
    )
    is_before_deletion = F.col("end").isNull() | (
        F.struct(*REQUEST_ORDER) < F.col("end")
    )
    updates = (
        lookup_join(updates, first_deletions, "booking_id", "left")
        .filter(is_before_deletion)
        .drop("end")
    )
    changes = materialize(
        union_by_name(
            updates,
            _to_change_events(
                first_deletions.select("booking_id", "end.*"), "delete", {}
            ),
        )
    )

    changed_ids = changes.select("booking_id").distinct()
    base_versions = base_bookings.select(
        "booking_id", F.lit("stored").alias("change_kind"), *STATE_COLUMNS
    )
    initial_events = base_versions.join(
        changed_ids, "booking_id", "left_semi"
    ).withColumns({name: _wrap_update_value(name) for name in STATE_COLUMNS})
    events = union_by_name(initial_events, changes)
    filled_events = forward_fill(
        events,
        ["booking_id"],
        REQUEST_ORDER,
        STATE_COLUMNS,
        "step",
        valid_to="received_at",
    )
    version_columns = {name: F.col(name)[0] for name in STATE_COLUMNS} | {
        "version": F.col("step") - 1
    }
    versions = (
        filled_events.withColumns(version_columns)
        .withColumnRenamed("received_at", "valid_from")
        .drop("step")
    )
    return union_by_name(
        versions,
        base_versions.join(changed_ids, "booking_id", "left_anti").withColumn(
            "version", F.lit(0)
        ),
    )


def _wrap_update_value(column: str) -> Column:
    """Wrap a value in an array to distinguish an explicit null from a column that was not updated."""
    return F.array(column)


def _to_change_events(
    changes: DataFrame, change_kind: str, assignments: dict[str, Column]
) -> DataFrame:
    return changes.select(
        "booking_id",
        F.lit(change_kind).alias("change_kind"),
        *REQUEST_ORDER,
        *named(assignments)
    )
