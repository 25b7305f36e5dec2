"""Tests for replaying edits, verdicts and deletions, and for auditing stored forms against bookings."""

import json
from datetime import date, datetime
from decimal import Decimal

import pytest

from partnerledger.jobs.deletion import cascade_delete
from partnerledger.jobs.history import booking_history_replay
from partnerledger.jobs.invoicing import consolidated_invoicing_run
from partnerledger.jobs.verification import verification_submission_run
from partnerledger.plans.audits import declared_verdict_audit
from tests.support import (
    add_file,
    booking,
    completed,
    extract,
    make_form,
    partner,
    make_request,
    stored,
    values,
)

HISTORY_COLUMNS = (
    "version",
    "change_kind",
    "request_id",
    "guest_name",
    "status",
    "final_net_revenue",
    "notes",
)


def edit(request_id, booking_id, **overrides):
    defaults = {
        "guest_name": f"Edit {request_id}",
        "service_date": "2025-04-02",
        "expected_net_revenue": 5,
    }
    return make_request(
        request_id, "booking_update", defaults | overrides, booking_id=booking_id
    )


@pytest.fixture
def data(tmp_path):
    answers = {
        "status_1": "completed",
        "final_revenue_1": "900",
        "notes_1": "came",
        "status_2": "canceled",
    }
    return extract(
        tmp_path,
        partners=[partner(1), partner(2)],
        bookings=[booking(1, notes="old"), booking(2), booking(3, 2), booking(4, 9)],
        verification_forms=[make_form(1)],
        api_requests=[
            *[edit(10, 1)] * 2,
            make_request(11, "booking_delete", booking_id=2),
            make_request(
                20, "form_submit", answers | {"status_3": "canceled"}, token="token-1"
            ),
            edit(25, 1, service_date="2025-02-30"),
            edit(30, 1, status="completed", final_net_revenue=800),
            make_request(31, "booking_delete", booking_id=2),
            *(
                make_request(40 + partner_id, "partner_delete", partner_id=partner_id)
                for partner_id in (2, 9)
            ),
        ],
    )


def test_replay_applies_changes_from_all_routes_in_timestamp_order(spark, data, out):
    history_df = booking_history_replay(spark, data, out)
    assert values(history_df.filter("booking_id = 1"), *HISTORY_COLUMNS) == [
        (0, "stored", None, "Guest 1", "scheduled", None, "old"),
        (1, "edit", 10, "Edit 10", None, None, "old"),
        (2, "verdict", 20, "Edit 10", "completed", 900, "came"),
        (3, "edit", 30, "Edit 30", "completed", 800, "came"),
    ]
    booking_deleted_at, partner_deleted_at = (
        datetime(2025, 6, 11, 12, minute) for minute in (11, 42)
    )
    assert values(
        history_df.filter("booking_id > 1"),
        "booking_id",
        "version",
        "status",
        "valid_from",
        "valid_to",
    ) == [
        (2, 0, "scheduled", None, booking_deleted_at),
        (2, 1, "scheduled", booking_deleted_at, None),
        (3, 0, "scheduled", None, partner_deleted_at),
        (3, 1, "scheduled", partner_deleted_at, None),
        (4, 0, "scheduled", None, None),
    ]
    assert stored(spark, out, "bookings", "booking_id", "final_net_revenue") == [
        (1, 800),
        (4, None),
    ]
    assert stored(spark, out, "quarantine", "source_id", "reason") == [
        (20, "foreign_booking"),
        (25, "invalid_value"),
    ]
    assert values(declared_verdict_audit(spark, out), "booking_id", "finding") == [
        (1, "revenue_changed"),
        (2, "booking_missing"),
    ]


def test_replay_is_idempotent_after_failure_and_other_jobs(spark, data, out, stop_at):
    with stop_at("_commits"):
        booking_history_replay(spark, data, out)
    initial_history = values(booking_history_replay(spark, data, out))
    for job in (
        verification_submission_run,
        consolidated_invoicing_run,
        cascade_delete,
    ):
        job(spark, data, out)
    tables_before = [
        stored(spark, out, table)
        for table in ("bookings", "quarantine", "verification_forms")
    ]
    assert (
        values(booking_history_replay(spark, data, out)) == initial_history
        and len(initial_history) == 9
    )
    assert [
        stored(spark, out, table)
        for table in ("bookings", "quarantine", "verification_forms")
    ] == tables_before
    assert stored(spark, out, "bookings", "final_net_revenue", "invoiced") == [
        (None, False),
        (800, True),
    ]


def test_late_arriving_requests_are_replayed_in_timestamp_order(spark, data, out):
    booking_history_replay(spark, data, out)
    add_file(data, "api_requests", [edit(15, 1), edit(5, 2)])
    history_df = booking_history_replay(spark, data, out).filter(
        "version > 0 AND booking_id < 3"
    )
    assert [
        row[2] for row in values(history_df, "booking_id", "version", "request_id")
    ] == [10, 15, 20, 30, 5, 11]
    assert stored(spark, out, "bookings", "booking_id", "guest_name") == [
        (1, "Edit 30"),
        (4, "Guest 4"),
    ]


def test_long_history_carries_state_across_partitions(run, many_slices):
    submission = make_request(
        1, "form_submit", {"status_1": "canceled", "notes_1": "ill"}, token="token-1"
    )
    requests = [submission, *(edit(request_id, 1) for request_id in range(2, 600))]
    history_df = run(
        booking_history_replay,
        bookings=[booking(1)],
        verification_forms=[make_form(1)],
        api_requests=requests,
    )
    rows = history_df.orderBy("version").collect()
    assert [(row.version, row.request_id, row.notes) for row in rows[1:]] == [
        (n, n, "ill") for n in range(1, 600)
    ]
    assert [row.valid_to for row in rows] == [
        *(row.valid_from for row in rows[1:]),
        None,
    ]


def test_audit_compares_latest_valid_verdict_with_booking(run):
    def make_submitted_form(form_id, *entries, **overrides):
        defaults = {
            "status": "submitted",
            "submitted_date": "2025-06-01 08:00",
            "form_data": json.dumps(entries),
        }
        return make_form(form_id, **defaults | overrides)

    def make_verdict(booking_id, revenue):
        return {"id": booking_id, "status": "completed", "final_revenue": revenue}

    forms = [
        make_submitted_form(
            1,
            make_verdict(1, 5),
            make_verdict(1, "100.004"),
            make_verdict(2, 99.995),
            make_verdict(3, 1e8),
            make_verdict(5, 1),
            make_verdict(6, 1),
        ),
        make_submitted_form(
            2,
            7,
            None,
            [make_verdict(1, 5)],
            json.dumps(make_verdict(1, 5)),
            make_verdict("1", 5),
            make_verdict(1.0, 5),
            make_verdict(2**63, 5),
        ),
        make_submitted_form(
            3,
            {"id": 4, "status": "rescheduled", "rescheduled_date": "2025-09-31"},
            {"id": 1, "status": "x"},
        ),
        make_submitted_form(4, make_verdict(1, 5), submitted_date=None),
        make_submitted_form(5, make_verdict(1, 5), status="sent"),
        *(
            make_submitted_form(
                6 + i, form_data=json.dumps([make_verdict(1, 5)]) + suffix
            )
            for i, suffix in enumerate(["x", ",[]]"])
        ),
    ]
    rescheduled = booking(4, status="rescheduled", rescheduled_date="2025-10-01")
    bookings = [
        *(completed(booking_id, 100) for booking_id in (1, 2, 3)),
        rescheduled,
        booking(5),
        completed(6, 1, 2),
    ]
    assert [
        row[1:]
        for row in values(
            run(declared_verdict_audit, verification_forms=forms, bookings=bookings)
        )
    ] == [
        (3, 1, "revenue_changed", "completed", None, None, "completed", 100, None),
        (
            4,
            3,
            "date_changed",
            "rescheduled",
            None,
            None,
            "rescheduled",
            None,
            date(2025, 10, 1),
        ),
        (
            5,
            1,
            "status_changed",
            "completed",
            Decimal(1),
            None,
            "scheduled",
            None,
            None,
        ),
        (6, 1, "booking_missing", "completed", Decimal(1), None, None, None, None),
    ]
