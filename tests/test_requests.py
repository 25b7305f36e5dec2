"""Test the output and idempotency of the intake, edit and deletion jobs."""

from datetime import datetime

import pytest

from partnerledger.jobs import edits
from partnerledger.jobs.deletion import cascade_delete
from partnerledger.jobs.intake import booking_intake, partner_intake
from partnerledger.jobs.quality import constraint_violations
from partnerledger.sources.schemas import CORE_TABLES
from tests.support import (
    add_file,
    booking,
    extract,
    partner,
    make_request,
    stored,
    values,
)

BOOKING_FIELDS = {
    "guest_name": "New Guest",
    "service_date": "2025-08-01",
    "expected_net_revenue": "500",
}


def test_booking_intake_inserts_valid_requests_once_and_quarantines_invalid(
    spark, tmp_path, out
):
    valid_request = make_request(
        2, "booking_report", BOOKING_FIELDS | {"status": "completed"}, partner_id=1
    )
    requests = [
        valid_request,
        valid_request,
        make_request(
            1, "admin_booking", BOOKING_FIELDS | {"status": "canceled"}, partner_id=1
        ),
        make_request(3, "booking_report", "{cut", partner_id=1),
    ]
    data = extract(
        tmp_path,
        partners=[partner(1)],
        bookings=[booking(5, invoiced=True)],
        api_requests=requests,
    )
    for expected_request_ids in ([1, 2, 3], []):
        assert (
            values(booking_intake(spark, data, out), "request_id")
            == expected_request_ids
        )
        assert stored(
            spark, out, "bookings", "booking_id", "status", "invoiced", "reported_date"
        ) == [
            (5, "scheduled", True, None),
            (6, "canceled", False, datetime(2025, 6, 11, 12, 1)),
            (7, "scheduled", False, datetime(2025, 6, 11, 12, 2)),
        ]
        assert stored(spark, out, "quarantine", "source_id", "reason", "content") == [
            (3, "missing_field", "{cut")
        ]


def test_partner_intake_accepts_only_first_valid_request_per_email(
    spark, tmp_path, out
):
    account = {"name": "New", "email": "new@test.example"}
    bodies = [
        account | {"commission_rate": "15%"},
        account | {"commission_rate": 0},
        account,
        account | {"email": "p1@test.example"},
    ]
    data = extract(
        tmp_path,
        partners=[partner(1)],
        api_requests=[
            make_request(request_id, "partner_create", body)
            for request_id, body in enumerate(bodies)
        ],
    )
    for _ in range(2):
        partner_intake(spark, data, out)
        assert stored(
            spark, out, "partners", "partner_id", "partner_email", "commission_rate"
        ) == [
            (1, "p1@test.example", 15),
            (2, "new@test.example", 15),
        ]
        assert dict(stored(spark, out, "quarantine", "source_id", "reason")) == {
            0: "invalid_value",
            2: "duplicate_email",
            3: "duplicate_email",
        }


@pytest.mark.parametrize(
    "job, table",
    [
        (edits.booking_changes_merge, "bookings"),
        (edits.partner_changes_merge, "partners"),
        (edits.template_partial_update, "email_templates"),
        (edits.notification_inbox_merge, "notifications"),
        (edits.partner_notes_merge, "partner_notes"),
    ],
)
def test_edit_jobs_are_idempotent(spark, awkward, out, job, table):
    job(spark, awkward, out)
    first_run = stored(spark, out, table), stored(spark, out, "quarantine")
    assert first_run[0] != stored(spark, awkward, table)
    job(spark, awkward, out)
    assert (stored(spark, out, table), stored(spark, out, "quarantine")) == first_run


def test_late_arriving_edit_does_not_overwrite_newer_edit(spark, tmp_path, out):
    def make_update(request_id, booking_id):
        return make_request(
            request_id,
            "booking_update",
            BOOKING_FIELDS | {"guest_name": f"Edit {request_id}"},
            booking_id=booking_id,
        )

    data = extract(
        tmp_path,
        bookings=[booking(1, notes="kept"), booking(2)],
        api_requests=[make_update(5, 1), make_update(6, 2), make_update(7, 9)],
    )
    edits.booking_changes_merge(spark, data, out)
    add_file(data, "api_requests", [make_update(4, 1), make_update(8, 2)])
    edits.booking_changes_merge(spark, data, out)
    assert stored(spark, out, "bookings", "guest_name", "notes") == [
        ("Edit 5", "kept"),
        ("Edit 8", None),
    ]
    assert stored(spark, out, "quarantine", "source_id", "reason") == [
        (7, "unknown_id")
    ]


def test_released_email_is_not_reassigned_in_same_run(spark, tmp_path, out):
    email_changes = [
        (1, "other@test.example"),
        (2, "p1@test.example"),
        (3, "other@test.example"),
    ]
    requests = [
        make_request(
            key, "partner_update", {"name": "N", "email": email}, partner_id=key
        )
        for key, email in email_changes
    ]
    data = extract(
        tmp_path, partners=[partner(1), partner(2), partner(3)], api_requests=requests
    )
    assert values(edits.partner_changes_merge(spark, data, out), "partner_email") == [
        "other@test.example",
        "p2@test.example",
        "p3@test.example",
    ]
    assert stored(spark, out, "quarantine", "source_id", "reason") == [
        (2, "duplicate_email"),
        (3, "duplicate_email"),
    ]


def test_cascade_delete_removes_reported_rows_without_new_constraint_violations(
    spark, awkward, out, stop_at
):
    with stop_at("_commits"):
        cascade_delete(spark, awkward, out)
    deleted = values(
        cascade_delete(spark, awkward, out).filter("effect = 'deleted'"),
        "table_name",
        "row_key",
    )
    for name, table in CORE_TABLES.items():
        before, after = (
            {str(key) for key in stored(spark, path, name, *table.key)}
            for path in (awkward, out)
        )
        assert before - after == {
            key for table_name, key in deleted if table_name == name
        }
        assert before != after or name == "email_templates"
    before, after = (
        set(values(constraint_violations(spark, path).drop("row_count")))
        for path in (awkward, out)
    )
    assert after <= before
    assert cascade_delete(spark, awkward, out).isEmpty()
