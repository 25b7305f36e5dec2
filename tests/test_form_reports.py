"""Tests for form reports and form link lookups, using small datasets with hand-computed expected results."""

from datetime import date, datetime
from decimal import Decimal as D

import pytest

from partnerledger.jobs.intake import portal_booking_intake
from partnerledger.plans import forms
from partnerledger.plans.lookups import form_token_lookup, partner_report_lookup
from tests.support import (
    booking,
    completed,
    extract,
    make_form,
    partner,
    make_request,
    traffic,
    values,
)

PARTNERS = [partner(1), partner(2)]


def test_form_becomes_overdue_on_fourth_day(run):
    rows = [
        make_form(1, sent_date="2025-06-11 23:59:59"),
        make_form(2, sent_date="2025-06-12 00:00"),
        make_form(3, 2, report_month="2025-03-01", sent_date="2025-04-10 09:00"),
        make_form(4, 2, status="overdue"),
        make_form(5, sent_date=None),
        make_form(6, 99),
    ]
    result_df = run(forms.overdue_forms, partners=PARTNERS, verification_forms=rows)
    assert values(result_df, "unique_token", "days_waiting", "is_latest") == [
        ("token-1", 4, True),
        ("token-3", 66, False),
    ]


def test_latest_form_is_selected_by_report_month(run):
    rows = [
        make_form(1),
        make_form(2, report_month="2025-04-01"),
        make_form(3, 2),
        make_form(4, 2, status=None),
        make_form(5, 99),
    ]
    result_df = run(
        forms.latest_verification_forms,
        partners=[*PARTNERS, partner(3)],
        verification_forms=rows,
    )
    assert values(result_df, "partner_id", "form_id", "overdue") == [
        (1, 1, True),
        (2, 4, False),
    ]


def test_compliance_deadline_is_inclusive_and_month_gap_resets_missed_streak(run):
    def make_submitted_form(form_id, month, submitted_at):
        return make_form(
            form_id, report_month=month, status="submitted", submitted_date=submitted_at
        )

    missed_months = ("2024-09-01", "2024-11-01", "2024-12-01", "2025-01-01")
    rows = [
        make_submitted_form(1, "2024-01-01", "2024-02-15 23:59:59"),
        make_submitted_form(2, "2024-02-01", "2024-03-16 00:00"),
        make_submitted_form(3, "2024-03-01", None),
        *(
            make_form(i + 4, report_month=month, status=None)
            for i, month in enumerate(missed_months)
        ),
    ]
    result_df = run(
        forms.verification_compliance, partners=PARTNERS, verification_forms=rows
    )
    assert values(result_df) == [(1, 7, 1, 2, 4, 3, datetime(2024, 3, 16))]


def test_submission_is_parsed_into_one_typed_row_per_booking(run):
    answers = {
        "status_1": "completed",
        "final_revenue_1": "12.345",
        "notes_1": " ok",
        "status_01": "canceled",
    }
    answers |= {
        "status_2": "Canceled",
        "final_revenue_2": "1,200",
        "rescheduled_date_2": "2025-09-30",
        "notes_2": "",
    }
    submission = make_request(
        1, "form_submit", answers | {"rescheduled_date_3": "2025-09-31"}
    )
    assert values(
        run(
            forms.submission_verdicts,
            api_requests=[submission, submission, make_request(2, "form_submit", "[]")],
        )
    ) == [
        (1, 1, "completed", D("12.35"), None, " ok", True),
        (1, 2, "Canceled", None, date(2025, 9, 30), None, False),
        (1, 3, None, None, None, None, False),
    ]


def test_form_accepts_first_parseable_submission(run):
    answers = {f"status_{booking_id}": "canceled" for booking_id in (1, 2, 3)} | {
        "status_4": "scheduled"
    }
    submissions = [
        ("token-1", "{cut"),
        ("token-1", answers),
        ("token-1", answers),
        ("token-2", answers),
        ("TOKEN-1", answers),
    ]
    result_df = run(
        forms.submission_outcomes,
        bookings=[booking(1), booking(2, 2), booking(4)],
        verification_forms=[make_form(1), make_form(2, status="submitted")],
        api_requests=[
            make_request(i, "form_submit", body, token=token)
            for i, (token, body) in enumerate(submissions)
        ],
    )
    assert values(result_df.drop("report_month")) == [
        (0, 1, "bad_body", 0, 0, 0),
        (1, 1, "accepted", 1, 1, 1),
        (2, 1, "already_submitted", 0, 0, 0),
        (3, 1, "already_submitted", 0, 0, 0),
        (4, None, "unknown_token", 0, 0, 0),
    ]


def test_portal_booking_resolves_partner_from_form_token(run):
    payload = {
        "guest_name": " Ann",
        "service_date": "2025-09-01",
        "expected_net_revenue": "700.005",
    }
    submissions = [
        ("token-1", payload),
        ("other", payload),
        ("token-1", payload | {"expected_net_revenue": 0}),
        ("token-2", payload | {"service_date": "2025-09-31"}),
        ("token-2", payload),
    ]
    result_df = run(
        portal_booking_intake,
        partners=PARTNERS,
        verification_forms=[make_form(1, 2, status="submitted"), make_form(2, 99)],
        api_requests=[
            make_request(i, "portal_booking", body, token=token)
            for i, (token, body) in enumerate(submissions)
        ],
    )
    assert values(
        result_df,
        "request_id",
        "partner_id",
        "reason",
        "guest_name",
        "expected_net_revenue",
        "status",
    ) == [
        (0, 2, None, " Ann", D("700.01"), "scheduled"),
        (1, None, "unknown_token", None, None, None),
        (2, 2, "missing_field", None, None, None),
        (3, 99, "invalid_value", None, None, None),
        (4, 99, "unknown_partner", None, None, None),
    ]


def test_token_lookup_returns_form_with_bookings_in_fifteen_month_window(
    spark, tmp_path
):
    service_dates = ("2026-06-16", "2026-06-15", "2025-03-15", "2025-03-14")
    data_dir = extract(
        tmp_path,
        partners=PARTNERS,
        bookings=[
            completed(i, 10, service_date=day) for i, day in enumerate(service_dates)
        ],
        verification_forms=[
            make_form(1, status=None),
            make_form(2, status="submitted"),
            make_form(3, 2),
            make_form(4, 99),
        ],
        api_requests=[
            make_request(1, "note_add", token="Token-1"),
            make_request(2, "form_submit", token="token-1"),
            make_request(3, "x"),
        ],
    )
    expected = [
        ("Token-1", "not_found", None, None, None, None),
        ("token-1", "open", 1, "Partner 1", "June 15, 2025", 2),
        ("token-2", "already_submitted", None, None, None, None),
        ("token-3", "open", 2, "Partner 2", "June 15, 2025", 0),
        ("token-4", "not_found", None, None, None, None),
    ]
    assert values(form_token_lookup(spark, data_dir)) == expected
    for row in [*expected[1:3], ("guess", *expected[0][1:])]:
        assert values(form_token_lookup(spark, data_dir, token=row[0])) == [row]
    assert values(
        forms.form_window_bookings(spark, data_dir, token="token-1"),
        "sort_position",
        "booking_id",
    ) == [
        (1, 2),
        (2, 1),
    ]


def test_report_lookup_supports_month_and_partner_filters(spark, tmp_path):
    data_dir = extract(
        tmp_path,
        partners=PARTNERS,
        bookings=[
            booking(2),
            booking(1, service_date="2025-06-15"),
            booking(3, service_date="2025-06-16"),
            booking(4, 9),
        ],
        monthly_traffic_reports=[
            traffic(2, traffic_delivered=9),
            traffic(1, warm_leads_sent=4),
        ],
    )
    expected = [
        (1, 1, None, 4, "needs_verification", 2),
        (1, 2, None, 4, "needs_verification", 1),
        (1, 3, None, 4, "scheduled", 1),
        (2, None, 0, 0, None, None),
    ]
    for partner_id, rows in {None: expected, 1: expected[:3], 2: expected[3:]}.items():
        report_df = partner_report_lookup(
            spark, data_dir, report_month=date(2025, 5, 31), partner_id=partner_id
        )
        columns = (
            "partner_id",
            "booking_id",
            "traffic_delivered",
            "warm_leads_sent",
            "section",
            "sort_position",
        )
        assert values(report_df, *columns) == rows
    with pytest.raises(LookupError, match="partner 9 not found"):
        partner_report_lookup(spark, data_dir, partner_id=9)


def test_token_lookup_includes_open_form_bookings_sorted_by_date(spark, tmp_path):
    service_dates = ["2026-06-15", "2025-03-15", "2025-03-14", "2025-03-15"]
    data_dir = extract(
        tmp_path,
        partners=[partner(1), partner(2)],
        bookings=[booking(i, service_date=day) for i, day in enumerate(service_dates)],
        verification_forms=[
            make_form(1),
            make_form(2, 2),
            make_form(3, status="submitted"),
        ],
    )

    def lookup_bookings(token: str) -> list[tuple]:
        rows = form_token_lookup(
            spark, data_dir, token=token, with_bookings=True
        ).collect()
        assert {row[:6] for row in rows} == set(
            values(form_token_lookup(spark, data_dir, token=token))
        )
        return [(row.outcome, row.sort_position, row.booking_id) for row in rows]

    assert lookup_bookings("token-1") == [
        ("open", 1, 1),
        ("open", 2, 3),
        ("open", 3, 0),
    ]
    outcomes = {
        "token-2": "open",
        "token-3": "already_submitted",
        "token-4": "not_found",
    }
    assert [lookup_bookings(token) for token in outcomes] == [
        [(outcome, None, None)] for outcome in outcomes.values()
    ]
