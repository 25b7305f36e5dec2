"""Tests for the partner and traffic reports, using small datasets with hand-calculated results."""

from datetime import date
from functools import partial

import pytest

from partnerledger.jobs.traffic import traffic_upload_history
from partnerledger.models.conversion import lead_conversion_model
from partnerledger.plans import partners
from tests.support import (
    booking,
    completed,
    invoice,
    line,
    partner,
    traffic,
    make_upload,
    values,
)

NAMED_PARTNERS = [
    partner(i, partner_name=name)
    for i, name in enumerate(["b", "É", "Z", "b", " z"], start=1)
]
MARCH, APRIL, MAY = (date(2025, month, 1) for month in (3, 4, 5))


def test_partner_directory_is_sorted_by_code_point(run):
    directory = run(partners.partner_directory, partners=NAMED_PARTNERS)
    assert values(directory, "sort_position", "partner_id") == [
        (1, 5),
        (2, 3),
        (3, 1),
        (4, 4),
        (5, 2),
    ]


def test_traffic_month_report_preserves_nulls_and_accepts_mid_month_date(run):
    rows = [
        traffic(1, traffic_delivered=80),
        traffic(2, 3),
        traffic(3, 2, report_month="2025-04-01"),
        traffic(4, 99),
    ]
    report = partial(partners.traffic_month_report, report_month=date(2025, 5, 20))
    result = run(report, partners=NAMED_PARTNERS, monthly_traffic_reports=rows)
    assert values(result, "sort_position", "partner_id", "traffic_delivered") == [
        (1, 3, None),
        (2, 1, 80),
    ]


def test_funnel_counts_bookings_by_reported_month(run):
    reported_in_may = {"reported_date": "2025-05-31 23:59"}
    result = run(
        partners.partner_funnel_monthly,
        partners=NAMED_PARTNERS,
        monthly_traffic_reports=[
            traffic(1, traffic_delivered=8, warm_leads_sent=2),
            traffic(2, report_month="2025-03-01"),
        ],
        bookings=[
            completed(1, 700, **reported_in_may),
            completed(2, None, **reported_in_may),
            booking(3, **reported_in_may),
            booking(4, reported_date="2025-04-01 00:00"),
            booking(5),
        ],
    )
    assert values(result) == [
        (1, MARCH, 0, 0, 0, 0, 0, None, None),
        (1, APRIL, 0, 0, 1, 0, 0, None, None),
        (1, MAY, 8, 2, 3, 2, 700, 0.25, 1.5),
    ]


def test_reverting_to_earlier_terms_starts_new_period(run):
    rates = [(1, 15), (2, 15), (2, None), (2, None), (3, 15), (4, 99)]
    result = run(
        partners.partner_terms_history,
        invoices=[
            *(
                invoice(invoice_id, billing_cycle=cycle)
                for invoice_id, cycle in enumerate([MARCH, APRIL, MAY], 1)
            ),
            invoice(4),
        ],
        invoice_line_items=[
            line(i, invoice_id, i, commission_rate=rate)
            for i, (invoice_id, rate) in enumerate(rates)
        ],
    )
    assert values(result.drop("partner_id", "commission_type", "flat_rate_amount")) == [
        (1, 15, MARCH, APRIL, 2, False),
        (2, None, APRIL, APRIL, 2, False),
        (3, 15, MAY, MAY, 1, True),
    ]


def test_duplicate_partners_are_grouped_transitively_by_email_and_contact_info(run):
    result = run(
        partners.duplicate_partner_groups,
        partners=[
            partner(3, partner_email=" P7@test.example"),
            partner(7, contact_info="Desk 1"),
            partner(9, contact_info="desk 1 "),
            partner(1, contact_info="p7@test.example"),
            partner(4, contact_info=" "),
            partner(5, contact_info=" "),
        ],
        invoices=[
            invoice(1, 3, amount=10),
            invoice(2, 9, amount=5, status="pending"),
            invoice(3, 7, status="paid"),
        ],
    )
    assert values(result) == [
        (1, 1, 1, 0),
        (3, 3, 3, 15),
        (4, 4, 1, 0),
        (5, 5, 1, 0),
        (7, 3, 3, 15),
        (9, 3, 3, 15),
    ]


def test_upload_history_counts_records_only_for_valid_files(run):
    header = "warm_leads_sent,partner_email,traffic_delivered\r\n"
    records = "1,p1@test.example,n/a\n\n2,p1@test.example,5\n1,P1@test.example,5\n2147483648,p1@test.example,5"
    file_contents = [
        header + records,
        header + "1,2",
        header,
        None,
        header.upper() + records,
    ]
    uploads = [
        make_upload(upload_id, content)
        for upload_id, content in enumerate(file_contents)
    ]
    history = run(
        traffic_upload_history, partners=NAMED_PARTNERS, traffic_uploads=uploads
    )
    assert values(history.drop("filename", "report_month")) == [
        (0, "imported", 4, 2, 2),
        (1, "malformed", 0, 0, 0),
        *((upload_id, "missing_columns", 0, 0, 0) for upload_id in (2, 3, 4)),
    ]


def test_conversion_regression_requires_six_months_with_varying_lead_counts(run):
    leads = {1: [0, 2, 4, 0, 2, 4], 2: [3] * 6, 3: [0, 2, 4, 0, 2, None]}
    rows = [
        (key, f"2024-0{month}-01", count)
        for key in leads
        for month, count in enumerate(leads[key], start=1)
    ]
    booking_months = [
        month for key, month, count in rows if key == 1 for _ in range(1 + count // 2)
    ]
    rows += [(key, "2025-01-01", 10) for key in leads]
    result = run(
        lead_conversion_model,
        monthly_traffic_reports=[
            traffic(i, key, report_month=month, warm_leads_sent=count)
            for i, (key, month, count) in enumerate(rows)
        ],
        bookings=[
            booking(i, reported_date=f"{month} 12:00")
            for i, month in enumerate(booking_months)
        ],
    )
    ((partner_id, month, *metrics),) = values(result)
    assert (partner_id, month) == (1, date(2025, 1, 1)) and metrics == pytest.approx(
        [6, 1, 0.5, 10, 0, 6]
    )
