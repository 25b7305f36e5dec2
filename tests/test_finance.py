"""Tests for the financial reports, using small datasets with hand-computed expected results."""

from datetime import date
from decimal import Decimal as D

from partnerledger.plans import finance
from tests.support import booking, completed, invoice, partner, values

JANUARY, FEBRUARY, MARCH, APRIL, MAY, JUNE, JULY = (
    date(2025, month, 1) for month in range(1, 8)
)


def test_twelve_month_kpis_include_bookings_with_null_revenue(run):
    bookings = [
        completed(1, 5000, service_date="2024-06-15"),
        completed(2, "3500.10", 99, service_date="2026-01-01"),
        completed(3, None),
        completed(4, 4200, service_date="2024-06-14"),
        booking(5, final_net_revenue=1),
    ]
    assert values(run(finance.financial_kpis, bookings=bookings)) == [
        (3, D("8500.10"), D("1275.02"), D("2833.37"))
    ]
    assert values(run(finance.financial_kpis)) == [(0, 0, 0, 0)]


def test_payment_totals_group_by_case_sensitive_status(run):
    cases = [("paid", 150), ("paid", "-0.10"), ("PAID", 1), (None, 2)]
    invoices = [
        invoice(i, status=status, amount=amount)
        for i, (status, amount) in enumerate(cases)
    ]
    totals_df = run(finance.payment_status_totals, invoices=invoices)
    assert values(totals_df) == [(None, 1, 2), ("PAID", 1, 1), ("paid", 2, D("149.90"))]


def test_revenue_variance_rolls_up_at_every_grain(run):
    bookings = [
        completed(1, 900),
        completed(2, 1000, service_date="2025-05-31"),
        completed(3, 1250, 2),
        completed(4, None),
    ]
    assert values(run(finance.revenue_variance_rollup, bookings=bookings)) == [
        ("month", None, APRIL, 2, 2000, 2150, 150, 1, 1),
        ("month", None, MAY, 1, 1000, 1000, 0, 0, 0),
        ("partner", 1, None, 2, 2000, 1900, -100, 1, 0),
        ("partner", 2, None, 1, 1000, 1250, 250, 0, 1),
        ("partner_month", 1, APRIL, 1, 1000, 900, -100, 1, 0),
        ("partner_month", 1, MAY, 1, 1000, 1000, 0, 0, 0),
        ("partner_month", 2, APRIL, 1, 1000, 1250, 250, 0, 1),
        ("total", None, None, 3, 3000, 3150, 150, 1, 1),
    ]


def test_receivables_carry_forward_through_months_without_activity(run):
    common_fields = {"created_at": "2025-01-31 23:59"}
    invoices = [
        invoice(
            1, amount=100, status="paid", paid_date="2025-03-01 00:00", **common_fields
        ),
        invoice(
            2, amount=20, status="paid", paid_date="2024-12-01 00:00", **common_fields
        ),
        invoice(3, amount=3, status="paid", **common_fields),
        invoice(4, amount=4000, status="pending", **common_fields),
        invoice(5, status="failed", **common_fields),
        invoice(6),
    ]
    assert values(run(finance.receivables_rollforward, invoices=invoices)) == [
        (JANUARY, 0, 4123, 23, 4100, 2),
        (FEBRUARY, 4100, 0, 0, 4100, 2),
        (MARCH, 4100, 0, 100, 4000, 1),
    ]


def test_forecast_falls_back_to_overall_rate_for_partner_without_history(run):
    result_df = run(
        finance.commission_forecast,
        partners=[
            partner(1),
            partner(2, commission_type="flat_rate", flat_rate_amount=200),
            partner(3),
        ],
        bookings=[
            completed(1, 10),
            booking(2, status="canceled"),
            booking(3, 3, status="rescheduled"),
            booking(4, 3, status="canceled"),
            completed(5, 10, 99),
            *(booking(day, service_date=f"2025-06-{day}") for day in (15, 16, 30)),
            booking(6, 2, service_date="2025-07-01"),
        ],
    )
    assert values(result_df) == [
        (1, JUNE, 2, 300, 0.5, 150),
        (2, JULY, 1, 200, 0.25, 50),
    ]
