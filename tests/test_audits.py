"""Tests for the audits, using inputs small enough to verify by hand."""

from datetime import date
from decimal import Decimal as D

from partnerledger.plans import audits
from tests.support import (
    booking,
    completed,
    make_event,
    make_form,
    invoice,
    line,
    partner,
    values,
)

BILLING_CYCLE_PARAMS = {"billing_cycle": "2025-06-01"}


def test_rounding_tolerance_is_half_a_cent_per_line_and_total(run):
    amounts = {1: 150, 2: "150.01", 3: "150.02", 4: "449.98", 5: "449.97", 6: 0}
    result = run(
        audits.invoice_total_audit,
        invoices=[
            *(
                invoice(invoice_id, amount=amount, **BILLING_CYCLE_PARAMS)
                for invoice_id, amount in amounts.items()
            ),
            invoice(7),
        ],
        invoice_line_items=[
            line(i, invoice_id, i)
            for i, invoice_id in enumerate([1, 2, 3, 4, 4, 4, 5, 5, 5, 7, 99])
        ],
    )
    assert values(result, "invoice_id", "line_count", "difference", "finding") == [
        (1, 1, 0, "equal"),
        (2, 1, D("0.01"), "rounding"),
        (3, 1, D("0.02"), "mismatch"),
        (4, 3, D("-0.02"), "rounding"),
        (5, 3, D("-0.03"), "mismatch"),
        (6, 0, 0, "no_lines"),
    ]


def test_double_billing_counts_each_active_invoice_once(run):
    result = run(
        audits.double_billing_audit,
        invoices=[
            invoice(3, booking_id=1, amount=999, status="paid"),
            invoice(2, booking_id=1, amount=70, status=None),
            invoice(4, booking_id=2),
            invoice(5, booking_id=2, status="failed"),
        ],
        invoice_line_items=[
            line(2, 3, 1, line_item_amount=55),
            line(1, 3, 1, line_item_amount=40),
            line(3, 99, 2),
        ],
    )
    assert values(result) == [(1, 2, [2, 3], 110, 40, 40)]


def test_adjustments_use_commission_terms_stored_on_line_item(run):
    result = run(
        audits.billing_adjustments,
        bookings=[
            completed(1, 1000),
            completed(2, None),
            booking(3, status=None),
            completed(4, "1200.10"),
            completed(5, 1),
        ],
        invoice_line_items=[
            *(line(booking_id, 1, booking_id) for booking_id in (1, 2, 3, 6)),
            line(4, 1, 4, commission_rate=None),
            line(5, 1, 5, commission_type="flat_rate", line_item_amount=200),
        ],
    )
    assert values(result, "booking_id", "reason", "correct_amount", "adjustment") == [
        (3, "not_completed", 0, -150),
        (4, "revenue_changed", D("180.02"), D("30.02")),
        (5, "revenue_changed", 200, 0),
        (6, "booking_missing", 0, -150),
    ]


def test_compares_all_four_commission_formulas(run):
    result = run(
        audits.commission_formula_gaps,
        partners=[
            partner(
                1, commission_type="flat_rate", flat_rate_amount=200, commission_rate=10
            ),
            partner(2, commission_type="flat_rate", commission_rate=None),
            partner(3),
        ],
        bookings=[
            completed(1, 5000),
            completed(2, None),
            completed(3, 1000, 2),
            booking(4, 3),
            completed(5, 1, 99),
        ],
    )
    assert values(result) == [
        (1, 2, 5000, 400, 400, 750, 500, 350),
        (2, 1, 1000, 150, 0, 150, None, 150),
    ]


def test_flat_join_inflates_sums_and_credits_booking_partner(run):
    result = run(
        audits.flat_join_overcounts,
        partners=[
            partner(1, commission_rate=10),
            partner(2, commission_type="flat_rate", flat_rate_amount=200),
            partner(3),
        ],
        bookings=[completed(1, 1000), booking(2), completed(3, 400, 2)],
        invoices=[
            invoice(1, booking_id=1, amount=100, status="paid"),
            invoice(2, booking_id=3, amount=20, status="paid"),
            invoice(3, booking_id=99, amount=3, status="paid"),
            invoice(4, amount=50, due_date="2025-06-07"),
            invoice(5, 2, due_date="2025-06-08"),
            invoice(6, 2, amount=7, status="paid", **BILLING_CYCLE_PARAMS),
        ],
    )
    assert values(
        result,
        "partner_id",
        "total_revenue",
        "overdue_amount",
        "commission_paid",
        "total_owed",
    ) == [
        (1, 1000, 50, 123, 100),
        (2, 400, None, 7, 200),
        (3, None, None, None, None),
    ]
    joined_columns = (
        f"{name}_joined"
        for name in ("total_revenue", "overdue_amount", "commission_paid", "total_owed")
    )
    assert values(
        result, "partner_id", *joined_columns, "commission_paid_per_booking"
    ) == [
        (1, 4000, 100, 246, 400, 100),
        (2, 800, None, 7, 200, 20),
        (3, None, None, None, None, None),
    ]


def test_replay_bills_each_booking_in_first_eligible_cycle(run):
    result = run(
        audits.billing_cycle_replay,
        partners=[partner(1)],
        bookings=[
            completed(
                1, 5000, service_date="2025-03-11", verification_date="2025-04-10 10:00"
            ),
            completed(2, 3500, service_date="2025-03-12", invoiced=True),
            completed(
                3,
                4200,
                service_date="2025-01-01",
                verification_date="2025-04-10 10:00:01",
            ),
            completed(4, 100, service_date="2025-05-12"),
            completed(5, None),
        ],
        invoices=[
            invoice(1, amount=1100, status="failed", **BILLING_CYCLE_PARAMS),
            invoice(2, billing_cycle="2025-02-01"),
        ],
    )
    assert values(result) == [
        (1, date(2025, 2, 1), 0, 0, 150),
        (1, date(2025, 5, 1), 1, 750, 0),
        (1, date(2025, 6, 1), 2, 1155, 1100),
    ]


def test_detects_every_provider_mismatch_type(run):
    def make_paid_invoice(invoice_id, external_id, paid_date="2024-07-01 00:00"):
        return invoice(
            invoice_id,
            external_invoice_id=external_id,
            status="paid",
            paid_date=paid_date,
        )

    external_ids = ("fine", "shared", "shared", "silent", "twice", "short")
    result = run(
        audits.provider_ledger_mismatches,
        invoices=[
            *(
                make_paid_invoice(invoice_id, external_id)
                for invoice_id, external_id in enumerate(external_ids)
            ),
            make_paid_invoice(7, "old", "2024-06-30 23:59"),
            invoice(8, external_invoice_id="open", status=None),
        ],
        payment_events=[
            *(
                make_event(external_id, external_id)
                for external_id in ("fine", "fine", "stray", "open", "twice")
            ),
            make_event("again", "twice"),
            make_event("less", "short", value="149.99"),
            make_event("draft", "silent", "CREATED"),
        ],
    )
    assert values(result) == [
        ("open", "not_marked_paid", 1, 150, 1, 150),
        ("shared", "shared_id", 0, None, 2, 300),
        ("short", "amount_differs", 1, D("149.99"), 1, 150),
        ("silent", "no_payment_event", 0, None, 1, 150),
        ("stray", "unknown_invoice", 1, 150, 0, None),
        ("twice", "paid_twice", 2, 150, 1, 150),
    ]


def test_reports_every_lifecycle_violation_per_row(run):
    result = run(
        audits.lifecycle_violations,
        bookings=[
            completed(1, None, invoiced=True),
            booking(2, status="rescheduled"),
            completed(3, 5, invoiced=True),
        ],
        invoices=[
            invoice(1, booking_id=1, status="failed"),
            invoice(2, status="paid"),
            invoice(3, booking_id=3),
        ],
        invoice_line_items=[line(1, 2, 2), line(2, 99, 1)],
        verification_forms=[make_form(1, status="submitted"), make_form(2)],
    )
    assert values(result, "rule_name", "row_key") == [
        ("billed_not_completed", "2"),
        ("completed_without_revenue", "1"),
        ("flagged_not_billed", "1"),
        ("paid_without_date", "2"),
        ("rescheduled_without_date", "2"),
        ("sent_without_external_id", "3"),
        ("submitted_without_date", "token-1"),
    ]
