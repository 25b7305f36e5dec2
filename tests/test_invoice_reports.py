"""Tests for the invoice reports, using small datasets with hand-calculated results."""

from datetime import date
from decimal import Decimal as D

from partnerledger.plans import invoices
from tests.support import booking, completed, invoice, line, partner, values


def test_billable_partners_are_sorted_by_name_with_outcomes(run):
    result = run(
        invoices.billable_partners,
        partners=[
            partner(1, partner_name="b"),
            partner(2, partner_name="Z"),
            partner(3, partner_name="b"),
            partner(4),
        ],
        bookings=[
            *(
                completed(booking_id, revenue)
                for booking_id, revenue in enumerate([5000, 3500, 4200])
            ),
            completed(5, None, 2),
            completed(6, 10, 3),
            completed(7, 10, 4, service_date="2025-05-17"),
        ],
        invoices=[invoice(1, 3, billing_cycle="2025-07-01")],
    )
    assert values(
        result,
        "sort_position",
        "partner_id",
        "outcome",
        "line_count",
        "unpriced_count",
        "amount",
    ) == [
        (1, 2, "failed", 1, 1, None),
        (2, 1, "created", 3, 0, 1905),
        (3, 3, "exists", 1, 0, None),
    ]


def test_invoice_summary_counts_all_lines_and_deduplicates_guest_names(run):
    names = ["bo", "Ann", "bo", "Ann ", "Émile"]
    result = run(
        invoices.invoice_summary,
        partners=[partner(1)],
        invoices=[
            *(
                invoice(i, partner_id, billing_cycle="2025-06-01")
                for i, partner_id in [(1, 1), (2, 1), (3, 9)]
            ),
            invoice(4),
        ],
        invoice_line_items=[
            *(line(i, 1, 1, guest_name=name) for i, name in enumerate(names)),
            line(9, 4, 1),
        ],
    )
    assert values(result, "invoice_id", "line_item_count", "guest_names") == [
        (1, 5, "Ann, Ann , bo, Émile"),
        (2, 0, None),
    ]


def test_search_matches_partners_and_guests_on_single_booking_and_consolidated_invoices(
    run,
):
    result = run(
        invoices.invoice_search,
        partners=[
            partner(1),
            partner(2, partner_name="Travel Co"),
            partner(3, partner_name="Vél"),
        ],
        bookings=[booking(1, guest_name="Evelyn"), booking(2)],
        invoices=[
            invoice(1, booking_id=1, status="pending", due_date="2025-06-14"),
            invoice(2, due_date="2025-06-15"),
            invoice(3, 2, booking_id=2, status=None),
            invoice(4, 3),
            invoice(5, 99, booking_id=1),
        ],
        invoice_line_items=[
            line(1, 2, 5, guest_name="VELMA"),
            line(2, 2, 6, guest_name="Pavel"),
        ],
    )
    assert values(
        result, "invoice_id", "filter_name", "partner_match", "guest_match"
    ) == [
        *((1, name, False, True) for name in ("all", "overdue", "pending")),
        *((2, name, False, True) for name in ("all", "sent")),
        (3, "all", True, False),
    ]


def test_invoice_without_line_items_gets_estimated_line(run):
    result = run(
        invoices.invoice_line_view,
        bookings=[booking(7)],
        invoices=[
            invoice(1),
            invoice(2, booking_id=7, amount=100),
            invoice(3, amount=450),
            invoice(4, booking_id=99),
        ],
        invoice_line_items=[
            line(1, 1, 5),
            line(2, 1, 4),
            line(3, 1, 6, service_date="2025-03-31"),
            line(4, 99, 1),
        ],
    )
    april = date(2025, 4, 1)
    assert values(
        result,
        "invoice_id",
        "line_number",
        "guest_name",
        "service_date",
        "revenue",
        "estimated",
    ) == [
        (1, 1, "Guest 6", date(2025, 3, 31), 1000, False),
        (1, 2, "Guest 4", april, 1000, False),
        (1, 3, "Guest 5", april, 1000, False),
        (2, 1, "Guest 7", april, D("666.67"), True),
        (3, 1, "Consolidated Items", None, 3000, True),
        (4, 1, "Consolidated Items", None, 1000, True),
    ]
