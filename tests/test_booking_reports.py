"""Tests for the booking reports, using inputs small enough to verify by hand."""

from datetime import date

from partnerledger.plans import bookings
from tests.support import booking, completed, invoice, line, partner, values

PARTNERS = [partner(1)]


def test_booking_needs_verification_on_or_after_service_date(run):
    rows = [booking(day, service_date=f"2025-06-{day}") for day in (12, 15, 16)] + [
        completed(1, 5),
        booking(2, 99),
    ]
    result = run(
        bookings.bookings_needing_verification, partners=PARTNERS, bookings=rows
    )
    assert values(result, "booking_id", "partner_name", "days_since") == [
        (12, "Partner 1", 3),
        (15, "Partner 1", 0),
    ]


def test_awaiting_invoice_uses_invoice_records_instead_of_invoiced_flag(run):
    result = run(
        bookings.bookings_awaiting_invoice,
        partners=PARTNERS,
        bookings=[
            completed(1, 10),
            completed(2, 10),
            completed(3, None, service_date="2025-05-16", invoiced=True),
            completed(4, 10, service_date="2025-05-17"),
            booking(5),
        ],
        invoices=[invoice(1, booking_id=1, status="failed")],
        invoice_line_items=[line(1, 1, 2), line(2, 99, 3)],
    )
    assert values(
        result, "booking_id", "final_net_revenue", "billable_from", "billable_now"
    ) == [
        (3, None, date(2025, 6, 15), True),
        (4, 10, date(2025, 6, 16), False),
    ]


def test_deduplicates_by_booking_and_invoice_keeping_first_line_item(run):
    result = run(
        bookings.invoiced_bookings,
        partners=PARTNERS,
        bookings=[completed(1, 10), booking(2)],
        invoices=[
            invoice(1, booking_id=1, amount=500),
            invoice(2, 7, booking_id=1, amount=60, status="failed"),
        ],
        invoice_line_items=[
            line(2, 1, 1),
            line(1, 1, 1, line_item_amount=40),
            line(3, 1, 2),
        ],
    )
    amount_columns = ("billed_amount", "invoice_amount")
    assert values(
        result, "booking_id", "invoice_id", "partner_id", "billed_via", *amount_columns
    ) == [
        (1, 1, 1, "line_item", 40, 500),
        (1, 2, 1, "single", 60, 60),
    ]


def test_report_lines_are_ordered_escaped_and_formatted(run):
    rows = [
        booking(
            2,
            service_date="2025-06-15",
            guest_name="<A&'B\">",
            expected_net_revenue="-1234.5",
        ),
        booking(1, service_date="2025-06-15"),
        booking(3, service_date="2025-07-04"),
        completed(4, 1),
    ]
    assert values(
        run(bookings.report_booking_lines, partners=PARTNERS, bookings=rows)
    ) == [
        (1, 1, "Needs Verification", 1, "Guest 1", "June 15, 2025", "$1000.00"),
        (
            2,
            1,
            "Needs Verification",
            2,
            "&lt;A&amp;&#39;B&#34;&gt;",
            "June 15, 2025",
            "$-1234.50",
        ),
        (3, 1, "Scheduled", 1, "Guest 3", "July 4, 2025", "$1000.00"),
    ]


def test_duplicates_map_to_earliest_reported_booking(run):
    rows = [
        booking(1, guest_name="Zoé Lee"),
        booking(3, guest_name=" ZOÉ\t\nlee ", reported_date="2025-01-01 09:00"),
        booking(
            2,
            guest_name="zoé  Lee",
            reported_date="2025-01-01 09:00",
            status="canceled",
        ),
        booking(4, guest_name="Zoe Lee"),
        booking(5, 2, guest_name="Zoé Lee"),
        booking(6, guest_name=" "),
        booking(7, guest_name=" "),
    ]
    result = run(bookings.duplicate_bookings, bookings=rows)
    assert values(
        result, "booking_id", "original_booking_id", "guest_key", "group_size"
    ) == [
        (1, 2, "zoé lee", 3),
        (3, 2, "zoé lee", 3),
    ]


def test_reschedule_chain_follows_later_dates_and_picks_lowest_booking_id(run):
    def make_booking(
        booking_id, service_day, rescheduled_day=None, status="rescheduled"
    ):
        dates = {
            "service_date": f"2025-04-{service_day}",
            "rescheduled_date": rescheduled_day and f"2025-04-{rescheduled_day}",
        }
        return booking(booking_id, guest_name="Ann", status=status, **dates)

    rows = [
        make_booking(1, 10, 12),
        make_booking(2, 12, 20),
        make_booking(4, 20, status="canceled"),
        make_booking(3, 20, status=None),
        make_booking(5, 25, 10),
    ]
    assert values(run(bookings.reschedule_chains, bookings=rows)) == [
        (1, 1, 3, None, date(2025, 4, 20), 2, 10),
        (2, 1, 3, None, date(2025, 4, 20), 1, 8),
        (5, 1, 5, "rescheduled", date(2025, 4, 25), 0, 0),
    ]
