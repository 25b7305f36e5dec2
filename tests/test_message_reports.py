"""Tests for the notification and email reports, using small datasets with hand-calculated results."""

from datetime import datetime

from partnerledger.plans import messages
from tests.support import booking, invoice, line, mail, partner, values


def test_notification_feeds_sort_null_dates_first_and_count_all_notifications(run):
    def make_notification(row_id, **fields):
        return {
            "notification_id": row_id,
            "notification_type": "system_alert",
            "title": "T",
            "message": "M",
        } | fields

    dated_rows = [
        make_notification(i, created_at="2025-06-01 08:00", is_read=i % 2 == 0)
        for i in range(1, 121)
    ]
    notifications = [make_notification(0, related_partner_id=1), *dated_rows]
    feed = run(
        messages.notification_feed, partners=[partner(1)], notifications=notifications
    )
    columns = ("sort_position", "notification_id")
    assert values(feed.filter("feed = 'all'"), *columns) == list(
        enumerate([0, *range(120, 21, -1)], start=1)
    )
    assert values(feed.filter("feed = 'unread'"), *columns) == list(
        enumerate(range(119, 20, -2), start=1)
    )
    assert set(values(feed, "partner_name", "unread_count", "total_count")) == {
        ("Partner 1", 60, 121),
        (None, 60, 121),
    }


def test_event_notifications_are_rendered_from_stored_rows(run):
    result = run(
        messages.event_notifications,
        partners=[partner(1, partner_name="Ash & Oak")],
        bookings=[booking(5, created_at="2025-03-01 08:00"), booking(6, 99)],
        invoices=[
            invoice(
                1,
                amount=1905,
                status="paid",
                billing_cycle="2025-06-01",
                paid_date="2025-06-02 00:00",
            ),
            invoice(2),
        ],
        invoice_line_items=[line(i, 1, i) for i in range(3)],
    )
    assert values(result, "title", "source_id", "notification_type", "created_at") == [
        ("Invoice Created", 1, "invoice_paid", None),
        ("Invoice Paid", 1, "invoice_paid", datetime(2025, 6, 2)),
        ("New Booking Reported", 5, "new_booking", datetime(2025, 3, 1, 8)),
    ]
    assert values(result, "message") == [
        "Consolidated invoice for Ash & Oak created with 3 line items ($1905.00)",
        "Guest 5 - 2025-04-01 - $1000.00",
        "Invoice #1 has been paid ($1905.00)",
    ]


def test_payment_is_attributed_to_latest_reminder_within_prior_seven_days(run):
    def make_template(template_id, key, trigger):
        text_fields = {"template_name": key, "subject": "S", "html_body": "B"}
        return {
            "template_id": template_id,
            "template_key": key,
            "send_trigger": trigger,
        } | text_fields

    sent = [
        (1, "first", "01"),
        (1, "final", "03"),
        (1, "final", "11"),
        (2, "first", "03"),
        (3, "first", "01"),
    ]
    sent += [(1, "welcome", "04"), (99, "first", "01")]
    email_log = [
        mail(
            email_id,
            related_invoice_id=invoice_id,
            template_key=key,
            sent_at=f"2025-06-{day} 09:00",
        )
        for email_id, (invoice_id, key, day) in enumerate(sent)
    ]
    result = run(
        messages.reminder_effectiveness,
        email_templates=[
            make_template(1, "first", "payment_overdue"),
            make_template(2, "final", "payment_overdue"),
            make_template(3, "welcome", None),
        ],
        email_activity_log=[
            *email_log,
            email_log[1] | {"email_id": 50, "status": "failed"},
        ],
        invoices=[
            invoice(1, amount=70, status="paid", paid_date="2025-06-10 09:00"),
            invoice(2, status="paid", paid_date="2025-06-10 09:00:01"),
            invoice(3, paid_date="2025-06-02 09:00"),
        ],
    )
    assert values(result) == [
        ("final", 2, 1, 1, 70),
        ("final", 3, 1, 0, 0),
        ("first", 1, 3, 0, 0),
    ]
