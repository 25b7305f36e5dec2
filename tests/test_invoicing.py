import json
from datetime import date, datetime
from decimal import Decimal

import pytest

from partnerledger import Policy, open_tables
from partnerledger.jobs.invoicing import (
    consolidated_invoicing_run,
    invoice_payloads,
    invoiced_flag_backfill,
    mark_invoices_sent,
    pending_invoice_dispatch,
    single_booking_invoice_payloads,
)
from tests.support import (
    booking,
    completed,
    read_export,
    extract,
    invoice,
    line,
    outbox,
    partner,
    receipt,
    stored,
    values,
)

MAX_AMOUNT = "99999999.99"


@pytest.fixture(scope="module")
def data(tmp_path_factory):
    """One scenario per partner: 1 percentage, 2 flat rate, 3 rounding, 4 failure, 5 already invoiced, 6 max amount."""
    return extract(
        tmp_path_factory.mktemp("invoicing"),
        partners=[
            partner(1, partner_name="Ash & Oak"),
            partner(2, commission_type="flat_rate", flat_rate_amount=200),
            partner(3, commission_type="flat_rate", commission_rate=None),
            partner(4),
            partner(5),
            partner(6, commission_rate=200),
        ],
        bookings=[
            *(
                completed(booking_id, revenue)
                for booking_id, revenue in [(1, 5000), (2, 3500), (3, 4200)]
            ),
            completed(4, 9999, service_date="2025-05-17"),
            completed(5, 9999, invoiced=None),
            booking(6),
            completed(7, 80, 2, service_date="2025-05-16"),
            *(completed(booking_id, "0.10", 3) for booking_id in (8, 9, 10)),
            completed(11, 100, 4),
            completed(12, None, 4),
            completed(13, 100, 5),
            completed(14, MAX_AMOUNT, 6),
            completed(15, 100, 77),
        ],
        invoices=[invoice(10, 5, billing_cycle="2025-07-01", status="failed")],
    )


@pytest.fixture(scope="module")
def billed(spark, data, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("billed"))
    consolidated_invoicing_run(spark, data, out)
    return out


def test_creates_one_pending_invoice_per_partner_rounded_after_summing(spark, billed):
    pending_df = open_tables(spark, billed)["invoices"].filter("status = 'pending'")
    amounts = [
        (11, 1, Decimal(1905)),
        (12, 2, Decimal(200)),
        (13, 3, Decimal("0.05")),
        (14, 6, 2 * Decimal(MAX_AMOUNT)),
    ]
    assert values(pending_df, "invoice_id", "partner_id", "amount") == amounts
    assert set(values(pending_df, "billing_cycle", "due_date")) == {
        (date(2025, 7, 1), date(2025, 6, 18))
    }


def test_line_items_snapshot_revenue_and_commission_terms(spark, billed):
    columns = (
        "line_item_id",
        "invoice_id",
        "booking_id",
        "revenue",
        "commission_rate",
        "flat_rate_amount",
        "line_item_amount",
    )
    assert stored(spark, billed, "invoice_line_items", *columns) == [
        (1, 11, 1, 5000, 15, None, 750),
        (2, 11, 2, 3500, 15, None, 525),
        (3, 11, 3, 4200, 15, None, 630),
        (4, 12, 7, 80, None, 200, 200),
        *(
            (booking_id - 3, 13, booking_id, Decimal("0.10"), 15, None, Decimal("0.02"))
            for booking_id in (8, 9, 10)
        ),
        (8, 14, 14, Decimal(MAX_AMOUNT), 200, None, 2 * Decimal(MAX_AMOUNT)),
    ]


def test_only_billed_bookings_are_flagged(spark, billed):
    flags = (
        dict.fromkeys(range(1, 16), False)
        | dict.fromkeys([1, 2, 3, 7, 8, 9, 10, 14], True)
        | {5: None}
    )
    assert dict(stored(spark, billed, "bookings", "booking_id", "invoiced")) == flags


def test_each_invoice_has_payload_email_and_notification(spark, billed):
    invoice_messages = outbox(billed, "invoices")
    emails = outbox(billed, "mail")
    assert [message["invoice_id"] for message in invoice_messages] == [11, 12, 13, 14]
    payload = json.loads(invoice_messages[0]["body"])
    assert payload["detail"] == {
        "invoice_number": "INV-11",
        "invoice_date": "2025-06-15",
        "currency_code": "USD",
        "note": "Monthly commission invoice for July 2025\n3 completed retreats",
        "payment_term": {"due_date": "2025-06-18"},
    }
    assert [item["unit_amount"]["value"] for item in payload["items"]] == [
        "750.00",
        "525.00",
        "630.00",
    ]
    assert payload["amount"]["breakdown"]["item_total"] == {
        "currency_code": "USD",
        "value": "1905.00",
    }
    assert payload["configuration"]["partial_payment"] == {
        "allow_partial_payment": False
    }
    assert [email["partner_id"] for email in emails] == [1, 2, 3, 6]
    assert "Ash &amp; Oak" in emails[0]["body"] and "$1905.00" in emails[0]["body"]
    notifications = stored(
        spark,
        billed,
        "notifications",
        "notification_id",
        "related_invoice_id",
        "is_read",
    )
    assert notifications == [(i, i + 10, False) for i in (1, 2, 3, 4)]


def test_run_summary_counts_outcomes_and_lists_failures(spark, billed):
    (summary,) = read_export(spark, billed, "consolidated_invoicing_run_summary")
    assert [
        summary[name] for name in ("partners", "created", "already_invoiced", "failed")
    ] == [6, 4, 1, 1]
    assert [
        failure["partner_id"] for failure in read_export(spark, billed, "failed_bills")
    ] == [4]


def test_retry_bills_exactly_once_when_run_fails_before_or_after_commit(
    spark, data, billed, out, stop_at
):
    for failure_point in ("_commits", "outbox/mail"):
        with stop_at(failure_point):
            consolidated_invoicing_run(spark, data, out)
        assert outbox(out, "mail") == []
    assert values(
        consolidated_invoicing_run(spark, data, out), "partner_id", "outcome"
    ) == [
        (4, "failed"),
        (5, "exists"),
    ]
    for table in ("invoices", "invoice_line_items", "bookings", "notifications"):
        assert stored(spark, out, table) == stored(spark, billed, table)
    for channel in ("invoices", "mail"):
        assert outbox(out, channel) == outbox(billed, channel)


def test_next_cycle_bills_only_remaining_bookings_with_custom_policy(spark, billed):
    result = consolidated_invoicing_run(
        spark,
        billed,
        run_at=datetime(2025, 7, 31, 23),
        policy=Policy(payment_term_hours=1),
    )
    created = values(
        result.filter("outcome = 'created'"),
        "partner_id",
        "billing_cycle",
        "amount",
        "due_date",
    )
    assert created == [
        (1, date(2025, 8, 1), Decimal("1499.85"), date(2025, 8, 1)),
        (5, date(2025, 8, 1), 15, date(2025, 8, 1)),
    ]


def test_single_partner_can_be_billed_before_full_run(spark, data, out):
    assert values(
        consolidated_invoicing_run(spark, data, out, partner_id=2),
        "partner_id",
        "amount",
    ) == [(2, 200)]
    assert values(
        open_tables(spark, out)["bookings"].filter("invoiced"), "booking_id"
    ) == [7]
    assert values(
        consolidated_invoicing_run(spark, data, out).filter("outcome = 'created'"),
        "partner_id",
    ) == [1, 3, 6]


def test_earliest_receipt_marks_invoice_sent_and_payment_link_is_emailed_once(
    spark, tmp_path, out, stop_at
):
    receipts = [
        receipt(1, 1, external_invoice_id="late", sent_date="2025-06-15 12:00"),
        receipt(2, 1, payment_url="https://pay.test/?a&b"),
        receipt(3, 1, external_invoice_id="tied"),
        *(
            receipt(invoice_id + 2, invoice_id, payment_url="")
            for invoice_id in (2, 3, 4, 99)
        ),
        receipt(8, 5, sent_date=None),
        receipt(9, 5, external_invoice_id=""),
    ]
    invoices = [
        invoice(invoice_id, 77 if invoice_id == 3 else 1, status="pending")
        for invoice_id in (1, 2, 3, 5)
    ]
    invoices.append(invoice(4, status="failed"))
    data = extract(
        tmp_path,
        partners=[partner(1)],
        invoices=invoices,
        provider_receipts=receipts * 2,
    )
    assert values(
        mark_invoices_sent(spark, data),
        "invoice_id",
        "effect",
        "external_invoice_id",
        "payment_url",
    ) == [
        (1, "sent", "X1", "https://pay.test/?a&b"),
        (2, "sent", "X2", "https://pay.example/invoice/p/#X2"),
        (3, "sent", "X3", None),
        (4, "kept", None, None),
        (5, "kept", None, None),
    ]
    with stop_at("outbox/mail"):
        mark_invoices_sent(spark, data, out)
    assert values(mark_invoices_sent(spark, data, out), "effect") == ["kept"] * 5
    assert stored(spark, out, "invoices", "status") == [
        "failed",
        "pending",
        "sent",
        "sent",
        "sent",
    ]
    first_email, _ = outbox(out, "mail")
    assert first_email["subject"] == "Invoice #1 - Commission Payment Due"
    assert all(
        text in first_email["body"]
        for text in ('"https://pay.test/?a&amp;b"', "$150.00", "June 1, 2025")
    )
    reasons = [
        (8, "missing_sent_date"),
        (9, "missing_external_id"),
        (101, "unknown_invoice"),
    ]
    assert stored(spark, out, "quarantine", "source_id", "reason") == reasons


def test_dispatch_emails_invoice_when_payload_is_already_queued(spark, tmp_path, out):
    pending = invoice(1, status="pending", billing_cycle="2025-06-01")
    data = extract(
        tmp_path,
        partners=[partner(1)],
        invoices=[pending],
        invoice_line_items=[line(1, 1, 1)],
    )
    invoice_payloads(spark, data, out)
    assert values(pending_invoice_dispatch(spark, data, out), "outcome") == [
        "dispatched"
    ]
    assert (len(outbox(out, "invoices")), len(outbox(out, "mail"))) == (1, 1)
    assert stored(spark, out, "notifications", "related_invoice_id") == [1]


def test_dispatch_is_idempotent_and_skips_invoices_dispatched_by_billing_run(
    spark, billed, tmp_path, out
):
    assert pending_invoice_dispatch(spark, billed).isEmpty()
    existing_notification = {
        "notification_id": 1,
        "notification_type": "invoice_paid",
        "title": "T",
        "message": "M",
        "related_invoice_id": 1,
    }
    data = extract(
        tmp_path,
        partners=[partner(1)],
        invoices=[
            invoice(i, status="pending", billing_cycle=f"2025-0{i}-01")
            for i in (1, 2, 3)
        ],
        invoice_line_items=[line(1, 1, 1), line(2, 2, 2)],
        notifications=[existing_notification],
    )
    for dispatched_ids in ([1, 2], []):
        outcomes = dict(
            values(pending_invoice_dispatch(spark, data, out), "invoice_id", "outcome")
        )
        assert outcomes == dict.fromkeys(dispatched_ids, "dispatched") | {3: "no_lines"}
        keys = [
            message["message_key"]
            for channel in ("invoices", "mail")
            for message in outbox(out, channel)
        ]
        assert keys == ["INV-1", "INV-2", "invoice/1", "invoice/2"]
        assert stored(spark, out, "notifications", "related_invoice_id", "title") == [
            (1, "T"),
            (2, "Invoice Created"),
        ]


def test_invoice_with_5001_lines_produces_single_payload_with_all_items_and_total(
    spark, tmp_path, out
):
    data = extract(
        tmp_path,
        partners=[partner(1)],
        bookings=[completed(i, 100) for i in range(5001)],
    )
    consolidated_invoicing_run(spark, data, out)
    (message,) = outbox(out, "invoices")
    payload = json.loads(message["body"])
    assert [item["name"] for item in payload["items"]] == [
        f"Retreat - Guest {i}" for i in range(5001)
    ]
    total = Decimal(payload["amount"]["breakdown"]["item_total"]["value"])
    assert (
        sum(Decimal(item["unit_amount"]["value"]) for item in payload["items"])
        == total
        == 5001 * 15
    )
    assert len(outbox(out, "mail")) == 1


def test_payloads_are_independent_of_part_size_and_not_duplicated_on_rerun(
    spark, awkward, tmp_path, many_slices
):
    results, payloads = [], []
    for folder, size in (("small", 2), ("large", 5000), ("small", 5000)):
        results.append(
            values(
                invoice_payloads(
                    spark,
                    awkward,
                    tmp_path / folder,
                    policy=Policy(lines_per_part=size),
                )
            )
        )
        payloads.append(
            [
                (msg["message_key"], msg["body"])
                for msg in outbox(tmp_path / folder, "invoices")
            ]
        )
    assert (
        results[0] == results[1] == results[2]
        and payloads[0] == payloads[1] == payloads[2]
    )
    assert max(msg["part_count"] for msg in outbox(tmp_path / "small", "invoices")) > 1
    item_names = {
        key: [item["name"] for item in json.loads(body)["items"]]
        for key, body in payloads[0]
    }
    assert item_names == {row[1]: [item.name for item in row[6]] for row in results[0]}


def test_single_booking_invoice_without_revenue_queues_no_payload(spark, tmp_path, out):
    invoices = [invoice(1, booking_id=1), invoice(2, booking_id=2)]
    data = extract(
        tmp_path,
        partners=[partner(1)],
        bookings=[completed(1, 1000), completed(2, None)],
        invoices=invoices,
    )
    assert values(single_booking_invoice_payloads(spark, data, out), "invoice_id") == [
        1,
        2,
    ]
    (message,) = outbox(out, "invoices")
    (item,) = json.loads(message["body"])["items"]
    assert item["description"].endswith(
        "Retreat Date: 2025-04-01\nNet Revenue: $1000.00"
    )


def test_invoiced_flag_backfill_is_idempotent_and_never_clears_flags(
    spark, tmp_path, out
):
    bookings = [
        booking(1),
        booking(2, invoiced=None),
        booking(3, invoiced=None),
        booking(4, invoiced=True),
    ]
    invoices = [
        invoice(1, booking_id=1),
        invoice(2, status=None),
        invoice(3, booking_id=3, status="failed"),
    ]
    data = extract(
        tmp_path,
        bookings=bookings,
        invoices=invoices,
        invoice_line_items=[line(1, 2, 2)],
    )
    effects = dict(
        values(invoiced_flag_backfill(spark, data, out), "booking_id", "effect")
    )
    assert effects == {1: "flagged", 2: "flagged", 3: "defaulted", 4: "kept"}
    assert stored(spark, out, "bookings", "booking_id", "invoiced") == [
        (1, True),
        (2, True),
        (3, False),
        (4, True),
    ]
    assert (
        stored(spark, out, "bookings", "updated_at")
        == [None] + [datetime(2025, 6, 15, 10)] * 3
    )
    assert set(values(invoiced_flag_backfill(spark, data, out), "effect")) == {"kept"}
