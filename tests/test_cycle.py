import json
from datetime import datetime
from unittest.mock import Mock, patch

import pytest

from partnerledger.jobs import invoicing
from partnerledger.jobs.bookkeeping import retry_on_conflict
from partnerledger.jobs.cycle import monthly_cycle_run
from partnerledger.sources.ledger import CommitConflict
from partnerledger.sources.tables import latest_version, read_manifest
from partnerledger.streaming.invoicing import submission_invoicing_stream
from partnerledger.streaming.payments import payment_webhook_stream
from tests.support import (
    add_file,
    booking,
    completed,
    make_event,
    extract,
    make_form,
    invoice,
    line,
    outbox,
    partner,
    receipt,
    make_request,
    stored,
    make_upload,
    values,
)


def test_interrupted_cycle_resumes_and_steps_read_upstream_commits(
    spark, tmp_path, out, stop_at
):
    booking_payload = {
        "guest_name": "Late Report",
        "service_date": "2025-06-01",
        "expected_net_revenue": 700,
    }
    data = extract(
        tmp_path,
        partners=[partner(1), partner(2), partner(3)],
        bookings=[booking(1), completed(2, 500), booking(3, 3)],
        verification_forms=[make_form(1), make_form(2, 3)],
        invoices=[
            invoice(1, booking_id=2, external_invoice_id="X1"),
            invoice(2, 3, external_invoice_id="X2"),
        ],
        traffic_uploads=[
            make_upload(
                1,
                "partner_email,traffic_delivered,warm_leads_sent\np2@test.example,345,6",
            )
        ],
        api_requests=[
            make_request(1, "booking_report", booking_payload, partner_id=2),
            make_request(
                2,
                "portal_booking",
                booking_payload | {"service_date": "2025-09-01"},
                token="token-1",
            ),
            make_request(
                3,
                "form_submit",
                {"status_1": "completed", "final_revenue_1": "2000"},
                token="token-1",
            ),
            make_request(
                4, "partner_create", {"name": "New", "email": "new@test.example"}
            ),
        ],
        payment_events=[make_event("A", "X1")],
    )
    with stop_at("_commits/0000000007"):
        monthly_cycle_run(spark, data, out)
    metrics = values(
        monthly_cycle_run(spark, data, out), "step", "job", "measure", "value"
    )

    jobs = [
        read_manifest(spark, out, version + 1).job
        for version in range(latest_version(spark, out))
    ]
    assert jobs == [
        "monthly_cycle_run",
        *dict.fromkeys(job for _, job, _, _ in metrics),
    ]
    assert {
        (9, "consolidated_invoicing_run", "amount", 300),
        (13, "payment_reconciliation_run", "paid", 1),
    } <= set(metrics)
    email_bodies = {
        email["message_key"]: email["body"] for email in outbox(out, "mail")
    }
    assert list(email_bodies) == [
        "form_reminder/3/2025-05-01/2",
        "invoice/3",
        *(f"report/2025-05-01/{partner_id}" for partner_id in (1, 2, 3, 4)),
    ]
    assert (
        "<b>345</b>" in email_bodies["report/2025-05-01/2"]
        and "Late Report" in email_bodies["report/2025-05-01/2"]
    )
    assert stored(spark, out, "verification_forms", "partner_id", "status") == [
        (1, "submitted"),
        (2, "sent"),
        (3, "overdue"),
    ]
    assert stored(spark, out, "invoice_line_items", "booking_id") == [1]
    assert stored(
        spark, out, "notifications", "notification_id", "title", "related_invoice_id"
    ) == [
        (1, "New Booking Reported", None),
        (2, "Invoice Created", 3),
        (3, "Invoice Paid", 1),
        (4, "Payment Overdue", 2),
    ]


def test_step_retries_after_concurrent_stream_commit_and_bills_once(
    spark, tmp_path, out
):
    data = extract(
        tmp_path,
        partners=[partner(1)],
        bookings=[completed(1, 1000)],
        invoices=[invoice(1, external_invoice_id="X1")],
        payment_events=[make_event("A", "X1")],
    )
    original_issue = invoicing.issue_invoices

    def issue_with_concurrent_payment(*args):
        if mock_issue.call_count == 1:
            payment_webhook_stream(spark, data, out)
        return original_issue(*args)

    with patch.object(
        invoicing, "issue_invoices", side_effect=issue_with_concurrent_payment
    ) as mock_issue:
        monthly_cycle_run(spark, data, out)
    assert mock_issue.call_count == 2
    assert stored(spark, out, "invoices", "invoice_id", "status") == [
        (1, "paid"),
        (2, "pending"),
    ]
    assert stored(spark, out, "invoice_line_items", "booking_id") == [1]
    assert [email["message_key"] for email in outbox(out, "mail")].count(
        "invoice/2"
    ) == 1


@pytest.mark.parametrize(
    ("error", "attempts"), [(CommitConflict, 3), (FileExistsError, 1)]
)
def test_retries_only_commit_conflicts_up_to_max_attempts(error, attempts):
    job = Mock(side_effect=error)
    with pytest.raises(error):
        retry_on_conflict(job)
    assert job.call_count == attempts


def test_new_invoice_transitions_from_pending_to_sent_to_paid(spark, tmp_path, out):
    data = extract(tmp_path, partners=[partner(1)], bookings=[completed(1, 3000)])
    monthly_cycle_run(spark, data, out)
    assert stored(spark, out, "invoices", "invoice_id", "amount", "status") == [
        (1, 450, "pending")
    ]

    (tmp_path / "receipts.json").write_text(json.dumps(receipt(1, 1)))
    add_file(data, "payment_events", [make_event("A", "X1")])
    monthly_cycle_run(
        spark,
        data,
        out,
        run_at=datetime(2025, 7, 15, 10),
        receipts_dir=str(tmp_path / "receipts.json"),
    )
    assert stored(
        spark, out, "invoices", "external_invoice_id", "sent_date", "status"
    ) == [("X1", datetime(2025, 6, 15, 11), "paid")]
    assert "payment_link/1" in [email["message_key"] for email in outbox(out, "mail")]
    assert stored(spark, out, "notifications", "title") == [
        "Invoice Created",
        "Invoice Paid",
    ]


def test_cycle_sends_failed_and_real_time_invoices_to_partners(spark, tmp_path, out):
    first_attempt = {"external_invoice_id": "OLD", "sent_date": "2025-05-15 11:00"}
    data = extract(
        tmp_path,
        partners=[partner(1), partner(2)],
        bookings=[completed(1, 1000), completed(2, 1000, invoiced=True), booking(3, 2)],
        invoices=[
            invoice(1, status="failed", booking_id=1),
            invoice(2, status="failed", billing_cycle="2025-06-01", **first_attempt),
        ],
        invoice_line_items=[line(1, 2, 2)],
        provider_receipts=[receipt(1, 2, **first_attempt)],
        verification_forms=[make_form(1, 2)],
        api_requests=[
            make_request(
                1,
                "form_submit",
                {"status_3": "completed", "final_revenue_3": "10"},
                token="token-1",
            )
        ],
    )
    submission_invoicing_stream(spark, data, out)
    monthly_cycle_run(spark, data, out)
    assert stored(spark, out, "invoices", "status") == ["pending"] * 3
    assert stored(spark, out, "quarantine", "source_id", "reason") == [
        (1, "before_retry")
    ]

    add_file(
        data,
        "provider_receipts",
        [receipt(invoice_id + 1, invoice_id) for invoice_id in (1, 2, 3)],
    )
    monthly_cycle_run(spark, data, out, run_at=datetime(2025, 6, 16, 10))
    assert stored(spark, out, "invoices", "external_invoice_id", "status") == [
        (f"X{n}", "sent") for n in (1, 2, 3)
    ]
    assert [document["message_key"] for document in outbox(out, "invoices")] == [
        "INV-1/2",
        "INV-2/2",
        "INV-3",
    ]
    link_bodies = [
        email["body"]
        for email in outbox(out, "mail")
        if email["message_key"].startswith("payment_link")
    ]
    assert [
        f'#X{invoice_id}"' in body
        for invoice_id, body in enumerate(link_bodies, start=1)
    ] == [True] * 3
