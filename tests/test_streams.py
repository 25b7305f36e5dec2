"""Streams give the same tables however their input is cut up, ordered, repeated or interrupted."""

import os
import random
from datetime import date, datetime
from pathlib import Path
from unittest.mock import patch

import pytest

from partnerledger import Ledger, streaming
from partnerledger.equivalents import equivalent_sql
from partnerledger.jobs import bookkeeping
from partnerledger.jobs.invoicing import (
    consolidated_invoicing_run,
    pending_invoice_dispatch,
)
from partnerledger.jobs.reporting import new_verification_forms
from partnerledger.jobs.traffic import traffic_csv_import, traffic_insert_missing
from partnerledger.jobs.verification import verification_submission_run
from partnerledger.sources.ledger import CommitConflict
from partnerledger.streaming.bookings import booking_stats_stream, portal_booking_stream
from partnerledger.streaming.forms import form_response_stream
from partnerledger.streaming.invoicing import submission_invoicing_stream
from partnerledger.streaming.payments import (
    payment_event_windows_stream,
    payment_webhook_stream,
)
from partnerledger.streaming.runner import MAX_BATCH_ATTEMPTS, Pace
from partnerledger.streaming.traffic import traffic_upload_stream
from tests.awkward import generate_edge_case_tables
from tests.support import (
    add_file,
    assert_same_rows,
    booking,
    completed,
    make_event,
    extract,
    make_form,
    inject_concurrent_commit,
    invoice,
    partner,
    make_request,
    run_sql,
    stored,
    traffic,
    make_upload,
    values,
)

ONE_FILE_PER_BATCH = Pace(files_per_batch=1)


@pytest.fixture
def disturbed(spark, tmp_path, out):
    """Run a stream over shuffled input in three batches, dying once between its own commit and Spark's."""

    def run(stream, *feeds: str) -> str:
        tables = generate_edge_case_tables()
        shuffled = {
            feed: random.Random(5).sample(tables[feed], len(tables[feed]))
            for feed in feeds
        }
        data = extract(
            tmp_path, **tables | {feed: rows[0::3] for feed, rows in shuffled.items()}
        )
        release = Ledger._release_outbox

        def die_after_a_batch(ledger):
            if stream.__name__ in ledger.tables.manifest.marks:
                raise RuntimeError("stopped on purpose")
            release(ledger)

        with patch.object(Ledger, "_release_outbox", die_after_a_batch), pytest.raises(
            Exception, match="on purpose"
        ):
            stream(spark, data, out, pace=ONE_FILE_PER_BATCH)
        for start in (1, 2):
            for feed, rows in shuffled.items():
                add_file(data, feed, rows[start::3])
        assert_same_rows(
            stream(spark, data, out, pace=ONE_FILE_PER_BATCH),
            run_sql(equivalent_sql(stream), data),
        )
        assert Ledger(spark, data, out).tables.manifest.marks[stream.__name__] == 2
        return data

    return run


@pytest.mark.parametrize(
    "stream, feeds",
    [
        (payment_webhook_stream, ["payment_events"]),
        (payment_event_windows_stream, ["payment_events"]),
        (booking_stats_stream, ["api_requests"]),
        (form_response_stream, ["api_requests", "verification_forms"]),
    ],
)
def test_the_result_does_not_depend_on_delivery(disturbed, stream, feeds):
    disturbed(stream, *feeds)


def test_each_portal_request_is_written_exactly_once(spark, disturbed, out):
    data = disturbed(portal_booking_stream, "api_requests")
    reasons = stored(spark, out, "portal_requests", "reason")
    added = sorted(
        set(stored(spark, out, "bookings", "booking_id"))
        - set(stored(spark, data, "bookings", "booking_id"))
    )
    entries = Ledger(spark, data, out)["notifications"].filter(
        "title = 'New Booking Reported'"
    )
    assert len(added) == reasons.count(None) > 0
    assert values(entries, "related_booking_id") == added
    assert stored(spark, out, "quarantine", "reason") == [
        reason for reason in reasons if reason
    ]


def test_streamed_uploads_leave_the_tables_of_the_batch_import(
    spark, disturbed, out, tmp_path
):
    data = disturbed(traffic_upload_stream, "traffic_uploads")
    batch = str(tmp_path / "batch")
    traffic_csv_import(spark, data, batch)
    traffic = (
        "monthly_traffic_reports",
        "partner_id",
        "report_month",
        "traffic_delivered",
        "warm_leads_sent",
        "created_at",
    )
    for table in (traffic, ("upload_history",), ("quarantine",)):
        assert stored(spark, out, *table) == stored(spark, batch, *table)


def test_streamed_submissions_leave_the_tables_of_the_batch_run_plus_their_invoices(
    spark, disturbed, out, tmp_path
):
    data = disturbed(submission_invoicing_stream, "api_requests")
    batch = str(tmp_path / "batch")
    verdict_counts = dict(
        values(
            verification_submission_run(spark, data, batch),
            "booking_id",
            "verdict_count",
        )
    )
    streamed = Ledger(spark, data, out)
    batched = Ledger(spark, data, batch)
    for table in ("verification_forms", "quarantine", "request_log"):
        assert values(streamed[table]) == values(batched[table])

    issued = streamed["submission_invoices"]
    lines = streamed["invoice_line_items"].join(
        batched["invoice_line_items"], "line_item_id", "left_anti"
    )
    invoices = streamed["invoices"].join(batched["invoices"], "invoice_id", "left_anti")
    assert values(invoices, "invoice_id", "partner_id", "amount") == values(
        issued, "invoice_id", "partner_id", "amount"
    )
    assert (
        values(lines.groupBy("invoice_id").count())
        == values(issued, "invoice_id", "line_count")
        != []
    )
    expected = {row.booking_id: row.asDict() for row in batched["bookings"].collect()}
    for booking_id, billed_at in values(lines, "booking_id", "created_at"):
        last_verdict = (
            expected[booking_id]["updated_at"]
            if verdict_counts[booking_id]
            else billed_at
        )
        expected[booking_id] |= {
            "invoiced": True,
            "updated_at": max(billed_at, last_verdict),
        }
    assert {
        row.booking_id: row.asDict() for row in streamed["bookings"].collect()
    } == expected


@pytest.mark.parametrize(
    "handed_over, billed", [(False, (2, 1, 150)), (True, (1, 2, 300))]
)
def test_a_late_earlier_form_replaces_an_invoice_unless_the_provider_has_it(
    spark, tmp_path, out, handed_over, billed
):
    def submit(number):
        answers = {
            f"status_{number}": "completed",
            f"final_revenue_{number}": f"{number}000",
        }
        return make_request(number, "form_submit", answers, token=f"token-{number}")

    forms = [make_form(1, report_month="2025-04-01"), make_form(2)]
    data = extract(
        tmp_path,
        partners=[partner(1)],
        bookings=[booking(1), booking(2)],
        verification_forms=forms,
        api_requests=[submit(2)],
    )
    submission_invoicing_stream(spark, data, out)
    if handed_over:
        pending_invoice_dispatch(spark, data, out)
    add_file(data, "api_requests", [submit(1), submit(2)])
    submission_invoicing_stream(spark, data, out)
    invoice_id, booking_id, amount = billed
    assert stored(spark, out, "invoices", "invoice_id", "amount") == [
        (invoice_id, amount)
    ]
    assert stored(
        spark, out, "invoice_line_items", "invoice_id", "booking_id", "line_item_amount"
    ) == [billed]
    states = stored(spark, out, "bookings", "booking_id", "status", "invoiced")
    assert states == [(number, "completed", number == booking_id) for number in (1, 2)]


def test_unusable_deliveries_become_dead_letters(spark, tmp_path, out):
    deliveries = [
        make_event("A", "X1"),
        make_event("B", "X9"),
        make_event("C", None),
        make_event("D", "X1", body="{cut"),
        make_event("E", "X9", "CREATED"),
        make_event("F", "X2", body=make_event("F", "X2")["body"] + ",null] junk"),
    ]
    invoices = [invoice(number, external_invoice_id=f"X{number}") for number in (1, 2)]
    data = extract(tmp_path, invoices=invoices, payment_events=deliveries)
    assert values(payment_webhook_stream(spark, data, out), "invoice_id", "status") == [
        (1, "paid"),
        (2, "sent"),
    ]
    assert dict(stored(spark, out, "payment_dead_letters", "event_id", "reason")) == {
        "B": "unknown_invoice",
        "C": "missing_id",
        "D": "unreadable",
        "F": "unreadable",
    }


def test_a_stream_repeats_its_batch_when_another_job_commits_meanwhile(
    spark, tmp_path, out
):
    data = extract(
        tmp_path,
        partners=[partner(1)],
        bookings=[completed(1, 1000)],
        invoices=[invoice(1, external_invoice_id="X1")],
        payment_events=[make_event("A", "X1"), make_event("B", "X9")],
    )
    with inject_concurrent_commit(
        consolidated_invoicing_run,
        streaming.payments,
        "_apply_payments",
        spark,
        data,
        out,
    ):
        assert values(
            payment_webhook_stream(spark, data, out), "invoice_id", "status"
        ) == [(1, "paid"), (2, "pending")]
    assert stored(spark, out, "payment_dead_letters", "event_id") == ["B"]


def test_a_stream_that_keeps_losing_backs_off_then_fails_and_loses_nothing(
    spark, tmp_path, out
):
    data = extract(
        tmp_path,
        invoices=[invoice(1, external_invoice_id="X1")],
        payment_events=[make_event("A", "X1")],
    )
    always_overtaken = patch.object(
        streaming.payments, "_apply_payments", side_effect=CommitConflict("overtaken")
    )
    with always_overtaken, patch.object(bookkeeping, "time") as clock, pytest.raises(
        Exception, match="overtaken"
    ):
        payment_webhook_stream(spark, data, out)
    pauses = [call.args[0] for call in clock.sleep.call_args_list]
    assert len(pauses) == MAX_BATCH_ATTEMPTS - 1 and pauses == sorted(pauses)
    assert values(payment_webhook_stream(spark, data, out), "status") == ["paid"]


def test_running_tallies_take_in_what_other_jobs_write_meanwhile(spark, tmp_path, out):
    data = extract(
        tmp_path,
        partners=[partner(1), partner(2)],
        bookings=[booking(1), booking(2)],
        verification_forms=[make_form(1)],
        monthly_traffic_reports=[traffic(1)],
        traffic_uploads=[
            make_upload(
                1,
                "partner_email,traffic_delivered,warm_leads_sent\np1@test.example,30,4",
            )
        ],
        api_requests=[
            make_request(1, "form_submit", {"status_1": "completed"}, token="token-1"),
            make_request(2, "booking_delete", booking_id=2),
        ],
    )
    with inject_concurrent_commit(
        verification_submission_run,
        streaming.bookings,
        "_revise_figures",
        spark,
        data,
        out,
    ):
        assert values(
            booking_stats_stream(spark, data, out), "booking_count", "completed_count"
        ) == [(1, 1)]
    with inject_concurrent_commit(
        traffic_insert_missing, streaming.traffic, "_import_chunks", spark, data, out
    ):
        assert values(traffic_upload_stream(spark, data, out)) == [
            (date(2025, 5, 1), 2, 1, 30, 4)
        ]


def test_the_form_stream_follows_forms_that_other_jobs_add_and_close(
    spark, tmp_path, out
):
    data = extract(
        tmp_path,
        partners=[partner(2)],
        bookings=[booking(1, 2)],
        verification_forms=[make_form(1)],
    )
    form_response_stream(spark, data, out)
    (token,) = values(new_verification_forms(spark, data, out), "unique_token")
    states = dict(
        values(form_response_stream(spark, data, out), "unique_token", "response_state")
    )
    assert states == {"token-1": "timed_out", token: "waiting"}

    add_file(
        data, "api_requests", [make_request(1, "form_submit", {}, token="token-1")]
    )
    verification_submission_run(spark, data, out)
    add_file(
        data,
        "api_requests",
        [
            make_request(
                2, "form_submit", {}, token=token, received_at="2025-06-15 09:30"
            )
        ],
    )
    assert values(
        form_response_stream(spark, data, out), "unique_token", "response_state"
    ) == [(token, "answered")]
    assert values(
        form_response_stream(spark, out), "unique_token", "response_state"
    ) == [(token, "answered")]


def test_a_booking_billed_without_a_verdict_is_touched(spark, tmp_path, out):
    data = extract(
        tmp_path,
        partners=[partner(1)],
        bookings=[completed(1, 1000, updated_at="2025-04-02 08:00"), booking(2)],
        verification_forms=[make_form(1)],
        api_requests=[make_request(1, "form_submit", {}, token="token-1")],
    )
    submission_invoicing_stream(spark, data, out)
    states = stored(spark, out, "bookings", "booking_id", "invoiced", "updated_at")
    assert states == [(1, True, datetime(2025, 6, 11, 12, 1)), (2, False, None)]


def test_waiting_forms_time_out_without_new_input(spark, tmp_path, out):
    data = extract(
        tmp_path, verification_forms=[make_form(1, sent_date="2025-06-13 09:00")]
    )
    assert values(form_response_stream(spark, data, out), "response_state") == [
        "waiting"
    ]
    assert values(
        form_response_stream(spark, data, out, run_at=datetime(2025, 6, 16, 9)),
        "response_state",
    ) == ["timed_out"]


def test_booking_figures_follow_the_day_and_drop_a_partner_without_bookings(
    spark, tmp_path, out
):
    bookings = [booking(1, service_date="2025-06-16"), booking(2, 2)]
    data = extract(
        tmp_path,
        bookings=bookings,
        api_requests=[make_request(1, "booking_delete", booking_id=2)],
    )
    for day, expected in ((15, [(1, 1, 0)]), (16, [(1, 0, 1)])):
        figures = booking_stats_stream(spark, data, out, today=date(2025, 6, day))
        assert (
            values(figures, "partner_id", "upcoming_count", "needs_verification_count")
            == expected
        )


def test_a_ledger_that_is_ahead_of_its_checkpoint_is_refused(spark, tmp_path, out):
    data = extract(tmp_path, payment_events=[make_event("A", "X1")])
    with Ledger(spark, data, out).commit("restored") as commit:
        commit.manifest.marks["payment_event_windows_stream"] = 0
    assert not Path(out, "_streams").exists()
    with pytest.raises(Exception, match="checkpoint"):
        payment_event_windows_stream(spark, data, out)


def test_a_missing_feed_is_an_error_and_not_an_idle_stream(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        payment_event_windows_stream(spark, str(tmp_path))


def test_a_file_that_arrives_with_an_old_timestamp_is_still_read(spark, tmp_path, out):
    data = extract(tmp_path, payment_events=[make_event("A", "X1")])
    payment_event_windows_stream(spark, data, out)
    add_file(data, "payment_events", [make_event("B", "X1")])
    os.utime(max(Path(data, "payment_events.parquet").iterdir()), (1e9, 1e9))
    assert values(payment_event_windows_stream(spark, data, out), "event_count") == [2]


@pytest.mark.parametrize(
    "stream, table",
    [
        (payment_event_windows_stream, "payment_event_days"),
        (payment_webhook_stream, "payment_dead_letters"),
    ],
)
def test_a_ledger_started_from_another_counts_no_delivery_twice(
    spark, tmp_path, out, stream, table
):
    stream(spark, extract(tmp_path, payment_events=[make_event("A", "X1")]), out)
    stream(spark, out, str(tmp_path / "branch"))
    assert (
        stored(spark, str(tmp_path / "branch"), table)
        == stored(spark, out, table)
        != []
    )
