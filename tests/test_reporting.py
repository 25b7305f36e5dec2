import json
import re
import uuid
from datetime import date
from html.parser import HTMLParser

import pytest

from partnerledger import Policy
from partnerledger.jobs.reporting import (
    monthly_report_html,
    monthly_report_run,
    new_verification_forms,
)
from partnerledger.jobs.verification import verification_reminder_run
from partnerledger.operators import monthly_report
from tests.awkward import generate_edge_case_tables
from tests.support import (
    booking,
    read_export,
    extract,
    make_form,
    assemble_documents,
    outbox,
    partner,
    stored,
    values,
)


class EmailHTMLParser(HTMLParser):
    """Collect table cell text and HTTPS links from an HTML email."""

    def __init__(self, html: str):
        super().__init__()
        self.cells = []
        self.links = []
        self.in_cell = False
        self.feed(html)

    def handle_starttag(self, tag, attributes):
        self.in_cell = tag == "td"
        self.cells += [""] * self.in_cell
        self.links += [
            value
            for name, value in attributes
            if name == "href" and value.startswith("https")
        ]

    def handle_endtag(self, tag):
        self.in_cell = False

    def handle_data(self, data):
        if self.in_cell:
            self.cells[-1] += data


def get_scheduled_bookings_by_partner() -> dict[int, list[dict]]:
    tables = generate_edge_case_tables()
    bookings = sorted(
        tables["bookings"], key=lambda row: (row["service_date"], row["booking_id"])
    )
    ids = [row["partner_id"] for row in tables["partners"]]
    return {
        key: [
            row
            for row in bookings
            if row["partner_id"] == key and row["status"] == "scheduled"
        ]
        for key in ids
    }


@pytest.fixture
def data(tmp_path):
    return extract(
        tmp_path,
        partners=[
            partner(1),
            partner(2),
            partner(3),
            partner(4, partner_email="no address"),
        ],
        bookings=[
            booking(1),
            booking(2, service_date="2025-03-01"),
            booking(3, service_date="2025-07-04"),
            booking(4, 2),
            booking(5, 4),
        ],
        verification_forms=[make_form(7, 2), make_form(8, 3)],
        monthly_traffic_reports=[
            {
                "report_id": 1,
                "partner_id": 1,
                "report_month": "2025-05-01",
                "traffic_delivered": 812,
            }
        ],
    )


def test_report_run_emails_each_partner_with_valid_address_exactly_once(
    spark, data, out, stop_at
):
    with stop_at("outbox/mail"):
        monthly_report_run(spark, data, out)
    forms = stored(
        spark,
        out,
        "verification_forms",
        "form_id",
        "partner_id",
        "status",
        "unique_token",
    )
    assert [row[:3] for row in forms] == [
        (7, 2, "sent"),
        (8, 3, "sent"),
        (9, 1, "sent"),
        (10, 4, "sent"),
    ]
    (summary,) = read_export(spark, out, "monthly_report_run_summary")
    assert [
        summary[name]
        for name in ("reported", "failed", "forms_created", "forms_reused")
    ] == [3, 1, 2, 1]

    assert values(monthly_report_run(spark, data, out), "form_action") == [
        "none",
        "reused",
        "reused",
        "reused",
    ]
    assert (
        stored(
            spark,
            out,
            "verification_forms",
            "form_id",
            "partner_id",
            "status",
            "unique_token",
        )
        == forms
    )
    emails = outbox(out, "mail")
    base_url = Policy().form_url
    assert [EmailHTMLParser(email["body"]).links for email in emails] == [
        [base_url + forms[2][3]],
        [base_url + "token-7"],
        [],
    ]
    assert (
        "<b>812</b> visitors" in emails[0]["body"]
        and "June 15, 2025" in emails[0]["body"]
    )
    assert "<table" not in emails[2]["body"]
    assert [
        error["partner_id"] for error in read_export(spark, out, "report_errors")
    ] == [4]
    report = json.loads(
        assemble_documents(read_export(spark, out, "report_data"), "partner_id")[1]
    )
    assert report["traffic_delivered"] == 812 and forms[2][3] not in str(report)
    assert [
        [row["booking_id"] for row in report[name]]
        for name in ("to_verify", "upcoming")
    ] == [[2, 1], [3]]


def test_new_forms_list_all_unverified_bookings_and_persist_tokens(
    spark, awkward, out, many_slices
):
    partners_with_form = {
        row["partner_id"]
        for row in generate_edge_case_tables()["verification_forms"]
        if row["report_month"] == "2025-05-01"
    }
    unverified_ids_by_partner = {
        partner_id: [
            row["booking_id"] for row in rows if row["service_date"] <= "2025-06-15"
        ]
        for partner_id, rows in get_scheduled_bookings_by_partner().items()
    }
    expected = [
        (
            partner_id,
            date(2025, 5, 1),
            len(booking_ids),
            json.dumps({"retreats": booking_ids}, separators=",:"),
        )
        for partner_id, booking_ids in unverified_ids_by_partner.items()
        if booking_ids and partner_id not in partners_with_form
    ]
    forms_df = new_verification_forms(spark, awkward, out)
    assert (
        values(forms_df, "partner_id", "report_month", "booking_count", "form_data")
        == expected
    )

    tokens = set(values(forms_df, "unique_token"))
    assert len(tokens) == len(expected) and all(
        uuid.UUID(token).version == 4 for token in tokens
    )
    assert new_verification_forms(spark, awkward, out).isEmpty()
    assert tokens <= set(stored(spark, out, "verification_forms", "unique_token"))
    assert tokens.isdisjoint(
        values(new_verification_forms(spark, awkward), "unique_token")
    )


def test_each_partner_gets_one_email_listing_all_scheduled_bookings(
    spark, awkward, out, many_slices
):
    policy = Policy(lines_per_part=4, form_url="https://forms.test/")
    emails = values(
        monthly_report_html(spark, awkward, out, policy=policy),
        "partner_id",
        "subject",
        "html",
    )
    forms = stored(
        spark, out, "verification_forms", "partner_id", "report_month", "unique_token"
    )
    tokens = {
        partner_id: token
        for partner_id, month, token in forms
        if month == date(2025, 5, 1)
    }
    scheduled = get_scheduled_bookings_by_partner()
    assert [email[:2] for email in emails] == [
        (key, "Monthly Partner Report - May 2025") for key in scheduled
    ]
    for partner_id, _, html in emails:
        parser, bookings = EmailHTMLParser(html), scheduled[partner_id]
        assert parser.cells[0::4] == [row["guest_name"] for row in bookings]
        assert parser.cells[2::4] == [
            "$" + row["expected_net_revenue"] for row in bookings
        ]
        due_flags = {row["service_date"] <= "2025-06-15" for row in bookings}
        assert parser.links == (
            [f"https://forms.test/{tokens[partner_id]}"] if True in due_flags else []
        )
        assert html.count("<table") == html.count("</table>") == len(due_flags)
        assert html.count("<html") == 1 and html.endswith("</html>\n")


def test_part_size_does_not_affect_emails_report_data_or_forms(
    spark, awkward, tmp_path, many_slices
):
    outputs = []
    for part_size in (2, 5000):
        out = str(tmp_path / f"parts-of-{part_size}")
        monthly_report_run(spark, awkward, out, policy=Policy(lines_per_part=part_size))
        emails = [
            (email["subject"], re.sub("verify/[-0-9a-f]{36}", "", email["body"]))
            for email in outbox(out, "mail")
        ]
        reports = assemble_documents(
            read_export(spark, out, "report_data"), "partner_id"
        )
        outputs.append(
            (
                emails,
                reports,
                stored(spark, out, "verification_forms", "form_id", "form_data"),
            )
        )
    assert outputs[0] == outputs[1]
    for partner_id, bookings in get_scheduled_bookings_by_partner().items():
        report = json.loads(outputs[0][1][partner_id])
        reported_ids = [
            row["booking_id"] for row in report["to_verify"] + report["upcoming"]
        ]
        assert reported_ids == [row["booking_id"] for row in bookings]


def test_partner_with_5001_bookings_gets_one_email_and_one_complete_form(
    spark, tmp_path, out
):
    data = extract(
        tmp_path,
        partners=[partner(1)],
        bookings=[booking(booking_id) for booking_id in range(5001)],
    )
    monthly_report_run(spark, data, out)
    (email,) = outbox(out, "mail")
    assert email["subject"] == "Monthly Partner Report - May 2025"
    assert EmailHTMLParser(email["body"]).cells[0::4] == [
        f"Guest {booking_id}" for booking_id in range(5001)
    ]
    (form_data,) = stored(spark, out, "verification_forms", "form_data")
    assert json.loads(form_data) == {"retreats": list(range(5001))}


def test_oversized_form_raises_and_valid_form_is_stored_as_returned(
    spark, tmp_path, out, monkeypatch
):
    data = extract(
        tmp_path,
        partners=[partner(1)],
        bookings=[booking(booking_id) for booking_id in range(1, 6)],
    )
    monkeypatch.setattr(monthly_report, "MAX_FORM_BOOKINGS", 4)
    with pytest.raises(Exception, match="the 5 bookings of partner 1 do not fit"):
        new_verification_forms(spark, data, out)
    monkeypatch.undo()
    form_data = values(new_verification_forms(spark, data, out), "form_data")
    assert (
        form_data
        == stored(spark, out, "verification_forms", "form_data")
        == ['{"retreats":[1,2,3,4,5]}']
    )


def test_report_month_is_truncated_to_month_start(spark, data, out):
    mid_may = date(2025, 5, 20)
    assert values(
        new_verification_forms(spark, data, out, report_month=mid_may), "partner_id"
    ) == [1, 4]
    for job in (monthly_report_html, monthly_report_run, verification_reminder_run):
        job(spark, data, out, report_month=mid_may)
    assert (
        stored(spark, out, "verification_forms", "report_month", "status")
        == [(date(2025, 5, 1), "overdue")] * 4
    )
