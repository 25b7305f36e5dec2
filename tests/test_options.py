"""Tests for reports called with non-default arguments."""

from datetime import date
from decimal import Decimal

import pytest

from partnerledger import Policy
from partnerledger.plans import bookings, finance, forms, invoices, messages, partners
from tests.support import (
    booking,
    completed,
    extract,
    make_form,
    invoice,
    partner,
    values,
)


@pytest.mark.parametrize(
    "report",
    [
        bookings.booking_lifecycle_list,
        finance.partner_statement,
        invoices.invoice_details,
        invoices.invoice_listing,
        partners.partner_metrics,
        partners.partner_profile,
    ],
)
def test_partner_filter_returns_matching_rows_of_full_report(spark, awkward, report):
    expected = values(
        report(spark, awkward).filter("partner_id = 1").drop("sort_position")
    )
    assert (
        values(report(spark, awkward, partner_id=1).drop("sort_position"))
        == expected
        != []
    )


def test_reports_respect_row_limits_and_filters(spark, awkward):
    feed = messages.email_activity_feed(
        spark, awkward, newest=1, newest_per_partner=2, partner_id=1
    )
    assert values(feed, "feed", "sort_position", "partner_id") == [
        ("all", 1, 1),
        ("partner", 1, 1),
        ("partner", 2, 1),
    ]
    assert values(finance.top_partners(spark, awkward, count=3), "sort_position") == [
        1,
        2,
        3,
    ]
    assert values(
        messages.template_catalog(spark, awkward, template_key="off"), "template_key"
    ) == ["off"]


def test_search_is_case_insensitive_accent_sensitive_and_treats_wildcards_literally(
    spark, tmp_path
):
    names = ["Émile 100%", "Emile", "Émile 1000"]
    data = extract(
        tmp_path,
        partners=[partner(i, partner_name=name) for i, name in enumerate(names)],
    )
    for search, expected_ids in (("éMILE", {0, 2}), ("0%", {0})):
        assert (
            set(
                values(
                    partners.partner_status_filter(spark, data, search=search),
                    "partner_id",
                )
            )
            == expected_ids
        )


def test_report_periods_use_given_date_and_policy(spark, tmp_path):
    data = extract(
        tmp_path,
        partners=[partner(1)],
        bookings=[
            completed(1, 1000, service_date="2023-02-28"),
            booking(2, service_date="2024-03-07"),
        ],
        invoices=[invoice(1, due_date="2024-02-26")],
        verification_forms=[make_form(1)],
    )
    today = date(2024, 2, 29)
    policy = Policy(standard_rate=Decimal(10), payment_grace_days=2)
    assert values(finance.monthly_revenue(spark, data, today=today, policy=policy)) == [
        ("2023-02", 1, 1000, 100)
    ]
    assert values(
        invoices.invoice_aging(spark, data, today=today, policy=policy), "oldest_days"
    ) == [3]
    assert values(
        bookings.upcoming_bookings(spark, data, today=today, days_ahead=7), "days_until"
    ) == [7]
    assert values(
        forms.form_window_bookings(spark, data, today=today, months_back=12),
        "booking_id",
    ) == [1, 2]
