"""Build each partner's monthly report and the accompanying verification form."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partnerledger.functions import rules
from partnerledger.functions.dates import format_long_date, format_long_month, moment
from partnerledger.functions.money import null_to_zero, sum_if
from partnerledger.functions.parts import (
    part_numbers,
    build_part_text,
    to_unclosed_json,
)
from partnerledger.functions.text import (
    escape_html,
    format_template,
    first_matching_label,
)
from partnerledger.operators.attempts import message_id
from partnerledger.operators.joins import lookup_join, semi_join
from partnerledger.operators.mail import build_form_url, build_html_emails
from partnerledger.operators.ordering import paginate, concat_pages
from partnerledger.operators.rows import first_per_key, last_per_key, union_by_name
from partnerledger.operators.traffic import COUNT_COLUMNS
from partnerledger.policy import Policy

BOOKING_ORDER = ("service_date", "booking_id")
LISTED_BOOKING_COLUMNS = (
    "booking_id",
    "guest_name",
    "service_date",
    "expected_net_revenue",
)

# A stored value is limited to 2 GiB, and each ID takes up to 21 bytes including its comma.
MAX_FORM_BOOKINGS = 100_000_000

# Subject and body templates for the report email.
SUBJECT = "Monthly Partner Report - {month}"
TRAFFIC_TEXT = "<p>In {month} we sent you <b>{traffic_delivered}</b> visitors and <b>{warm_leads_sent}</b> warm leads.</p>"
FORM_TEXT = (
    "<p>{to_verify_count} booking(s) have reached their date. Please tell us by <b>{day}</b> which were completed,"
    ' canceled or rescheduled, and what the completed ones brought in.</p>\n<p><a href="{link}">Open the form</a></p>'
)
TABLE_START = (
    '\n<h2>{heading}</h2>\n<table cellpadding="4">\n'
    "<tr><th>Guest</th><th>Date</th><th>Expected revenue</th><th>Status</th></tr>\n"
)
TABLE_END = "\n</table>"
TABLE_ROW = "<tr><td>{guest_html}</td><td>{date_text}</td><td>{revenue_text}</td><td>{status_text}</td></tr>"


def get_form_tokens(forms: DataFrame, report_month: date) -> DataFrame:
    """Return the ``unique_token`` of each partner's form for ``report_month``."""
    monthly_forms = forms.filter(F.col("report_month") == report_month).select(
        "partner_id", "form_id", "unique_token"
    )
    return first_per_key(
        monthly_forms, ["partner_id"], ["form_id", "unique_token"]
    ).drop("form_id")


def build_id_pages_for_missing_forms(
    partners: DataFrame,
    bookings: DataFrame,
    forms: DataFrame,
    today: date,
    report_month: date,
) -> DataFrame:
    """Paginate the IDs of bookings that need verification, for each partner with no form for ``report_month``."""
    partners_without_form = partners.select("partner_id").join(
        get_form_tokens(forms, report_month), "partner_id", "left_anti"
    )
    bookings_to_verify = semi_join(
        bookings.filter(rules.needs_verification(today)), partners_without_form
    )
    return paginate(
        bookings_to_verify, ["partner_id"], BOOKING_ORDER, F.col("booking_id")
    )


def build_id_pages_from_reports(
    headers: DataFrame, booking_pages: DataFrame, today: date
) -> DataFrame:
    """Build ID pages like ``build_id_pages_for_missing_forms``, from report headers and ``build_booking_pages`` output."""
    partners_without_form = headers.filter("form_action = 'created'").selectExpr(
        "partner_id", "to_verify_count AS item_count"
    )
    booking_ids = _split_sections(today)["to_verify"]["booking_id"].alias("items")
    return lookup_join(
        booking_pages.select("partner_id", "page", "page_count", booking_ids),
        partners_without_form,
        "partner_id",
    )


def build_new_forms(
    id_pages: DataFrame, report_month: date, run_at: datetime
) -> DataFrame:
    """Build one form per partner in ``id_pages``, listing all its bookings in ``form_data``.

    Fails if a partner has more than ``MAX_FORM_BOOKINGS`` bookings.

    The token alone authorizes a form submission, so it comes from the JVM's secure random generator; Spark's
    ``uuid()`` is seeded and predictable. Each evaluation generates new tokens, so write the result only once.
    """
    size_limit_error = F.raise_error(
        format_template(
            "the {item_count} bookings of partner {partner_id} do not fit on one form"
        )
    )
    validated_items = F.when(
        F.col("item_count") <= MAX_FORM_BOOKINGS, F.col("items")
    ).otherwise(size_limit_error)
    return concat_pages(id_pages.withColumn("items", validated_items)).select(
        "partner_id",
        F.lit(report_month).alias("report_month"),
        F.lit("sent").alias("status"),
        moment(run_at).alias("sent_date"),
        F.col("item_count").alias("booking_count"),
        F.to_json(F.struct(F.col("items").alias("retreats"))).alias("form_data"),
        F.reflect(F.lit("java.util.UUID"), F.lit("randomUUID")).alias("unique_token"),
    )


def build_report_headers(
    partners: DataFrame,
    traffic: DataFrame,
    bookings: DataFrame,
    forms: DataFrame,
    today: date,
    report_month: date,
    policy: Policy,
) -> DataFrame:
    """Compute each partner's report metrics and ``form_action`` (``none``, ``reused`` or ``created``)."""
    monthly_traffic = traffic.filter(F.col("report_month") == report_month).select(
        "partner_id", "report_id", *COUNT_COLUMNS
    )
    section_conditions = {
        "upcoming": rules.is_upcoming(today),
        "to_verify": rules.needs_verification(today),
    }
    scheduled_totals = (
        bookings.filter(rules.status_is("scheduled"))
        .groupBy("partner_id")
        .agg(
            *(
                F.count_if(condition).alias(f"{name}_count")
                for name, condition in section_conditions.items()
            ),
            *(
                sum_if(condition, "expected_net_revenue").alias(f"{name}_revenue")
                for name, condition in section_conditions.items()
            ),
        )
    )
    joined = partners.select("partner_id", "partner_name", "partner_email")
    for lookup_df in (
        last_per_key(monthly_traffic, ["partner_id"], ["report_id"]),
        scheduled_totals,
        get_form_tokens(forms, report_month),
    ):
        joined = joined.join(lookup_df, "partner_id", "left")
    counts = {
        name: F.coalesce(name, F.lit(0))
        for name in (*COUNT_COLUMNS, "upcoming_count", "to_verify_count")
    }
    revenues = {
        name: null_to_zero(name) for name in ("upcoming_revenue", "to_verify_revenue")
    }
    has_form = F.col("unique_token").isNotNull()
    form_action = first_matching_label(
        none=F.col("to_verify_count") == 0, reused=has_form
    ).otherwise("created")
    email_columns = {
        "report_month": F.lit(report_month),
        "form_action": form_action,
        "reused_token": F.when(form_action == "reused", F.col("unique_token")),
        "subject": format_template(
            SUBJECT, month=format_long_month(F.lit(report_month))
        ),
        "deadline": F.lit(today.replace(day=policy.deadline_day)),
    }
    return (
        joined.withColumns(counts | revenues)
        .withColumns(email_columns)
        .drop("report_id", "unique_token")
    )


def build_booking_pages(
    scheduled_bookings: DataFrame, headers: DataFrame, policy: Policy
) -> DataFrame:
    """Paginate the scheduled bookings of each partner in ``headers`` by date, with ``lines_per_part`` items per page."""
    booking_counts = headers.selectExpr(
        "partner_id", "upcoming_count + to_verify_count AS count"
    )
    return paginate(
        scheduled_bookings,
        ["partner_id"],
        BOOKING_ORDER,
        F.struct(*LISTED_BOOKING_COLUMNS),
        policy.lines_per_part,
        booking_counts,
    )


def build_report_pages(
    headers: DataFrame,
    created: DataFrame,
    booking_pages: DataFrame,
    today: date,
    policy: Policy,
) -> DataFrame:
    """Join each booking page to its report header and form token, and split its items into two sections.

    The sections are ``to_verify`` and ``upcoming``; each has a ``_before`` column counting its items
    on earlier pages. ``created`` holds the forms created for this run. A partner with no scheduled
    bookings gets one page with empty sections.
    """
    empty_pages = headers.filter("upcoming_count + to_verify_count = 0").selectExpr(
        "partner_id", "1 AS page", "1 AS page_count"
    )
    headers_with_tokens = headers.join(
        created.select("partner_id", "unique_token"), "partner_id", "left"
    )
    page_offset = (F.col("page") - 1) * policy.lines_per_part
    columns = _split_sections(today) | {
        "unique_token": F.coalesce("reused_token", "unique_token"),
        "to_verify_before": F.least(page_offset, F.col("to_verify_count")),
        "upcoming_before": F.greatest(page_offset - F.col("to_verify_count"), F.lit(0)),
    }
    pages = lookup_join(
        union_by_name(booking_pages, empty_pages), headers_with_tokens, "partner_id"
    )
    return pages.withColumns(columns).drop("items", "item_count", "reused_token")


def format_booking_cells(booking: Column, today: date) -> dict[str, Column]:
    """Format the fields of a scheduled booking struct as report table cells."""
    return {
        "status_text": F.when(booking["service_date"] > today, "Scheduled").otherwise(
            "Needs Verification"
        ),
        "guest_html": escape_html(booking["guest_name"]),
        "date_text": format_long_date(booking["service_date"]),
        "revenue_text": format_template(
            "${amount}", amount=booking["expected_net_revenue"]
        ),
    }


def build_report_emails(pages: DataFrame, today: date, policy: Policy) -> DataFrame:
    """Build one HTML email per partner. Omits empty sections, and the form link if there is nothing to verify."""

    def render_table(section: str, heading: str, footer: Column) -> Column:
        html_rows = F.transform(
            section,
            lambda booking: format_template(
                TABLE_ROW, **format_booking_cells(booking, today)
            ),
        )
        return _render_section_fragment(
            section,
            html_rows,
            TABLE_START.format(heading=heading),
            "\n",
            F.concat(F.lit(TABLE_END), footer),
        )

    verification_request = format_template(
        "\n" + FORM_TEXT,
        day=format_long_date("deadline"),
        link=escape_html(build_form_url(policy)),
    )
    content = build_part_text(
        format_template(TRAFFIC_TEXT, month=format_long_month("report_month")),
        render_table("to_verify", "Bookings to verify", verification_request),
        render_table("upcoming", "Upcoming bookings", F.lit("")),
        closing="",
    )
    id_columns = message_id(
        format_template("report/{report_month}/{partner_id}"), "report_month"
    )
    return build_html_emails(
        pages, id_columns, F.col("subject"), content, policy, "report_month"
    )


def build_report_documents(pages: DataFrame) -> DataFrame:
    """Build one multipart JSON document per partner with its metrics and both sections, excluding the form token."""
    sections = ("to_verify", "upcoming")
    excluded_columns = {
        "page",
        "page_count",
        "unique_token",
        *sections,
        *(f"{section}_before" for section in sections),
    }
    header_json = to_unclosed_json(
        F.struct(
            *(column for column in pages.columns if column not in excluded_columns)
        )
    )
    empty_sections = (
        F.when(F.col(f"{section}_count") == 0, f',"{section}":[]')
        for section in sections
    )
    section_fragments = (
        _render_section_fragment(
            section,
            F.transform(section, lambda booking: F.to_json(booking)),
            f',"{section}":[',
            ",",
            "]",
        )
        for section in sections
    )
    body = build_part_text(
        F.concat_ws("", header_json, *empty_sections), *section_fragments, closing="}"
    )
    return pages.select("partner_id", *part_numbers(), body.alias("body"))


def _split_sections(today: date) -> dict[str, Column]:
    """Split a page's ``items`` into ``to_verify`` and ``upcoming``. In date order, bookings to verify come first."""
    items = F.coalesce("items", F.array())
    return {
        "to_verify": F.filter(items, lambda booking: booking["service_date"] <= today),
        "upcoming": F.filter(items, lambda booking: booking["service_date"] > today),
    }


def _render_section_fragment(
    section: str,
    rendered_items: Column,
    opening: str,
    separator: str,
    closing: Column | str,
) -> Column:
    """Render the current page's fragment of ``section``, or null if the page has no items in that section."""
    offset = F.col(f"{section}_before")
    item_count = F.size(section)
    prefix = F.when(offset == 0, opening).otherwise(separator)
    suffix = F.when(
        offset + item_count == F.col(f"{section}_count"), closing
    ).otherwise("")
    return F.when(
        item_count > 0,
        F.concat(prefix, F.array_join(rendered_items, separator), suffix),
    )
