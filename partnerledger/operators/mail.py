"""Build outbox emails from built-in and stored templates.

Every message has a ``message_key``, an idempotency key that identifies its triggering event so it is never queued twice.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partnerledger.functions.dates import format_long_date
from partnerledger.functions.parts import part_numbers, build_part_text
from partnerledger.functions.text import (
    escape_html,
    format_template,
    first_matching_label,
)
from partnerledger.operators.attempts import invoice_message_id, message_id
from partnerledger.policy import Policy

# Matches a placeholder in a stored template: <%= name %>.
PLACEHOLDER_PATTERN = r"(?U)<%= *(\w+) *%>"
TEMPLATE_REPLICATION_FACTOR = 128

EMAIL_HEADER_HTML = """<!DOCTYPE html>
<html lang="en">
<head><meta charset="utf-8"><title>{title}</title></head>
<body style="font: 15px/1.5 sans-serif; max-width: 44em; margin: auto">
<h1>{title}</h1>
<p>Dear {partner},</p>
"""
EMAIL_FOOTER_HTML = """
<p>Questions? Write to <a href="mailto:{office}">{office}</a>.<br>{sender}</p>
</body>
</html>
"""

# Subject and body templates for the built-in emails.
INVOICE_SUBJECT = "Invoice #{invoice_id} - Commission Payment Due"
INVOICE_TEXT = (
    "<p>Invoice #{invoice_id} covers {line_count} completed booking(s) and comes to <b>${amount}</b>, payable by"
    " <b>{due}</b>. The payment link follows as soon as our payment provider has issued it.</p>"
)
PAYMENT_LINK_TEXT = (
    "<p>Invoice #{invoice_id} for <b>${amount}</b> is payable by <b>{due}</b>.</p>\n"
    '<p><a href="{link}">View and pay the invoice</a></p>'
)
REMINDER_SUBJECT = "Reminder: Partner Verification Form Due"
REMINDER_TEXT = (
    "<p>We have not had your verification form yet. It is due on <b>{deadline_text}</b>.</p>\n"
    '<p><a href="{link}">Open the form</a></p>'
)


def build_form_url(policy: Policy) -> Column:
    """Build the form URL from the row's ``unique_token``."""
    return F.concat(
        F.lit(policy.form_url),
        F.replace(F.url_encode("unique_token"), F.lit("+"), F.lit("%20")),
    )


def build_html_emails(
    df: DataFrame,
    id_columns: list[Column],
    subject: Column,
    content: Column,
    policy: Policy,
    *passthrough_columns: str,
) -> DataFrame:
    """Wrap ``content`` in HTML emails identified by ``id_columns``. Requires ``partner_name`` and ``partner_email``.

    Each row is a complete email, or one page of an email if ``df`` has ``page`` and ``page_count`` columns.
    """
    if "page" not in df.columns:
        df = df.withColumns({"page": F.lit(1), "page_count": F.lit(1)})
    sender_email, sender_name = (
        escape_html(F.lit(text)) for text in (policy.sender_email, policy.sender_name)
    )
    body = build_part_text(
        format_template(
            EMAIL_HEADER_HTML,
            title=escape_html(subject),
            partner=escape_html("partner_name"),
        ),
        content,
        closing=format_template(
            EMAIL_FOOTER_HTML, office=sender_email, sender=sender_name
        ),
    )
    return df.select(
        *id_columns,
        "partner_id",
        *passthrough_columns,
        F.col("partner_email").alias("recipient_email"),
        subject.alias("subject"),
        *part_numbers(),
        body.alias("body"),
    )


def build_invoice_emails(invoices: DataFrame, policy: Policy) -> DataFrame:
    """Build emails notifying partners of their new invoices."""
    content = format_template(INVOICE_TEXT, due=format_long_date("due_date"))
    return build_html_emails(
        invoices,
        invoice_email_id_columns(),
        format_template(INVOICE_SUBJECT),
        content,
        policy,
    )


def build_payment_link_emails(invoices: DataFrame, policy: Policy) -> DataFrame:
    """Build emails linking to the ``payment_url`` of invoices that the payment provider has sent."""
    content = format_template(
        PAYMENT_LINK_TEXT,
        due=format_long_date("due_date"),
        link=escape_html("payment_url"),
    )
    return build_html_emails(
        invoices,
        invoice_message_id("link_key"),
        format_template(INVOICE_SUBJECT),
        content,
        policy,
    )


def invoice_email_id_columns() -> list[Column]:
    return invoice_message_id("mail_key")


def build_form_reminder_emails(forms: DataFrame, policy: Policy) -> DataFrame:
    """Build reminder emails for unsubmitted forms, including the form link and ``deadline_text``."""
    content = format_template(REMINDER_TEXT, link=escape_html(build_form_url(policy)))
    id_columns = message_id(
        format_template("form_reminder/{partner_id}/{report_month}/{form_id}"),
        "report_month",
    )
    return build_html_emails(
        forms, id_columns, format_template(REMINDER_SUBJECT), content, policy
    )


def render_templates(
    events: DataFrame, templates: DataFrame, id_column: str, **variables: Column
) -> DataFrame:
    """Render each template for every event whose ``days_waiting`` exceeds the template's send delay.

    The join is salted with a hash of ``id_column`` to distribute events evenly across replicated
    templates. ``variables`` maps the supported placeholder names to their values. The result adds
    ``template_key`` and ``outcome``, plus ``subject`` and ``html`` for rendered rows.

    Templates are parsed once, before the join, and rendered in a single pass, so substituted
    values are never scanned for placeholders. Values are HTML-escaped.
    """

    def parse_template(column: str) -> Column:
        return F.struct(
            F.split(column, PLACEHOLDER_PATTERN).alias("pieces"),
            F.regexp_extract_all(column, F.lit(PLACEHOLDER_PATTERN), 1).alias("tags"),
        )

    def substitute_variables(column: str) -> Column:
        variable_map = F.create_map(
            *(
                part
                for name, value in variables.items()
                for part in (F.lit(name), value.cast("string"))
            )
        )
        escaped_values = F.transform(
            f"{column}.tags", lambda placeholder: escape_html(variable_map[placeholder])
        )
        segments = F.zip_with(
            f"{column}.pieces",
            escaped_values,
            lambda literal, value: F.concat_ws("", literal, value),
        )
        return F.when(F.col("outcome") == "rendered", F.array_join(segments, ""))

    unknown_variables = F.array_except(
        F.concat("subject.tags", "html.tags"), F.lit(list(variables))
    )
    outcome = first_matching_label(
        inactive=~F.col("is_active").eqNullSafe(True),
        unknown_variable=F.size(unknown_variables) > 0,
    )
    salted_templates = templates.withColumns(
        {"subject": parse_template("subject"), "html": parse_template("html_body")}
    ).select(
        F.explode(F.sequence(F.lit(0), F.lit(TEMPLATE_REPLICATION_FACTOR - 1))).alias(
            "copy"
        ),
        "send_delay_days",
        "template_key",
        outcome.otherwise("rendered").alias("outcome"),
        "subject",
        "html",
    )
    joined = events.withColumn(
        "copy", F.pmod(F.hash(id_column), F.lit(TEMPLATE_REPLICATION_FACTOR))
    ).join(salted_templates, "copy")
    due_emails = joined.drop("copy").filter(
        F.col("days_waiting") > F.coalesce("send_delay_days", F.lit(0))
    )
    return due_emails.withColumns(
        {
            "subject": substitute_variables("subject"),
            "html": substitute_variables("html"),
        }
    ).drop("send_delay_days")
