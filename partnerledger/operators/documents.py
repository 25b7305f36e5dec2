"""Build the provider's nested JSON documents from invoices that include their attempt and partner contact."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partnerledger.functions import rules
from partnerledger.functions.dates import format_long_month
from partnerledger.functions.money import null_to_zero
from partnerledger.functions.parts import (
    part_numbers,
    build_part_text,
    to_unclosed_json,
)
from partnerledger.functions.text import format_template
from partnerledger.operators.attempts import invoice_message_id
from partnerledger.operators.joins import lookup_join
from partnerledger.operators.ordering import paginate
from partnerledger.operators.rows import named
from partnerledger.policy import Policy

# Templates for partner-facing invoice text.
INVOICE_NUMBER = "INV-{invoice_id}"
MONTHLY_INVOICE_NOTE = (
    "Monthly commission invoice for {month}\n{item_count} completed retreat{plural}"
)
LINE_NAME = "Retreat - {guest_name}"
LINE_DESCRIPTION = "Date: {day}\nRevenue: ${revenue}\nCommission: {terms}"
FLAT_TERMS = "Flat rate: ${flat}"
PERCENTAGE_TERMS = "{rate}% of ${revenue}"
SINGLE_BOOKING_NOTE = "Commission on the stay of {guest_name} on {service_date}"
SINGLE_BOOKING_DESCRIPTION = (
    "{rate}% commission for completed retreat\nGuest: {guest_name}\nRetreat Date: {service_date}\n"
    "Net Revenue: ${final_net_revenue}"
)

LINE_ORDER = ("service_date", "booking_id", "line_item_id")


def build_consolidated_pages(
    invoices: DataFrame, line_items: DataFrame, policy: Policy
) -> DataFrame:
    """Return one row per page of ``items`` for consolidated invoices that have line items.

    If ``invoices`` has ``line_count``, counting is skipped and all line items must belong to those invoices.
    """
    terms = F.when(
        F.col("commission_type") == "flat_rate",
        format_template(FLAT_TERMS, flat=null_to_zero("flat_rate_amount")),
    )
    terms = terms.otherwise(
        format_template(PERCENTAGE_TERMS, rate=rules.effective_rate(policy))
    )
    description = format_template(
        LINE_DESCRIPTION, day=F.date_format("service_date", "M/d/yyyy"), terms=terms
    )
    line_counts = (
        invoices.selectExpr("invoice_id", "line_count AS count")
        if "line_count" in invoices.columns
        else None
    )
    item = _item(description, "line_item_amount")
    pages = paginate(
        line_items, ["invoice_id"], LINE_ORDER, item, policy.lines_per_part, line_counts
    )
    headers = _select_invoice_headers(invoices.filter(rules.is_consolidated()))
    plural = F.when(F.col("item_count") > 1, "s").otherwise("")
    return lookup_join(pages, headers, "invoice_id").withColumn(
        "note",
        format_template(
            MONTHLY_INVOICE_NOTE,
            month=format_long_month("billing_cycle"),
            plural=plural,
        ),
    )


def build_single_booking_pages(
    invoices: DataFrame, bookings: DataFrame, policy: Policy
) -> DataFrame:
    """Return one page per single-booking invoice. ``description`` is null if the booking has no final revenue."""
    booking_details = bookings.select(
        "booking_id", "guest_name", "service_date", "final_net_revenue"
    )
    headers = _select_invoice_headers(invoices.filter(F.col("booking_id").isNotNull()))
    description = format_template(
        SINGLE_BOOKING_DESCRIPTION, rate=F.lit(f"{policy.standard_rate.normalize():f}")
    )
    return lookup_join(headers, booking_details, "booking_id").withColumns(
        {
            "note": format_template(SINGLE_BOOKING_NOTE),
            "description": description,
            "items": F.array(_item(description, "total")),
            "page": F.lit(1),
            "page_count": F.lit(1),
        }
    )


def build_provider_documents(
    pages: DataFrame, today: date, policy: Policy
) -> DataFrame:
    """Build one outbox message per invoice, with a JSON body in the provider's invoicing format."""
    currency = F.lit(policy.currency)

    def money_struct(value: Column) -> Column:
        return _named_struct(currency_code=currency, value=value)

    def serialize_item(item: Column) -> Column:
        return F.to_json(
            item.withField("unit_amount", money_struct(item["value"])).dropFields(
                "value"
            )
        )

    header = _named_struct(
        detail=_named_struct(
            invoice_number=F.col("invoice_number"),
            invoice_date=F.lit(today),
            currency_code=currency,
            note=F.col("note"),
            payment_term=_named_struct(due_date=F.col("due_date")),
        ),
        invoicer=_party_struct(F.lit(policy.sender_name), F.lit(policy.sender_email)),
        primary_recipients=F.array(
            _named_struct(
                billing_info=_party_struct(
                    F.col("recipient_name"), F.col("recipient_email")
                )
            )
        ),
        configuration=_named_struct(
            partial_payment=_named_struct(allow_partial_payment=F.lit(False)),
            allow_tip=F.lit(False),
        ),
        amount=_named_struct(
            breakdown=_named_struct(item_total=money_struct(F.col("total")))
        ),
    )
    body = build_part_text(
        F.concat(to_unclosed_json(header), F.lit(',"items":[')),
        F.when(F.col("page") > 1, ","),
        F.array_join(F.transform("items", serialize_item), ","),
        closing="]}",
    )
    return pages.select(
        *document_id_columns(), "invoice_id", *part_numbers(), body.alias("body")
    )


def document_id_columns() -> list[Column]:
    """Return the outbox ID columns for an invoice document."""
    return invoice_message_id("document_key")


def _select_invoice_headers(invoices: DataFrame) -> DataFrame:
    return invoices.select(
        "invoice_id",
        "attempt",
        "booking_id",
        "billing_cycle",
        format_template(INVOICE_NUMBER).alias("invoice_number"),
        F.col("partner_name").alias("recipient_name"),
        F.col("partner_email").alias("recipient_email"),
        "due_date",
        F.col("amount").cast("string").alias("total"),
    )


def _item(description: Column, amount_column: str) -> Column:
    return _named_struct(
        name=format_template(LINE_NAME),
        description=description,
        quantity=F.lit("1"),
        value=F.col(amount_column).cast("string"),
    )


def _party_struct(name: Column, email: Column) -> Column:
    return _named_struct(name=_named_struct(given_name=name), email_address=email)


def _named_struct(**fields: Column) -> Column:
    return F.struct(*named(fields))
