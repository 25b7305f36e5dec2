"""Parsing of the payment provider's webhook deliveries."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partnerledger.functions.dates import moment
from partnerledger.functions.json_fields import with_json_fields
from partnerledger.functions.money import MONEY
from partnerledger.functions.text import (
    first_matching_label,
    parse_decimal,
    read_timestamp,
)

# The provider's event schema, and the event type and status that indicate a payment.
EVENT_BODY_SCHEMA = "struct<event_type: string, resource: struct<id: string, status: string, amount: struct<value: string>>>"
PAID_EVENT = "INVOICING.INVOICE.PAID"
PAID_STATUS = "PAID"

# Schema of the web server's log, which holds one delivery per line.
DELIVERY_LINE_SCHEMA = (
    f"struct<event_id: string, received_at: string, payload: {EVENT_BODY_SCHEMA}>"
)


def parse_events(deliveries: DataFrame) -> DataFrame:
    """Parse each delivery's JSON body into typed columns. Supports streaming DataFrames."""
    parsed_cols = {
        "readable": F.col("fields").isNotNull(),
        "event_type": F.col("fields.event_type"),
        "external_invoice_id": F.col("fields.resource.id"),
        "provider_status": F.col("fields.resource.status"),
        "provider_amount": parse_decimal(F.col("fields.resource.amount.value"), MONEY),
    }
    return (
        with_json_fields(deliveries, EVENT_BODY_SCHEMA)
        .withColumns(parsed_cols)
        .drop("fields")
    )


def parse_delivery_lines(lines: DataFrame) -> DataFrame:
    """Add ``event_id``, ``received_at``, ``external_invoice_id`` and ``outcome`` to each log ``line``.

    A line that is not a single JSON object with an object payload is ``broken``, and its parsed fields are null.
    Payments have no outcome yet, and all other deliveries are ``ignored``. Supports streaming DataFrames.
    """
    delivery = F.when(F.col("fields.payload").isNotNull(), F.col("fields"))
    parsed_cols = {
        "event_id": delivery["event_id"],
        "received_at": read_timestamp(delivery["received_at"]),
        "event_type": F.col("fields.payload.event_type"),
        "external_invoice_id": F.col("fields.payload.resource.id"),
    }
    parsed = with_json_fields(
        lines.withColumnRenamed("line", "body"), DELIVERY_LINE_SCHEMA
    ).withColumns(parsed_cols)
    classified = parsed.withColumn(
        "outcome", first_matching_label(broken=delivery.isNull(), ignored=~is_payment())
    )
    return classified.withColumnRenamed("body", "line").drop("fields", "event_type")


def is_payment() -> Column:
    """Return whether a delivery is a payment event with an invoice id."""
    return (
        F.col("event_type").eqNullSafe(PAID_EVENT)
        & F.col("external_invoice_id").isNotNull()
    )


def get_latest_provider_statuses(deliveries: DataFrame) -> DataFrame:
    """Return the provider status from each invoice's latest event, breaking ties alphabetically by status."""
    events = parse_events(deliveries).dropna(
        subset=["external_invoice_id", "provider_status"]
    )
    event_time_desc = moment(date(1970, 1, 1)) - F.col("event_time")
    latest_status = F.min_by(
        "provider_status", F.struct(event_time_desc, "provider_status")
    )
    return events.groupBy("external_invoice_id").agg(
        latest_status.alias("provider_status")
    )
