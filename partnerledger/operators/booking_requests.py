"""Validate requests that create, update or delete bookings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partnerledger.functions.json_fields import as_decimal, is_unset, with_json_fields
from partnerledger.functions.money import MONEY
from partnerledger.functions.text import (
    blank_to_null,
    first_matching_label,
    is_blank,
    read_date,
)
from partnerledger.operators.joins import flagged, lookup_join
from partnerledger.operators.requests import matches_route, nullify_rejected_values
from partnerledger.sources.schemas import BOOKING_STATUSES, MAX_NAME_LENGTH

BOOKING_BODY_SCHEMA = (
    "struct<guest_name: string, service_date: string, expected_net_revenue: variant, status: string,"
    " final_net_revenue: variant, notes: string>"
)
BOOKING_VALUE_COLUMNS = (
    "guest_name",
    "service_date",
    "expected_net_revenue",
    "status",
    "final_net_revenue",
)


def validate_new_bookings(requests: DataFrame, partners: DataFrame) -> DataFrame:
    """Validate new booking requests. Only an administrator may set the status or final revenue."""
    is_admin = matches_route("admin_booking")
    parsed = flagged(_parse_booking(requests), partners.select("partner_id"), "known")
    is_missing = (
        F.col("partner_id").isNull()
        | is_blank("fields.guest_name")
        | is_blank("fields.service_date")
        | is_unset("fields.expected_net_revenue")
        | (is_admin & is_blank("fields.status"))
    )
    is_invalid = _has_invalid_stay() | (is_admin & _has_invalid_outcome())
    validated = parsed.withColumns(
        {
            "reason": first_matching_label(
                missing_field=is_missing,
                invalid_value=is_invalid,
                unknown_partner=~F.col("known"),
            ),
            "status": F.when(is_admin, F.col("status")).otherwise("scheduled"),
            "final_net_revenue": F.when(is_admin, F.col("final_net_revenue")),
            "notes": F.when(
                matches_route("portal_booking"), blank_to_null("fields.notes")
            ),
        }
    )
    return nullify_rejected_values(validated, [*BOOKING_VALUE_COLUMNS, "notes"]).drop(
        "fields", "known"
    )


def validate_portal_bookings(
    requests: DataFrame, forms: DataFrame, partners: DataFrame
) -> DataFrame:
    """Validate bookings submitted through a form link, resolving the partner from the link's token."""
    tokens = forms.select(F.col("unique_token").alias("token"), "partner_id")
    validated = validate_new_bookings(
        lookup_join(requests.drop("partner_id"), tokens, "token", "left"), partners
    )
    return validated.withColumn(
        "reason",
        F.when(F.col("partner_id").isNull(), "unknown_token").otherwise(
            F.col("reason")
        ),
    )


def validate_booking_edits(requests: DataFrame) -> DataFrame:
    """Validate booking updates and deletes without table lookups. Also supports streaming DataFrames."""
    is_missing = (
        F.col("guest_name").isNull()
        | F.col("fields.service_date").isNull()
        | is_unset("fields.expected_net_revenue")
    )
    is_invalid = _has_invalid_stay() | _has_invalid_outcome()
    reason = first_matching_label(
        bad_body=F.col("fields").isNull(),
        missing_field=is_missing,
        invalid_value=is_invalid,
    )
    is_delete = matches_route("booking_delete")
    return (
        _parse_booking(requests)
        .withColumns({"deleted": is_delete, "reason": F.when(~is_delete, reason)})
        .drop("fields")
    )


def _parse_booking(requests: DataFrame) -> DataFrame:
    revenue_columns = {
        name: F.when(~is_unset(f"fields.{name}"), as_decimal(f"fields.{name}", MONEY))
        for name in ("expected_net_revenue", "final_net_revenue")
    }
    text_columns = {
        "guest_name": F.col("fields.guest_name"),
        "status": F.col("fields.status"),
    }
    date_columns = {"service_date": read_date(F.col("fields.service_date"))}
    return with_json_fields(requests, BOOKING_BODY_SCHEMA).withColumns(
        text_columns | date_columns | revenue_columns
    )


def _has_invalid_stay() -> Column:
    name_too_long = F.length("guest_name") > MAX_NAME_LENGTH
    return (
        name_too_long
        | F.col("service_date").isNull()
        | F.col("expected_net_revenue").isNull()
    )


def _has_invalid_outcome() -> Column:
    is_unparseable = (
        ~is_unset("fields.final_net_revenue") & F.col("final_net_revenue").isNull()
    )
    return is_unparseable | ~F.col("status").isin(*BOOKING_STATUSES)
