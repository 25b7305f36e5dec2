"""Validation of requests that create, update or delete partners, or add partner notes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partnerledger.functions.json_fields import (
    as_decimal,
    is_unparseable,
    is_unset,
    with_json_fields,
)
from partnerledger.functions.money import MONEY, RATE
from partnerledger.functions.text import blank_to_null, first_matching_label, is_blank
from partnerledger.operators.billing import COMMISSION_TERM_COLUMNS
from partnerledger.operators.joins import lookup_join
from partnerledger.operators.requests import (
    REQUEST_ORDER,
    is_accepted,
    matches_route,
    nullify_rejected_values,
    reject_unknown_keys,
)
from partnerledger.operators.rows import first_per_key, union_by_name
from partnerledger.policy import Policy
from partnerledger.sources.schemas import COMMISSION_TYPES, MAX_NAME_LENGTH

PARTNER_BODY_SCHEMA = (
    "struct<name: string, email: string, contact_info: string, commission_rate: variant, commission_type: string,"
    " flat_rate_amount: variant>"
)
PARTNER_VALUE_COLUMNS = (
    "partner_name",
    "partner_email",
    "contact_info",
    *COMMISSION_TERM_COLUMNS,
)
NOTE_BODY_SCHEMA = "struct<note: string>"


def validate_new_partners(
    requests: DataFrame, partners: DataFrame, policy: Policy
) -> DataFrame:
    """Validate new partners and apply default commission terms. The earliest valid request for an email gets it."""
    has_rate = ~is_unset("fields.commission_rate")
    has_amount = ~is_unset("fields.flat_rate_amount")
    standard_rate = F.lit(policy.standard_rate).cast(RATE)
    parsed = _parse_partner_requests(requests).withColumns(
        {
            "contact_info": blank_to_null("contact_info"),
            "commission_type": F.coalesce(
                blank_to_null("commission_type"), F.lit("percentage")
            ),
            "commission_rate": F.when(has_rate, F.col("commission_rate")).otherwise(
                standard_rate
            ),
            "flat_rate_amount": F.when(has_amount, F.col("flat_rate_amount")),
        }
    )
    has_parse_error = F.col("commission_rate").isNull() | (
        has_amount & F.col("flat_rate_amount").isNull()
    )
    rejection_reason = first_matching_label(
        missing_field=is_blank("partner_name") | is_blank("partner_email"),
        invalid_value=_has_invalid_account() | has_parse_error,
    )
    validated = _reject_duplicate_emails(
        parsed.withColumn("reason", rejection_reason).drop("fields"),
        partners,
        "request_id",
    )
    return nullify_rejected_values(validated, PARTNER_VALUE_COLUMNS)


def validate_partner_edits(requests: DataFrame, partners: DataFrame) -> DataFrame:
    """Validate partner updates and deletions.

    An email released by an update or deletion cannot be reused within the same run, so the
    requests do not have to be replayed sequentially.
    """
    is_delete = matches_route("partner_delete")
    has_parse_error = is_unparseable("fields.commission_rate", "commission_rate")
    has_parse_error |= is_unparseable("fields.flat_rate_amount", "flat_rate_amount")
    rejection_reason = first_matching_label(
        bad_body=F.col("fields").isNull(),
        missing_field=F.col("partner_name").isNull() | F.col("partner_email").isNull(),
        invalid_value=_has_invalid_account() | has_parse_error,
    )
    parsed = _parse_partner_requests(requests).withColumns(
        {
            "deleted": is_delete,
            "reason": F.when(~is_delete, rejection_reason),
            "partner_email": F.when(~is_delete, F.col("partner_email")),
        }
    )
    validated = reject_unknown_keys(
        parsed.drop("fields"), partners.select("partner_id")
    )
    return _reject_duplicate_emails(validated, partners, "partner_id")


def validate_new_notes(requests: DataFrame, partners: DataFrame) -> DataFrame:
    """Validate new partner notes. An empty note is valid."""
    parsed = with_json_fields(requests, NOTE_BODY_SCHEMA).withColumn(
        "note", F.col("fields.note")
    )
    rejection_reason = first_matching_label(
        bad_body=F.col("fields").isNull(), missing_field=F.col("note").isNull()
    )
    return reject_unknown_keys(
        parsed.withColumn("reason", rejection_reason).drop("fields"),
        partners.select("partner_id"),
    )


def _parse_partner_requests(requests: DataFrame) -> DataFrame:
    return with_json_fields(requests, PARTNER_BODY_SCHEMA).withColumns(
        {
            "partner_name": F.col("fields.name"),
            "partner_email": F.col("fields.email"),
            "contact_info": F.col("fields.contact_info"),
            "commission_rate": as_decimal("fields.commission_rate", RATE),
            "commission_type": F.col("fields.commission_type"),
            "flat_rate_amount": as_decimal("fields.flat_rate_amount", MONEY),
        }
    )


def _has_invalid_account() -> Column:
    is_too_long = (
        F.greatest(F.length("partner_name"), F.length("partner_email"))
        > MAX_NAME_LENGTH
    )
    return is_too_long | ~F.col("commission_type").isin(*COMMISSION_TYPES)


def _reject_duplicate_emails(
    validated: DataFrame, partners: DataFrame, owner_id_col: str
) -> DataFrame:
    """Reject requests for an email that has a different owner, as identified by ``owner_id_col``.

    An email belongs to the existing partner that uses it, whose null timestamp sorts first, or otherwise
    to the earliest valid request for it.
    """
    requested_emails = validated.filter(is_accepted()).select(
        "partner_email", "partner_id", *REQUEST_ORDER
    )
    candidates = union_by_name(
        partners.select("partner_email", "partner_id"), requested_emails
    )
    owners = first_per_key(
        candidates, ["partner_email"], [*REQUEST_ORDER, "partner_id"]
    )
    joined = lookup_join(
        validated,
        owners.select("partner_email", F.col(owner_id_col).alias("owner")),
        "partner_email",
        "left",
    )
    is_duplicate = F.col("partner_email").isNotNull() & ~F.col("owner").eqNullSafe(
        F.col(owner_id_col)
    )
    return joined.withColumn(
        "reason", F.coalesce("reason", F.when(is_duplicate, "duplicate_email"))
    ).drop("owner")
