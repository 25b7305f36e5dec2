"""Jobs that ingest new bookings and partners.

Each job returns the requests it processed. A request is processed exactly once: later runs skip it,
whether it was accepted or quarantined.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partnerledger.jobs.bookkeeping import (
    get_new_requests,
    record_processed_requests,
    with_new_ids,
)
from partnerledger.operators import notifications
from partnerledger.operators.booking_requests import (
    BOOKING_VALUE_COLUMNS,
    validate_new_bookings,
    validate_portal_bookings,
)
from partnerledger.operators.joins import fetch_by_keys
from partnerledger.operators.partner_requests import validate_new_partners
from partnerledger.operators.requests import REQUEST_ORDER, is_accepted, matches_route
from partnerledger.policy import DEFAULT_POLICY, Policy
from partnerledger.sources.ledger import Commit, Ledger
from partnerledger.sources.scratch import materialize


def booking_intake(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest valid bookings reported by partners or entered by administrators."""
    with Ledger(spark, data_dir, out_dir).commit("booking_intake") as commit:
        requests = get_new_requests(
            commit, commit["api_requests"], "booking_report", "admin_booking"
        )
        validated = materialize(validate_new_bookings(requests, commit["partners"]))
        record_processed_requests(commit, validated)
        _add_bookings(commit, validated)
    return validated.select(
        "request_id", "route", "partner_id", "reason", *BOOKING_VALUE_COLUMNS
    )


def portal_booking_intake(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest bookings that partners reported through a form link. This is the batch alternative to the stream."""
    with Ledger(spark, data_dir, out_dir).commit("portal_booking_intake") as commit:
        validated = take_portal_bookings(commit, commit["api_requests"])
    return validated.select(*commit["portal_requests"].columns)


def partner_intake(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Ingest new partners, defaulting missing commission terms and rejecting duplicate email addresses."""
    with Ledger(spark, data_dir, out_dir).commit("partner_intake") as commit:
        requests = get_new_requests(commit, commit["api_requests"], "partner_create")
        validated = materialize(
            validate_new_partners(requests, commit["partners"], policy)
        )
        record_processed_requests(commit, validated)
        commit.append("partners", _build_new_rows(commit, validated, "partners"))
    return validated.select(
        "request_id",
        "reason",
        "partner_name",
        "partner_email",
        "contact_info",
        "commission_rate",
        "commission_type",
        "flat_rate_amount",
    )


def take_portal_bookings(commit: Commit, requests: DataFrame) -> DataFrame:
    """Process the new portal requests in ``requests`` and notify administrators of each booking.

    Tokens are looked up in the forms as of this commit, so a form is usable as soon as it is created.
    """
    new_requests = get_new_requests(commit, requests, "portal_booking")
    tokens = requests.filter(matches_route("portal_booking")).select(
        F.col("token").alias("unique_token")
    )
    forms = fetch_by_keys(commit["verification_forms"], tokens)
    validated = materialize(
        validate_portal_bookings(new_requests, forms, commit["partners"])
    )
    record_processed_requests(commit, validated)
    commit.append("portal_requests", validated)
    commit.append(
        "notifications",
        notifications.build_booking_reported_notifications(
            _add_bookings(commit, validated, "notifications")
        ),
    )
    return validated


def _add_bookings(
    commit: Commit, validated: DataFrame, *extra_id_tables: str
) -> DataFrame:
    bookings = _build_new_rows(commit, validated, "bookings", *extra_id_tables)
    commit.append(
        "bookings",
        bookings.withColumns(
            {"reported_date": F.col("received_at"), "invoiced": F.lit(False)}
        ),
    )
    return bookings


def _build_new_rows(commit: Commit, validated: DataFrame, *tables: str) -> DataFrame:
    rows_with_ids = with_new_ids(
        commit, validated.filter(is_accepted()).drop("body"), REQUEST_ORDER, *tables
    )
    return rows_with_ids.withColumns(
        {"created_at": F.col("received_at"), "updated_at": F.col("received_at")}
    )
