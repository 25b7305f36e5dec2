"""Shared helpers for the application's write requests.

The ``validate_`` functions in sibling modules return their input requests with typed values
and a rejection ``reason``, which is null if the request is accepted. Invalid requests are
returned as rows and never raise an error.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partnerledger.operators.joins import flagged

# Requests are applied in this order, regardless of the order in which they were logged.
REQUEST_ORDER = ("received_at", "request_id")


def matches_route(*routes: str) -> Column:
    return F.col("route").isin(*routes)


def is_accepted() -> Column:
    """Return whether a validated row has no rejection ``reason``."""
    return F.col("reason").isNull()


def deduplicate_requests(requests: DataFrame, *routes: str) -> DataFrame:
    """Return the requests on the given routes, deduplicated by ``request_id``."""
    return requests.filter(matches_route(*routes)).dropDuplicates(["request_id"])


def get_referenced_ids(requests: DataFrame, route: str, id_col: str) -> DataFrame:
    """Return the distinct non-null ids referenced by requests on ``route``."""
    return (
        requests.filter(matches_route(route) & F.col(id_col).isNotNull())
        .select(id_col)
        .distinct()
    )


def reject_unknown_keys(validated: DataFrame, existing_keys: DataFrame) -> DataFrame:
    """Reject requests whose key is not in ``existing_keys``."""
    rejection_reason = F.when(F.col("known"), F.col("reason")).otherwise("unknown_id")
    return (
        flagged(validated, existing_keys, "known")
        .withColumn("reason", rejection_reason)
        .drop("known")
    )


def nullify_rejected_values(validated: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Set ``columns`` to null on rejected requests, so partially parsed values cannot be mistaken for valid ones."""
    return validated.withColumns(
        {name: F.when(is_accepted(), F.col(name)) for name in columns}
    )
