"""Track invoice delivery attempts.

A failed invoice that is requeued is sent again with a new due date. Its message keys then include the
attempt number, so earlier messages are preserved and senders do not treat the new ones as duplicates.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partnerledger.functions.dates import month_start
from partnerledger.functions.text import format_template
from partnerledger.operators.rows import union_by_name

# Key prefixes of an attempt's three messages: the provider document, our notification email and the payment link.
MESSAGE_PREFIXES = {
    "document_key": "INV-",
    "mail_key": "invoice/",
    "link_key": "payment_link/",
}
MESSAGE_KEY_PATTERN = (
    rf"\A({'|'.join(MESSAGE_PREFIXES.values())})(-?[0-9]+)(?:/([0-9]+))?\z"
)


def with_attempt(invoices: DataFrame, retries: DataFrame) -> DataFrame:
    """Add each invoice's current ``attempt`` (1-based) and, if it was retried, its latest ``requeued_at``."""
    latest = retries.groupBy("invoice_id").agg(
        *(F.max(name).alias(name) for name in ("attempt", "requeued_at"))
    )
    return invoices.join(latest, "invoice_id", "left").fillna({"attempt": 1})


def message_id(key: Column, message_date: Column | str) -> list[Column]:
    """Return the outbox ID columns: the key and the month of ``message_date``, which must be constant per key."""
    return [key.alias("message_key"), month_start(message_date).alias("message_month")]


def invoice_message_id(message_type: str) -> list[Column]:
    """Return the message ID for an invoice's ``attempt``: ``INV-7`` for the first, then ``INV-7/2`` and so on."""
    base_key = format_template(MESSAGE_PREFIXES[message_type] + "{invoice_id}")
    return message_id(
        F.concat_ws("/", base_key, F.nullif("attempt", F.lit(1))), "due_date"
    )


def build_attempt_history(
    invoices: DataFrame, retries: DataFrame, log: DataFrame
) -> DataFrame:
    """Return one row per invoice attempt, with its message keys from the outbox ``log``.

    Attempts superseded by a retry are marked ``failed``; the latest attempt takes the invoice's status.
    """
    current = with_attempt(
        invoices.select("invoice_id", "partner_id", "status", "external_invoice_id"),
        retries,
    )
    failed = retries.join(
        invoices.select("invoice_id", "partner_id"), "invoice_id"
    ).selectExpr(
        "invoice_id",
        "attempt - 1 AS attempt",
        "partner_id",
        "'failed' AS status",
        "failed_external_id AS external_invoice_id",
        "requeued_at AS given_up_at",
    )
    prefix, invoice_id, attempt = (
        F.regexp_extract("message_key", MESSAGE_KEY_PATTERN, group)
        for group in (1, 2, 3)
    )
    join_keys = {
        "invoice_id": invoice_id.try_cast("bigint"),
        "attempt": F.coalesce(attempt.try_cast("int"), F.lit(1)),
    }
    key_aggs = (
        F.max(F.when(prefix == value, log.message_key)).alias(name)
        for name, value in MESSAGE_PREFIXES.items()
    )
    message_keys = (
        log.filter(prefix != "")
        .withColumns(join_keys)
        .groupBy(*join_keys)
        .agg(*key_aggs)
    )
    return union_by_name(failed, current.drop("requeued_at")).join(
        message_keys, list(join_keys), "left"
    )
