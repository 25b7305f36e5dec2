"""Explicit schemas for all tables. Schemas are never inferred from files."""

from dataclasses import dataclass


@dataclass(frozen=True)
class TableSchema:
    """A table's column DDL, its primary key, and the ID column generated for new rows."""

    columns: str
    key: tuple[str, ...] = ()
    id_column: str | None = None


# Application database tables. An extract stores each one as ``<name>.parquet``.
CORE_TABLES = {
    "partners": TableSchema(
        "partner_id bigint not null, partner_name string not null, partner_email string not null,"
        " contact_info string, commission_rate decimal(5,2), commission_type string,"
        " flat_rate_amount decimal(10,2), created_at timestamp_ntz, updated_at timestamp_ntz",
        ("partner_id",),
        "partner_id",
    ),
    "bookings": TableSchema(
        "booking_id bigint not null, partner_id bigint not null, guest_name string not null,"
        " service_date date not null, expected_net_revenue decimal(10,2) not null, reported_date timestamp_ntz,"
        " status string, final_net_revenue decimal(10,2), verification_date timestamp_ntz, rescheduled_date date,"
        " notes string, invoiced boolean, created_at timestamp_ntz, updated_at timestamp_ntz",
        ("booking_id",),
        "booking_id",
    ),
    "invoices": TableSchema(
        "invoice_id bigint not null, booking_id bigint, partner_id bigint not null, amount decimal(10,2) not null,"
        " external_invoice_id string, status string, due_date date not null, sent_date timestamp_ntz,"
        " paid_date timestamp_ntz, billing_cycle date, created_at timestamp_ntz, updated_at timestamp_ntz",
        ("invoice_id",),
        "invoice_id",
    ),
    "invoice_line_items": TableSchema(
        "line_item_id bigint not null, invoice_id bigint not null, booking_id bigint not null,"
        " guest_name string not null, service_date date not null, revenue decimal(10,2) not null,"
        " commission_type string not null, commission_rate decimal(5,2), flat_rate_amount decimal(10,2),"
        " line_item_amount decimal(10,2) not null, created_at timestamp_ntz",
        ("line_item_id",),
        "line_item_id",
    ),
    "verification_forms": TableSchema(
        "unique_token string not null, form_id bigint not null, partner_id bigint not null,"
        " report_month date not null, sent_date timestamp_ntz, submitted_date timestamp_ntz, status string,"
        " form_data string, created_at timestamp_ntz, updated_at timestamp_ntz",
        ("unique_token",),
        "form_id",
    ),
    "monthly_traffic_reports": TableSchema(
        "report_id bigint not null, partner_id bigint not null, report_month date not null,"
        " traffic_delivered int, warm_leads_sent int, created_at timestamp_ntz",
        ("report_id",),
        "report_id",
    ),
    "notifications": TableSchema(
        "notification_id bigint not null, notification_type string not null, title string not null,"
        " message string not null, related_partner_id bigint, related_booking_id bigint,"
        " related_invoice_id bigint, is_read boolean, created_at timestamp_ntz, read_at timestamp_ntz",
        ("notification_id",),
        "notification_id",
    ),
    "email_templates": TableSchema(
        "template_id bigint not null, template_key string not null, template_name string not null,"
        " description string, subject string not null, html_body string not null, variables array<string>,"
        " is_active boolean, send_trigger string, send_delay_days int, created_at timestamp_ntz,"
        " updated_at timestamp_ntz",
        ("template_id",),
        "template_id",
    ),
    "email_activity_log": TableSchema(
        "email_id bigint not null, partner_id bigint, template_key string, recipient_email string not null,"
        " subject string not null, sent_at timestamp_ntz, status string, error_message string,"
        " related_booking_id bigint, related_invoice_id bigint",
        ("email_id",),
        "email_id",
    ),
}

# Raw input feeds with at-least-once delivery, never modified by jobs. A feed may also arrive as ``<name>.jsonl``.
FEED_TABLES = {
    "traffic_uploads": TableSchema(
        "upload_id bigint not null, filename string not null, report_month date not null, uploaded_by string,"
        " uploaded_at timestamp_ntz, file_data string"
    ),
    "api_requests": TableSchema(
        "request_id bigint not null, received_at timestamp_ntz not null, route string not null, partner_id bigint,"
        " booking_id bigint, notification_id bigint, note_id bigint, token string, template_key string,"
        " actor string, body string"
    ),
    "payment_events": TableSchema(
        "event_id string not null, event_time timestamp_ntz not null, received_at timestamp_ntz not null, body string"
    ),
    "provider_receipts": TableSchema(
        "receipt_id bigint not null, invoice_id bigint not null, external_invoice_id string, sent_date timestamp_ntz,"
        " payment_url string, error_message string, received_at timestamp_ntz not null"
    ),
}

# Tables maintained by the jobs. They read as empty until first written.
LEDGER_TABLES = {
    "partner_notes": TableSchema(
        "note_id bigint, partner_id bigint, note string, created_by string, created_at timestamp_ntz",
        ("note_id",),
    ),
    "upload_history": TableSchema(
        "upload_id bigint, filename string, report_month date, outcome string, records_total bigint,"
        " records_success bigint, records_failed bigint, uploaded_by string, uploaded_at timestamp_ntz",
        ("upload_id",),
    ),
    # The latest upload applied per partner and month, tracked so that an older upload cannot overwrite it.
    "traffic_origins": TableSchema(
        "partner_id bigint, report_month date, uploaded_at timestamp_ntz, upload_id bigint",
        ("partner_id", "report_month"),
    ),
    # All processed requests; ``reason`` is null for accepted ones.
    "request_log": TableSchema(
        "request_id bigint, route string, reason string", ("request_id",)
    ),
    # Rejected input: an entire request, upload or receipt (``item`` is empty), or a single verdict or record in it.
    "quarantine": TableSchema(
        "source string, source_id bigint, item string, reason string, content string",
        ("source", "source_id", "item"),
    ),
    # Invalid lines from a feed's JSON files, stored verbatim with their occurrence count per file.
    "feed_dead_letters": TableSchema(
        "feed string, file string, digest string, fault string, line string, line_count bigint",
        ("file", "digest"),
    ),
    # Append-only logs of all queued messages and all invoice retries.
    "outbox_log": TableSchema(
        "channel string, message_key string, message_month date",
        ("channel", "message_key"),
    ),
    "invoice_retries": TableSchema(
        "invoice_id bigint, attempt int, requeued_at timestamp_ntz, failed_external_id string",
        ("invoice_id", "attempt"),
    ),
    "booking_history": TableSchema(
        "booking_id bigint, version bigint, change_kind string, request_id bigint, valid_from timestamp_ntz,"
        " valid_to timestamp_ntz, partner_id bigint, guest_name string, service_date date, status string,"
        " expected_net_revenue decimal(10,2), final_net_revenue decimal(10,2), rescheduled_date date,"
        " verification_date timestamp_ntz, notes string",
        ("booking_id", "version"),
    ),
    # Line counts for the webhook's JSON files by batch, event and outcome, followed by the dead-lettered lines.
    "webhook_lines": TableSchema(
        "outcome string, external_invoice_id string, invoice_id bigint, event_id string, line_count bigint,"
        " received_at timestamp_ntz"
    ),
    "webhook_dead_letters": TableSchema(
        "file string, line string, reason string, event_id string, external_invoice_id string,"
        " received_at timestamp_ntz"
    ),
    "webhook_payments": TableSchema(
        "invoice_id bigint, received_at timestamp_ntz", ("invoice_id",)
    ),
    "payment_dead_letters": TableSchema(
        "event_id string, event_time timestamp_ntz, received_at timestamp_ntz, body string, reason string"
    ),
    "payment_events_seen": TableSchema(
        "event_day date, event_type string, event_id string",
        ("event_day", "event_type", "event_id"),
    ),
    "payment_event_days": TableSchema(
        "event_day date, event_type string, delivery_count bigint, event_count bigint, late_count bigint,"
        " last_received_at timestamp_ntz",
        ("event_day", "event_type"),
    ),
    "portal_requests": TableSchema(
        "request_id bigint, partner_id bigint, reason string, guest_name string, service_date date,"
        " expected_net_revenue decimal(10,2), notes string, status string",
        ("request_id",),
    ),
    "traffic_totals": TableSchema(
        "report_month date, partner_count bigint, uploaded_count bigint, traffic_delivered bigint,"
        " warm_leads_sent bigint",
        ("report_month",),
    ),
    "booking_edits": TableSchema(
        "booking_id bigint, deleted boolean, received_at timestamp_ntz, request_id bigint, service_date date,"
        " status string, final_net_revenue decimal(10,2)",
        ("booking_id",),
    ),
    "partner_booking_stats": TableSchema(
        "partner_id bigint, booking_count bigint, upcoming_count bigint, needs_verification_count bigint,"
        " completed_count bigint, completed_revenue decimal(20,2)",
        ("partner_id",),
    ),
    "form_submissions_seen": TableSchema(
        "request_id bigint, unique_token string, received_at timestamp_ntz",
        ("request_id",),
    ),
    "form_responses": TableSchema(
        "unique_token string, partner_id bigint, sent_date timestamp_ntz, response_count bigint,"
        " first_response_at timestamp_ntz, response_state string",
        ("unique_token",),
    ),
    # State that real-time invoicing needs to roll back a submission when an earlier one arrives late.
    "accepted_submissions": TableSchema(
        "token string, billing_cycle date, request_id bigint, received_at timestamp_ntz, route string,"
        " partner_id bigint, body string",
        ("token",),
    ),
    "bookings_before_verdicts": TableSchema(
        "booking_id bigint, billing_cycle date, partner_id bigint, status string, final_net_revenue decimal(10,2),"
        " rescheduled_date date, verification_date timestamp_ntz, notes string, updated_at timestamp_ntz",
        ("booking_id", "billing_cycle"),
    ),
    "submission_invoices": TableSchema(
        "invoice_id bigint, partner_id bigint, billing_cycle date, request_id bigint, received_at timestamp_ntz,"
        " line_count bigint, amount decimal(20,2), due_date date",
        ("invoice_id",),
    ),
}

TABLES = CORE_TABLES | FEED_TABLES | LEDGER_TABLES

# Foreign keys as (child table, column, parent table).
FOREIGN_KEYS = (
    ("bookings", "partner_id", "partners"),
    ("invoices", "partner_id", "partners"),
    ("invoice_line_items", "invoice_id", "invoices"),
    ("invoice_line_items", "booking_id", "bookings"),
    ("verification_forms", "partner_id", "partners"),
    ("monthly_traffic_reports", "partner_id", "partners"),
    ("notifications", "related_partner_id", "partners"),
    ("notifications", "related_booking_id", "bookings"),
    ("notifications", "related_invoice_id", "invoices"),
    ("email_activity_log", "partner_id", "partners"),
    ("email_activity_log", "related_booking_id", "bookings"),
    ("email_activity_log", "related_invoice_id", "invoices"),
)

# Unenforced foreign keys: a per-booking invoice can outlive its booking, and a receipt can outlive its invoice.
SOFT_FOREIGN_KEYS = (
    ("invoices", "booking_id", "bookings"),
    ("provider_receipts", "invoice_id", "invoices"),
)

# Expected values for the status and type columns.
COMMISSION_TYPES = ("percentage", "flat_rate")
BOOKING_STATUSES = ("scheduled", "completed", "canceled", "rescheduled")
VERDICT_STATUSES = ("completed", "canceled", "rescheduled")
INVOICE_STATUSES = ("pending", "sent", "paid", "failed")
FORM_STATUSES = ("sent", "submitted", "overdue")
EMAIL_STATUSES = ("sent", "failed", "bounced")
NOTIFICATION_TYPES = (
    "verification_overdue",
    "payment_overdue",
    "new_booking",
    "invoice_paid",
    "system_alert",
)

# Maximum length, in characters, of a name or email address stored by the application.
MAX_NAME_LENGTH = 255
