"""Helpers for building test extracts and inspecting results. All test names, addresses and tokens are synthetic."""

import json
import math
import re
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch
from urllib.parse import urlparse

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from partnerledger import open_tables
from partnerledger.sources.schemas import FEED_TABLES, CORE_TABLES, TABLES

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(10,2)": pa.decimal128(10, 2),
    "decimal(5,2)": pa.decimal128(5, 2),
    "array<string>": pa.list_(pa.string()),
}


def partner(partner_id, **overrides):
    contact = {
        "partner_name": f"Partner {partner_id}",
        "partner_email": f"p{partner_id}@test.example",
    }
    return {
        "partner_id": partner_id,
        **contact,
        "commission_type": "percentage",
        "commission_rate": 15,
    } | overrides


def booking(booking_id, partner_id=1, **overrides):
    """Build a scheduled booking with a service date well in the past."""
    details = {
        "guest_name": f"Guest {booking_id}",
        "service_date": "2025-04-01",
        "expected_net_revenue": 1000,
    }
    return {
        "booking_id": booking_id,
        "partner_id": partner_id,
        **details,
        "status": "scheduled",
        "invoiced": False,
    } | overrides


def completed(booking_id, revenue, partner_id=1, **overrides):
    return (
        booking(booking_id, partner_id, status="completed", final_net_revenue=revenue)
        | overrides
    )


def invoice(invoice_id, partner_id=1, **overrides):
    return {
        "invoice_id": invoice_id,
        "partner_id": partner_id,
        "amount": 150,
        "status": "sent",
        "due_date": "2025-06-01",
    } | overrides


def line(line_item_id, invoice_id, booking_id, **overrides):
    ids = {
        "line_item_id": line_item_id,
        "invoice_id": invoice_id,
        "booking_id": booking_id,
    }
    details = {
        "guest_name": f"Guest {booking_id}",
        "service_date": "2025-04-01",
        "revenue": 1000,
    }
    return (
        ids
        | details
        | {
            "commission_type": "percentage",
            "commission_rate": 15,
            "line_item_amount": 150,
        }
        | overrides
    )


def make_form(form_id, partner_id=1, **overrides):
    ids = {
        "unique_token": f"token-{form_id}",
        "form_id": form_id,
        "partner_id": partner_id,
    }
    return (
        ids
        | {
            "report_month": "2025-05-01",
            "status": "sent",
            "sent_date": "2025-06-10 09:00",
        }
        | overrides
    )


def make_request(request_id, route, body=None, **overrides):
    """Build a request received ``request_id`` minutes after noon. A dict body is serialized as JSON."""
    received_at = datetime(2025, 6, 11, 12 + request_id // 60 % 12, request_id % 60)
    payload = json.dumps(body) if isinstance(body, dict) else body
    return {
        "request_id": request_id,
        "route": route,
        "received_at": received_at,
        "body": payload,
    } | overrides


def make_upload(upload_id, file_data, **overrides):
    metadata = {
        "upload_id": upload_id,
        "filename": f"{upload_id}.csv",
        "report_month": "2025-05-01",
    }
    return (
        metadata
        | {"uploaded_at": "2025-06-02 10:00", "file_data": file_data}
        | overrides
    )


def make_event(
    event_id, external_id, kind="PAID", status="PAID", value="150.00", **overrides
):
    resource = {
        "id": external_id,
        "status": status,
        "amount": {"currency_code": "USD", "value": value},
    }
    body = json.dumps({"event_type": f"INVOICING.INVOICE.{kind}", "resource": resource})
    return {
        "event_id": event_id,
        "event_time": "2025-06-05 10:00",
        "received_at": "2025-06-05 10:01",
        "body": body,
    } | overrides


def receipt(receipt_id, invoice_id, **overrides):
    response = {
        "external_invoice_id": f"X{invoice_id}",
        "sent_date": "2025-06-15 11:00",
    }
    return (
        {
            "receipt_id": receipt_id,
            "invoice_id": invoice_id,
            "received_at": "2025-06-15 11:01",
        }
        | response
        | overrides
    )


def mail(email_id, status="sent", **overrides):
    return {
        "email_id": email_id,
        "recipient_email": "a@test.example",
        "subject": "Hello",
        "status": status,
    } | overrides


def traffic(report_id, partner_id=1, **overrides):
    return {
        "report_id": report_id,
        "partner_id": partner_id,
        "report_month": "2025-05-01",
    } | overrides


def arrow_schema(table: str) -> pa.Schema:
    columns = (column.split()[:2] for column in re.split(r", ", TABLES[table].columns))
    return pa.schema([(name, ARROW_TYPES[data_type]) for name, data_type in columns])


def _typed(value, data_type: pa.DataType):
    if value is not None and pa.types.is_decimal(data_type):
        return Decimal(str(value))
    if isinstance(value, str) and pa.types.is_temporal(data_type):
        return (
            date.fromisoformat(value)
            if pa.types.is_date(data_type)
            else datetime.fromisoformat(value)
        )
    return value


def add_file(data_dir: str | Path, table: str, rows: list[dict]) -> None:
    """Append one Parquet file to an extract table. Missing columns default to null."""
    schema = arrow_schema(table)
    assert {name for row in rows for name in row} <= set(schema.names)
    table_dir = Path(data_dir, f"{table}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    typed_rows = [
        {field.name: _typed(row.get(field.name), field.type) for field in schema}
        for row in rows
    ]
    pq.write_table(
        pa.Table.from_pylist(typed_rows, schema),
        table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet",
    )


def extract(parent: Path, name: str = "extract", **tables: list[dict]) -> str:
    """Write an extract with the given rows, leaving all other tables empty."""
    for table in CORE_TABLES | FEED_TABLES:
        add_file(parent / name, table, tables.pop(table, []))
    assert not tables
    return str(parent / name)


def values(df: DataFrame, *columns: str) -> list:
    """Collect the rows as sorted tuples, or as scalars if a single column is requested."""
    rows = [
        tuple(row)
        for row in df.select(*(columns or df.columns))
        .orderBy(*(columns or df.columns))
        .collect()
    ]
    return [row[0] for row in rows] if len(columns) == 1 else rows


def stored(spark: SparkSession, data_dir: str, table: str, *columns: str) -> list:
    return values(open_tables(spark, data_dir)[table], *columns)


def get_export_path(spark: SparkSession, output_dir: str, name: str) -> Path:
    return Path(urlparse(open_tables(spark, output_dir).manifest.exports[name]).path)


def read_json_lines(paths) -> list[dict]:
    return [
        json.loads(text)
        for path in sorted(paths)
        for text in path.read_text(encoding="utf-8").split("\n")
        if text
    ]


def read_export(spark: SparkSession, output_dir: str, name: str) -> list[dict]:
    return read_json_lines(get_export_path(spark, output_dir, name).glob("part-*"))


def assemble_documents(parts: list[dict], key: str) -> dict:
    """Concatenate the parts in order and return each document's text, indexed by its ``key`` field."""
    bodies = {}
    for part in sorted(parts, key=lambda part: part["part"]):
        bodies[part[key]] = bodies.get(part[key], "") + part["body"]
    return bodies


def outbox(output_dir: str, channel: str) -> list[dict]:
    """Read the queued messages and reassemble each ``body`` from its parts, as a sender would."""
    assembled_messages = []
    for commit_dir in sorted(Path(output_dir, "outbox", channel).glob("*")):
        messages, parts = (
            read_json_lines(commit_dir.glob(f"kind={kind}/part-*"))
            for kind in ("message", "part")
        )
        assert len(parts) == sum(message["part_count"] for message in messages)
        bodies = assemble_documents(parts, "message_key")
        assembled_messages += [
            message | {"body": bodies[message["message_key"]]} for message in messages
        ]
    return sorted(assembled_messages, key=lambda message: message["message_key"])


def inject_concurrent_commit(job, module, step_name: str, *job_args):
    """Return a patch that makes ``job`` commit while a stream's first micro-batch is in ``step_name``."""
    original_step = getattr(module, step_name)
    pending_jobs = [job]

    def run_step_then_job(*args, **kwargs):
        original_step(*args, **kwargs)
        if pending_jobs:
            pending_jobs.pop()(*job_args)

    return patch.object(module, step_name, run_step_then_job)


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    with duckdb.connect() as connection:
        for table in CORE_TABLES | FEED_TABLES:
            path = Path(data_dir, f"{table}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(result: DataFrame, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order. Floats are compared with a tolerance."""
    expected_schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
    assert result.dtypes == [
        (field.name, field.dataType.simpleString()) for field in expected_schema
    ]
    float_columns = [name for name, data_type in result.dtypes if data_type == "double"]

    def drop_floats(row: dict) -> dict:
        return {
            name: value
            for name, value in row.items()
            if name not in float_columns or value is None
        }

    actual_rows, expected_rows = (
        sorted(table.to_pylist(), key=lambda row: repr(drop_floats(row)))
        for table in (result.toArrow(), expected)
    )
    actual_reprs, expected_reprs = (
        {repr(drop_floats(row)) for row in rows}
        for rows in (actual_rows, expected_rows)
    )
    assert (sorted(actual_reprs - expected_reprs)[:3], len(actual_rows)) == (
        sorted(expected_reprs - actual_reprs)[:3],
        len(expected_rows),
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert drop_floats(actual_row) == drop_floats(expected_row)
        assert all(
            actual_row[name] is None
            or math.isclose(
                actual_row[name], expected_row[name], rel_tol=1e-9, abs_tol=1e-9
            )
            for name in float_columns
        )
