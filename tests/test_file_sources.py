"""Tests for parallel CSV reads and JSON Lines streaming. Malformed files and lines are synthetic test data."""

import bz2
import gzip
import json
import os
import random
from datetime import date, datetime
from pathlib import Path
from unittest.mock import patch

import pytest

from partnerledger import Ledger, open_tables
from partnerledger.jobs.traffic import traffic_csv_import, traffic_file_import
from partnerledger.operators.csv_records import parse_records
from partnerledger.operators.traffic import (
    validate_records,
    cut_files,
    chunk_uploads,
    read_records,
    with_partner_ids,
)
from partnerledger.sources.csv_files import read_csv_lines
from partnerledger.streaming import traffic as traffic_streams
from partnerledger.streaming.payments import payment_webhook_stream, webhook_json_stream
from partnerledger.streaming.runner import Pace
from partnerledger.streaming.traffic import traffic_folder_stream
from tests.awkward import generate_edge_case_tables
from tests.support import (
    make_event,
    extract,
    invoice,
    partner,
    stored,
    traffic,
    make_upload,
    values,
)

MAY = date(2025, 5, 1)
HEADER = "partner_email,remark,traffic_delivered,warm_leads_sent\n"

# These values can be mistaken for separate records if a file split starts inside a quoted field.
REMARKS = [
    "",
    "plain",
    '"a, b"',
    '"\np1@test.example,x,7,7\n"',
    '"\n\n"',
    '"""\r\n"",\\"',
    '"' + "line\n" * 300 + '"',
]


@pytest.fixture
def small_blocks(configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "4000",
            "spark.sql.files.openCostInBytes": "0",
        }
    )


@pytest.fixture
def data(tmp_path):
    return extract(
        tmp_path,
        partners=[partner(1), partner(2)],
        monthly_traffic_reports=[traffic(7, warm_leads_sent=9)],
    )


def records(count: int) -> list[str]:
    rng = random.Random(count)
    return [
        f"p{i % 3}@test.example,{rng.choice(REMARKS)},{i},1"
        + rng.choice(["\n", "\r\n", "\n \n"])
        for i in range(1, count + 1)
    ]


def drop(base_dir: Path, relative_path: str, content: bytes, day: int = 1) -> None:
    """Write a file under ``base_dir`` and set its modification time to ``day`` days after the Unix epoch."""
    (path := base_dir / relative_path).parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content)
    os.utime(path, (0, day * 86_400))


def make_single_record_csv(partner_id: int, traffic_delivered: int) -> bytes:
    return f"{HEADER}p{partner_id}@test.example,,{traffic_delivered},1\n".encode()


def serialize_event(row: dict) -> str:
    payload = (row["body"] or "").replace("\r", " ").replace("\n", " ")
    return f'{{"event_id":{json.dumps(row["event_id"])},"received_at":"{row["received_at"]}","payload":{payload}}}'


def test_parallel_read_preserves_record_order_and_quoted_newlines(
    spark, data, out, tmp_path, small_blocks
):
    csv_path = tmp_path / "june [final].txt"
    csv_path.write_bytes("".join([HEADER, *records(200)]).encode())
    assert (
        read_csv_lines(spark, str(csv_path))[1].select("block").distinct().count() > 8
    )
    for _ in range(2):
        result_df = traffic_file_import(
            spark, data, out, csv_file=str(csv_path), report_month=MAY
        )
        assert values(result_df, "record_number", "traffic_delivered", "outcome") == [
            (
                n,
                n,
                "rejected" if n % 3 == 0 else "imported" if n > 198 else "superseded",
            )
            for n in range(1, 201)
        ]
        assert stored(
            spark, out, "monthly_traffic_reports", "report_id", "traffic_delivered"
        ) == [(7, 199), (8, 200)]
        assert stored(
            spark, out, "upload_history", "records_total", "records_failed"
        ) == [(200, 66)]
        assert sorted(map(int, stored(spark, out, "quarantine", "item"))) == list(
            range(3, 201, 3)
        )


def test_import_handles_compression_and_byte_order_mark(
    spark, data, out, tmp_path, small_blocks
):
    csv_bytes = "".join([HEADER, *records(200)]).encode("utf-8-sig")
    (csv_dir := tmp_path / "uploads").mkdir()
    contents = {
        "a.CSV": csv_bytes,
        "b.csv.gz": gzip.compress(csv_bytes),
        "c.csv.bz2": bz2.compress(csv_bytes),
    }
    for name, content in (contents | {"d.txt.gz": gzip.compress(csv_bytes)}).items():
        (csv_dir / name).write_bytes(content)
    traffic_csv_import(spark, data, out, csv_dir=str(csv_dir), report_month=MAY)
    history = stored(
        spark, out, "upload_history", "filename", "records_total", "records_failed"
    )
    assert history == [(name, 200, 66) for name in contents]


def test_single_malformed_record_rejects_entire_file(
    spark, data, out, tmp_path, small_blocks
):
    csv_path = tmp_path / "_traffic.csv"
    csv_path.write_bytes(
        "".join([HEADER, *records(100), "p1@test.example,1,2\n"]).encode()
    )
    assert traffic_file_import(
        spark, data, out, csv_file=str(csv_path), report_month=MAY
    ).isEmpty()
    assert stored(spark, out, "monthly_traffic_reports") == stored(
        spark, data, "monthly_traffic_reports"
    )
    assert stored(spark, out, "upload_history", "filename", "outcome") == [
        ("_traffic.csv", "malformed")
    ]


def test_lines_after_invalid_quote_are_not_collected_into_chunks(spark, tmp_path):
    valid_lines = "a,b,1,2\n" * 50
    cases = {
        "open": ('a,"b,1,2\n', ""),
        "inside": ('a,5" disk,1,2\n',) * 2,
        "ragged": ('a,"b,1,2\n', 'a,b,1",2\n'),
    }
    for name, (first, second) in cases.items():
        (tmp_path / f"{name}.csv").write_text(
            HEADER + first + valid_lines + second + valid_lines
        )
    parsed = parse_records(read_csv_lines(spark, str(tmp_path))[1], chunk_size=10)
    assert values(parsed.files, "malformed") == [True] * 3 and parsed.chunks.isEmpty()


def test_split_and_whole_file_reads_return_same_records(spark, tmp_path, configure):
    rng = random.Random(1)
    tables = generate_edge_case_tables()
    texts = [row["file_data"] or "" for row in tables["traffic_uploads"]]
    tokens = ['"', '"', ",", "\n", "\r\n", " ", "x", '""', '"\n"']
    texts += [
        f'{HEADER}p1@test.example,{"".join(rng.choices(tokens, k=4))},1,2\na,,3,4'
        for _ in range(120)
    ]
    texts.append(
        '\n"remark\n",' + HEADER.replace("remark,", "") + "x,p1@test.example,1,2"
    )
    uploads = [make_upload(i, text) for i, text in enumerate(texts)]
    stored_tables = open_tables(
        spark, extract(tmp_path, partners=tables["partners"], traffic_uploads=uploads)
    )
    (csv_dir := tmp_path / "csv").mkdir()
    for row in uploads:
        (csv_dir / row["filename"]).write_bytes(row["file_data"].encode())

    def collect_validated_records(chunks):
        validated_df = validate_records(
            with_partner_ids(read_records(chunks), stored_tables["partners"])
        )
        return values(
            validated_df,
            "filename",
            "record_number",
            "partner_email",
            "traffic_delivered",
            "reason",
        )

    expected = collect_validated_records(
        chunk_uploads(stored_tables["traffic_uploads"])
    )
    configure(
        {
            "spark.sql.files.minPartitionNum": "300",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    files_df, lines_df = read_csv_lines(spark, str(csv_dir))
    lines_df = spark.createDataFrame(lines_df.toArrow())
    configure({"spark.sql.files.minPartitionNum": "4"})
    assert lines_df.select("filename", "block").distinct().count() > 1.3 * len(texts)
    assert (
        collect_validated_records(cut_files(files_df, lines_df, MAY, chunk_size=2))
        == expected
    )


def test_folder_stream_reads_file_in_parallel_and_matches_batch_import(
    spark, data, out, tmp_path, small_blocks
):
    drop(
        csv_dir := tmp_path / "drop [1] 100%",
        "2025-05/all.csv",
        "".join([HEADER, *records(200)]).encode(),
    )
    block_counts = []

    def cut_files_spy(files_df, lines_df, month):
        block_counts.append(lines_df.select("block").distinct().count())
        return cut_files(files_df, lines_df, month)

    with patch.object(traffic_streams, "cut_files", cut_files_spy):
        assert values(
            traffic_folder_stream(spark, data, out, csv_dir=str(csv_dir))
        ) == [(MAY, 2, 2, 399, 2)]
    assert len(block_counts) == 1 and block_counts[0] > 8
    traffic_csv_import(
        spark,
        data,
        batch_out := str(tmp_path / "batch"),
        csv_dir=str(csv_dir / "2025-05"),
        report_month=MAY,
    )
    for table_and_columns in (
        ["monthly_traffic_reports"],
        ["quarantine", "item", "reason", "content"],
    ):
        assert stored(spark, out, *table_and_columns) == stored(
            spark, batch_out, *table_and_columns
        )


def test_folder_stream_ingests_files_once_and_keeps_latest_by_mtime_after_restart(
    spark, data, out, tmp_path
):
    options = {"csv_dir": str(csv_dir := tmp_path / "drop")}
    drop(csv_dir, "2025-05/new + best.csv", make_single_record_csv(1, 30), day=3)
    drop(csv_dir, "2025-05/.arriving.csv", make_single_record_csv(2, 5), day=2)
    with patch.object(
        Ledger,
        "_release_outbox",
        side_effect=[None, RuntimeError("stopped on purpose")],
    ):
        with pytest.raises(Exception, match="on purpose"):
            traffic_folder_stream(spark, data, out, **options)
    assert stored(spark, out, "monthly_traffic_reports", "traffic_delivered") == [30]

    (csv_dir / "2025-05/.arriving.csv").rename(csv_dir / "2025-05/arrived.csv")
    drop(csv_dir, "2025-05/old.csv", make_single_record_csv(1, 10))
    drop(csv_dir, "2025-05/torn.csv", make_single_record_csv(1, 40) + b'a,"b', day=4)
    drop(
        csv_dir,
        "report_month=2025-06-01/east/old.csv.gz",
        gzip.compress(make_single_record_csv(1, 7)),
    )
    for name in ("2025-13/old.csv", "loose.csv", "2025-05/notes.txt"):
        drop(csv_dir, name, make_single_record_csv(1, 99), day=5)
    totals_df = traffic_folder_stream(spark, data, out, **options)
    assert values(totals_df) == [(MAY, 2, 2, 35, 2), (date(2025, 6, 1), 1, 1, 7, 1)]
    assert dict(stored(spark, out, "upload_history", "filename", "outcome")) == {
        **{
            f"2025-05/{name}.csv": "imported"
            for name in ("arrived", "new + best", "old")
        },
        "2025-05/torn.csv": "malformed",
        "2025-13/old.csv": "no_month",
        "loose.csv": "no_month",
        "report_month=2025-06-01/east/old.csv.gz": "imported",
    }
    assert len(list(Path(out, "data").glob("*-traffic_folder_stream-*"))) == 2


def test_json_stream_matches_parquet_stream_invoices_after_restart(
    spark, awkward, tmp_path, out
):
    lines = [
        serialize_event(row) for row in generate_edge_case_tables()["payment_events"]
    ]
    random.Random(2).shuffle(lines)
    (json_dir := tmp_path / "hooks").mkdir()
    for start in range(3):
        (json_dir / f"{start}.jsonl").write_text(
            "\n".join(lines[start::3]), encoding="utf-8"
        )
    options = {"json_dir": str(json_dir), "pace": Pace(files_per_batch=1)}
    with patch.object(
        Ledger, "_release_outbox", side_effect=RuntimeError("stopped on purpose")
    ):
        with pytest.raises(Exception, match="on purpose"):
            webhook_json_stream(spark, awkward, out, **options)
    counts_df = (
        webhook_json_stream(spark, awkward, out, **options)
        .drop("invoice_id")
        .distinct()
    )
    payment_webhook_stream(spark, awkward, str(tmp_path / "parquet"))
    assert stored(spark, out, "invoices") == stored(
        spark, str(tmp_path / "parquet"), "invoices"
    )
    assert sum(values(counts_df, "line_count")) == len(lines)


def test_json_stream_counts_every_line_and_dead_letters_malformed_lines_verbatim(
    spark, tmp_path, out
):
    paid = serialize_event(
        make_event("A", "X1", received_at="2025-06-05T10:01:00.000007")
    )
    unknown = serialize_event(make_event("B", "X9"))
    malformed = [
        "",
        " ",
        paid[:-1],
        f"{paid} x",
        paid + paid,
        f"[{paid}]",
        paid.replace('"', "'"),
        '{"event_id":"C"}',
    ]
    malformed += [
        serialize_event(make_event("C", "X1", body=body))
        for body in (None, "null", "[]", '"text"', "7")
    ]
    ignored = [
        serialize_event(make_event("D", "X1", "CREATED")),
        serialize_event(make_event("E", None)),
        '{"payload":{"resource":7}}',
    ]
    invalid_timestamp = serialize_event(make_event("F", "X2", received_at="soon"))
    (json_dir := tmp_path / "hooks").mkdir()
    (json_dir / "a.jsonl").write_text(
        "\n".join([paid, *malformed, f"{paid}\r", unknown, *ignored, invalid_timestamp])
    )
    os.utime(json_dir / "a.jsonl", (0, 86_400))
    invoices = [
        invoice(i, external_invoice_id=external_id)
        for i, external_id in enumerate(["X1", "X1", "X2"])
    ]
    assert values(
        webhook_json_stream(
            spark, extract(tmp_path, invoices=invoices), out, json_dir=str(json_dir)
        )
    ) == [
        *(
            ("applied", "X1", invoice_id, 2, 1, datetime(2025, 6, 5, 10, 1, 0, 7))
            for invoice_id in (0, 1)
        ),
        ("applied", "X2", 2, 1, 1, datetime(1970, 1, 2)),
        ("broken", None, None, len(malformed), 0, None),
        ("ignored", None, None, 2, 1, None),
        ("ignored", "X1", None, 1, 1, None),
        ("unknown_invoice", "X9", None, 1, 1, None),
    ]
    expected = sorted(
        [*(("broken", line) for line in malformed), ("unknown_invoice", unknown)]
    )
    assert stored(spark, out, "webhook_dead_letters", "reason", "line") == expected
