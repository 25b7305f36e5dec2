"""Validate the raw feed reports against plain parsers. Malformed payloads and files are synthetic test data."""

import json
import random
import re
from collections import Counter

from partnerledger.jobs.traffic import traffic_upload_history
from partnerledger.operators.csv_records import split_into_lines, find_csv_errors
from partnerledger.operators.traffic import REQUIRED_COLUMNS
from partnerledger.plans.feeds import (
    FAULT_COLUMNS,
    feed_field_profile,
    traffic_file_faults,
    traffic_upload_faults,
)
from partnerledger.sources.csv_files import read_csv_lines
from tests.support import make_event, extract, make_request, make_upload, values

HEADER = "partner_email,remark,traffic_delivered,warm_leads_sent\n"
VALID_CSV_ROW = "a,b,1,2\n"
JSON_LEAF_CASES = [
    (None, "null"),
    (True, "boolean"),
    (7, "number"),
    (1e30, "number"),
    ("", "empty_text"),
    ("-1.50", "decimal_text"),
    ("2024-02-29", "date_text"),
    ("2025-09-31", "text"),
    ('{"a": [1]}', "text"),
]


def generate_random_json(
    rng: random.Random, path: str, node_type: str | None = None
) -> tuple[object, set]:
    """Return a random JSON value and the set of (path, shape) pairs it contains."""
    node_type = node_type or rng.choices(["object", "array", "leaf"], [1, 1, 3])[0]
    if node_type == "leaf":
        value, shape = rng.choice(JSON_LEAF_CASES)
        return value, {(path, shape)}
    keys = rng.sample(["a", "id_1", "id_22", "x y", "宿", ""], rng.randint(0, 3))
    segments = [
        "[]" if node_type == "array" else "." + re.sub("[0-9]+", "#", key)
        for key in keys
    ]
    children = [generate_random_json(rng, path + segment) for segment in segments]
    child_values = [value for value, _ in children]
    shapes = {(path, node_type)}.union(*(shapes for _, shapes in children))
    return (
        child_values if node_type == "array" else dict(zip(keys, child_values))
    ), shapes


def test_profile_counts_each_path_and_shape_once_per_message_at_any_depth(run):
    rng = random.Random(0)
    cases = [generate_random_json(rng, "$", "object") for _ in range(300)]
    bodies = [json.dumps(value) for value, _ in cases] + [
        '{"d":' + "[" * 60 + "]" * 60 + "}",
        '{"t": 1, "t": true}',
    ]
    malformed = [
        None,
        "",
        "[]",
        "null",
        '{"a": 1',
        '{"a": 1} x',
        '{"a": 1},{"b": 2}',
        "{'a': 1}",
        '{"a": NaN}',
    ]
    expected = Counter(shape for _, shapes in cases for shape in shapes)
    expected.update(("$.d" + "[]" * depth, "array") for depth in range(60))
    expected.update(
        {
            ("$", "object"): 2,
            ("$", "broken"): len(malformed),
            ("$.t", "number"): 1,
            ("$.t", "boolean"): 1,
        }
    )
    requests = [
        make_request(i, "note_add", body) for i, body in enumerate(bodies + malformed)
    ]
    actual = values(
        run(feed_field_profile, api_requests=requests), "path", "shape", "message_count"
    )
    assert {(path, shape): count for path, shape, count in actual} == expected


def test_profile_reports_renamed_field_as_removed_field_and_new_unread_field(run):
    def make_webhook_event(day: int, event_type: str, id_field: str) -> dict:
        body = json.dumps({"event_type": event_type, "resource": {id_field: "X"}})
        return make_event(
            f"E{day}", "X", body=body, received_at=f"2025-06-{day:02d} 00:00"
        )

    events = [
        make_webhook_event(7, "PAID", "id"),
        make_webhook_event(8, "PAID", "invoice_id"),
        make_webhook_event(1, "REFUNDED", "id"),
    ]
    profile_df = run(
        feed_field_profile,
        payment_events=[*events, make_webhook_event(9, "CREATED", "id")],
    )
    assert values(
        profile_df.filter("trend != 'steady' OR NOT is_read"),
        "kind",
        "path",
        "trend",
        "is_read",
    ) == [
        ("PAID", "$.resource.id", "gone", True),
        ("PAID", "$.resource.invoice_id", "new", False),
    ]


def test_profile_scans_each_feed_once_without_shuffling_payloads(spark, awkward, plans):
    with plans() as query_plans:
        feed_field_profile(spark, awkward).collect()
    (scan_plan,) = [
        plan
        for plan in query_plans
        if "api_requests.parquet" in plan or "payment_events.parquet" in plan
    ]
    assert not re.search(r"\) Exchange\nInput .*(body|members)#", scan_plan)


def test_csv_validation_reports_line_numbers_and_stops_at_first_invalid_quote(run):
    texts = [
        HEADER
        + 'a,"two\nlines",1,2\n\n'
        + "a,b,1\r\n"
        + VALID_CSV_ROW
        + 'a,"x\n,y",1,2,3\n',
        HEADER + "a,b\n" + 'a,5" disk,1,2\n' + "a,b\n",
        HEADER + VALID_CSV_ROW + 'a,"never closed,1,2\n' + "a,b\n",
        '\n "partner_email" ,Traffic_Delivered\n',
        '"partner_email\n' + VALID_CSV_ROW,
        None,
        HEADER + VALID_CSV_ROW,
    ]
    errors_df = run(
        traffic_upload_faults,
        traffic_uploads=[make_upload(i, text) for i, text in enumerate(texts)],
    )
    assert values(errors_df, "upload_id", *FAULT_COLUMNS) == [
        (0, 5, 2, "uneven_fields", "3 instead of 4"),
        (0, 7, 4, "uneven_fields", "5 instead of 4"),
        (1, 2, 1, "uneven_fields", "2 instead of 4"),
        (1, 3, 2, "misplaced_quote", None),
        (2, 3, 2, "open_quote", None),
        (3, None, None, "no_records", None),
        (3, 2, 0, "missing_column", "traffic_delivered"),
        (3, 2, 0, "missing_column", "warm_leads_sent"),
        (4, 1, 0, "open_quote", None),
        (5, None, None, "no_records", None),
    ]


def test_csv_errors_match_import_rejections_regardless_of_chunking(spark, tmp_path):
    rng = random.Random(2)
    tokens = ['"', '"', ",", "\n", "\r\n", " ", "x", '""', '"\n"']
    texts = [
        f'{HEADER}a,{"".join(rng.choices(tokens, k=rng.randint(1, 5)))},1,2\n{VALID_CSV_ROW}'
        for _ in range(300)
    ]
    data_dir = extract(
        tmp_path, traffic_uploads=[make_upload(i, text) for i, text in enumerate(texts)]
    )
    rejected_files = values(
        traffic_upload_history(spark, data_dir).filter("outcome != 'imported'"),
        "filename",
    )
    errors = values(traffic_upload_faults(spark, data_dir), "filename", *FAULT_COLUMNS)
    assert (
        50 < len(rejected_files) < 280
        and sorted({row[0] for row in errors}) == rejected_files
    )
    files_df = spark.createDataFrame(
        [(f"{i}.csv", text) for i, text in enumerate(texts)], ["filename", "text"]
    )
    assert (
        values(
            find_csv_errors(files_df, split_into_lines(files_df, 2), REQUIRED_COLUMNS),
            "filename",
            *FAULT_COLUMNS,
        )
        == errors
    )


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "4000",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    record = 'a,"one\n\na,b,1\n""four""",1,2\n'
    (tmp_path / "large.csv").write_text(
        HEADER + (record * 999 + "a,b,1\n") * 2 + record + 'a,b",1,2\n' + record * 99
    )
    (tmp_path / "empty.csv").touch()
    assert (
        read_csv_lines(spark, str(tmp_path))[1].select("block").distinct().count() > 8
    )
    assert values(traffic_file_faults(spark, str(tmp_path))) == [
        ("empty.csv", None, None, "no_records", None),
        ("large.csv", 3998, 1000, "uneven_fields", "3 instead of 4"),
        ("large.csv", 7995, 2000, "uneven_fields", "3 instead of 4"),
        ("large.csv", 8000, 2002, "misplaced_quote", None),
    ]


def test_empty_feeds_produce_empty_reports(run):
    assert run(feed_field_profile).isEmpty() and run(traffic_upload_faults).isEmpty()
