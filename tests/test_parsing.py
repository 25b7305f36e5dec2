"""Tests for parsing request bodies and files. The malformed inputs are synthetic."""

import csv
import io
import json
import random
from datetime import date
from decimal import Decimal

from pyspark.sql import functions as F

from partnerledger.functions import csv_text, dates, json_fields, text
from partnerledger.functions.money import MONEY
from partnerledger.operators.payments import parse_events
from partnerledger.operators.submissions import validate_submissions, parse_answers
from tests.support import make_event, values


def create_body_df(spark, bodies):
    return spark.createDataFrame([(body,) for body in bodies], "body string")


def evaluate_by_body(df, column):
    return dict(values(df.withColumn("outcome", column), "body", "outcome"))


def test_json_fields_require_single_well_formed_object(spark):
    valid = ["{}", ' {"a": null}\n', '{"a": "x", "a": "y"}', '{"other": [1, {"b": 2}]}']
    invalid = [
        None,
        "",
        " ",
        "null",
        "7",
        '"a"',
        "[]",
        "[{}]",
        "{",
        "{} x",
        "{}{}",
        "{},{}",
        "{}]",
        "{}]{}",
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 1,}',
    ]
    invalid += [
        '{"a": "raw\nbreak"}',
        '{"a": "bad \\q escape"}',
        '{"other": "bad \\q escape"}',
        '{"a": 01}',
    ]
    invalid += [
        '{"a": "x"},null] junk',
        '{"a": "x"},{"_end_of_body": "guess"}] junk',
        '{"a": "x"},[1',
        "{},null",
    ]
    expected = dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)
    for schema in ("struct<a: string>", "struct<>", "map<string, string>"):
        parsed_df = json_fields.with_json_fields(
            create_body_df(spark, valid + invalid), schema
        )
        assert evaluate_by_body(parsed_df, F.col("fields").isNotNull()) == expected


def test_truncated_events_are_unreadable(spark):
    full_body = make_event("E", "X")["body"]
    events = parse_events(
        create_body_df(
            spark, [full_body[:length] for length in range(len(full_body) + 1)]
        )
    )
    assert values(events.filter("readable OR event_type IS NOT NULL"), "body") == [
        full_body
    ]


def test_amounts_must_be_json_numbers_or_decimal_strings_within_range(spark):
    valid = {
        "12345678.505": "12345678.51",
        "1e3": "1000",
        "-0.005": "-0.01",
        '"007.1"': "7.1",
        '"99999999.994"': "99999999.99",
    }
    valid['"1.' + "4" * 60 + '"'] = "1.44"
    invalid = [
        '"1e3"',
        '" 1"',
        '"1\\n"',
        '"+1"',
        '".5"',
        '"5."',
        '"２"',
        '"99999999.995"',
        "1e400",
        "9" * 50,
        "true",
        "[1]",
        "null",
    ]
    expected = {
        f'{{"a": {raw_value}}}': Decimal(amount) for raw_value, amount in valid.items()
    }
    expected |= {f'{{"a": {raw_value}}}': None for raw_value in invalid}
    parsed_df = json_fields.with_json_fields(
        create_body_df(spark, expected), "struct<a: variant>"
    )
    assert (
        evaluate_by_body(parsed_df, json_fields.as_decimal("fields.a", MONEY))
        == expected
    )


def test_read_date_accepts_only_valid_iso_dates(spark):
    invalid = [
        "2025-02-29",
        "2025-9-01",
        "2025-09-01 ",
        "2025-09-01T00:00",
        "0000-01-01",
        "2025-00-10",
        "next week",
    ]
    expected = dict.fromkeys(invalid) | {"2024-02-29": date(2024, 2, 29)}
    assert (
        evaluate_by_body(create_body_df(spark, expected), text.read_date(F.col("body")))
        == expected
    )


def test_parse_leading_integer(spark):
    expected = {
        "1,480": 1,
        "37 approx": 37,
        "n/a": 0,
        "": 0,
        "-5": -5,
        "+05": 5,
        "- 5": 0,
        "0" * 30 + "7": 7,
    }
    expected |= {"-2147483648": -(2**31), "2147483648": None, "9" * 40: None}
    assert (
        evaluate_by_body(
            create_body_df(spark, expected),
            csv_text.parse_leading_integer(F.col("body")),
        )
        == expected
    )


def split_csv(spark, content):
    fields = F.transform(csv_text.split_records("body"), csv_text.split_fields)
    return (
        create_body_df(spark, [content])
        .select(F.transform(fields, lambda row: F.transform(row, csv_text.field_value)))
        .first()[0]
    )


def test_python_csv_writer_output_round_trips(spark):
    rng = random.Random(2)
    rows = [
        ["".join(rng.choices('ab ,"\r\n\\é🌿', k=rng.randint(0, 6))) for _ in range(3)]
        for _ in range(500)
    ]
    rows.append(['"' * 50_000, "\n" * 50_000, "x" * 50_000])
    content = io.StringIO()
    csv.writer(content, quoting=csv.QUOTE_ALL).writerows(rows)
    assert split_csv(spark, content.getvalue()) == rows


def test_csv_parser_trims_outside_quotes_and_detects_malformed_quoting(spark):
    content = ' a ,\t" b " \r\n\r\n  \n,\nx"y"z\n"x"y\n"open,1\n2'
    assert split_csv(spark, content) == [["a", " b "], ["", ""], None, None, None]


def test_id_suffixes_do_not_affect_form_body_validation(spark):
    valid = [
        '{"status_17": "a_1", "status_28": "b"}',
        '{"notes_9": {"a_1": [10, 2e30]}}',
        r'{"a_1\u0032": "_2\""}',
    ]
    invalid = [
        '{"a_1": 1_2}',
        '{"a_1": 012}',
        r'{"a_1": "\u_123"}',
        '{"a_1": "b_2}',
        "{a_1: 1}",
        '{"a_1": 1}_2',
        "12",
    ]
    submissions = create_body_df(spark, valid + invalid).selectExpr(
        "body",
        "'t' AS token",
        "1L AS request_id",
        "1L AS partner_id",
        "TIMESTAMP_NTZ '2025-06-11' AS received_at",
    )
    forms = spark.sql(
        "SELECT 't' AS unique_token, 1L AS partner_id, DATE '2025-05-01' report_month, 'sent' status"
    )
    reasons = evaluate_by_body(
        validate_submissions(submissions, forms), F.col("reason")
    )
    assert reasons == dict.fromkeys(valid) | dict.fromkeys(invalid, "bad_body")


def test_duplicate_form_keys_use_last_value(spark):
    body = '{"status_5": "canceled", "notes_5": "first", "status_5": "completed", "notes_5": "", "status_05": "x",'
    body += json.dumps(
        {"notes_0": " n ", "status_" + "9" * 20: "canceled", "my_status_6": "canceled"}
    )[1:]
    answers = parse_answers(
        create_body_df(spark, [body]).withColumn("request_id", F.lit(1))
    )
    assert values(answers, "booking_id", "status", "notes") == [
        (None, "canceled", None),
        (0, None, " n "),
        (5, "completed", None),
    ]


def test_month_arithmetic_does_not_overflow_short_months():
    assert dates.previous_month(date(2025, 3, 31)) == date(2025, 2, 1)
    assert dates.next_month(date(2024, 12, 31)) == date(2025, 1, 1)
    assert dates.add_months(date(2024, 2, 29), -12) == date(2023, 2, 28)
