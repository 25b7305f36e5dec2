"""Parsing of CSV text stored in a column.

Spark's CSV reader is unsuitable here: each upload has its own header, and files with malformed
quoting must be rejected rather than repaired. All regex quantifiers are possessive, so matching
takes linear time and does not grow the stack for any input.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE = " \t\r\f\v"
RECORD_PATTERN = r'(?:[^"\n]++|"[^"]*+"?+)++'
FIELD_PATTERN = r'(?:\s*+"(?:[^"]++|"")*+"\s*+|[^",]*+)'


def split_records(text: Column | str) -> Column:
    """Split CSV text into records, skipping blank lines. Line breaks inside quotes do not end a record."""
    records = F.regexp_extract_all(text, F.lit(RECORD_PATTERN), 0)
    return F.filter(records, lambda record: F.trim(record, F.lit(WHITESPACE)) != "")


def split_fields(record: Column) -> Column:
    """Split a record into raw fields, or return null if its quoting is malformed."""
    raw_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({FIELD_PATTERN}),"), 1
    )
    return F.when(~record.contains('"'), F.split(record, ",")).when(
        record.rlike(rf"\A{FIELD_PATTERN}(?:,{FIELD_PATTERN})*+\z"), raw_fields
    )


def field_value(field: Column) -> Column:
    """Trim a field and, if it is quoted, strip the enclosing quotes and unescape doubled quotes."""
    trimmed = F.trim(field, F.lit(WHITESPACE))
    unquoted = F.replace(
        F.substring(trimmed, 2, F.length(trimmed) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(trimmed.startswith('"'), unquoted).otherwise(trimmed)


def parse_leading_integer(text: Column) -> Column:
    """Parse the leading signed integer in ``text``. Return 0 if there is none, or null on 32-bit overflow."""
    digits = F.regexp_extract(text, r"\A\s*+([+-]?[0-9]++)", 1)
    return F.when(digits == "", 0).otherwise(digits.try_cast("int"))
