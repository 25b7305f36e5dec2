"""String formatting, comparison and strict parsing."""

from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F

from partnerledger.functions.dates import to_utc

# Reserved HTML characters and their entities. The ampersand must be replaced first.
HTML_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&#34;", "'": "&#39;"}

PLAIN_DECIMAL_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"
ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
ISO_TIMESTAMP_PATTERN = r"\A[+-]?[0-9]{4,}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9:.]+"


def format_template(template: str, **values: Column) -> Column:
    """Replace each ``{name}`` in ``template`` with its entry in ``values``, falling back to the column of that name.

    Amounts keep two decimal places and dates are formatted as yyyy-MM-dd. Any null value makes the result null.
    """
    fragments = []
    for literal, name, _, _ in Formatter().parse(template):
        if literal:
            fragments.append(F.lit(literal))
        if name:
            fragments.append(
                (values[name] if name in values else F.col(name)).cast("string")
            )
    return F.concat(*fragments)


def escape_html(text: Column | str) -> Column:
    """Escape text for use in HTML content and quoted attributes."""
    for character, entity in HTML_ENTITIES.items():
        text = F.replace(text, F.lit(character), F.lit(entity))
    return text


def guest_key(name: Column | str = "guest_name") -> Column:
    """Normalize a name's case and whitespace for matching, returning null if the result is empty."""
    return blank_to_null(F.trim(F.regexp_replace(F.lower(name), "[ \t\r\n]+", " ")))


def contains_ignore_case(text: Column | str, substring: str) -> Column:
    """Check whether ``text`` contains the literal ``substring``, ignoring case."""
    return F.lower(text).contains(F.lower(F.lit(substring)))


def blank_to_null(text: Column | str) -> Column:
    return F.nullif(text, F.lit(""))


def is_blank(text: Column | str) -> Column:
    return blank_to_null(text).isNull()


def parse_decimal(text: Column, data_type: str) -> Column:
    """Parse a plain decimal string, rounding to ``data_type``. Return null for other input or on overflow."""
    return F.when(text.rlike(PLAIN_DECIMAL_PATTERN), text.try_cast(data_type))


def read_date(text: Column) -> Column:
    """Parse a yyyy-MM-dd date, returning null for invalid dates or other formats."""
    return F.when(text.rlike(ISO_DATE_PATTERN), text.try_cast("date"))


def read_timestamp(text: Column) -> Column:
    """Parse an ISO timestamp, converting to UTC if it specifies a time zone. Return null for other input."""
    naive_ts = text.try_cast("timestamp_ntz")
    utc_ts = to_utc(text.try_cast("timestamp_ltz"))
    return F.when(text.rlike(rf"{ISO_TIMESTAMP_PATTERN}\z"), naive_ts).when(
        text.rlike(ISO_TIMESTAMP_PATTERN), utc_ts
    )


def first_matching_label(**conditions: Column) -> Column:
    """Return the name of the first true condition, or null if none match. Chain ``otherwise`` to set a default."""
    label = F
    for name, condition in conditions.items():
        label = label.when(condition, name)
    return label


def all_matching_labels(**conditions: Column) -> Column:
    """Return the names of all true conditions as an array."""
    return F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in conditions.items()))
    )
