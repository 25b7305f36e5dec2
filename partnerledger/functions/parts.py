"""Helpers for writing a document of any size as ordered parts, one per page of ``ordering.paginate``.

Parts are fragments. Concatenating them in order yields the same single document regardless of page size.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

Text = Column | str


def build_part_text(opening: Text, *fragments: Column, closing: Text) -> Column:
    """Concatenate a page's fragments, adding ``opening`` on the first page and ``closing`` on the last. Nulls are skipped."""
    is_first_page = F.col("page") == 1
    is_last_page = F.col("page") == F.col("page_count")
    return F.concat_ws(
        "", F.when(is_first_page, opening), *fragments, F.when(is_last_page, closing)
    )


def to_unclosed_json(struct_col: Column) -> Column:
    """Serialize a struct to JSON without the closing brace, so that more fields can be appended."""
    return F.regexp_replace(F.to_json(struct_col), r"\}\z", "")


def part_numbers() -> tuple[Column, Column]:
    return F.col("page").alias("part"), F.col("page_count").alias("part_count")
