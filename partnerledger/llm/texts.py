"""Shared helpers for corpus operators: tokenization, document keys and text UDFs."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Matches words delimited by ASCII whitespace, consistent with ``bytes.split()``.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
MAX_DOC_ID = 2**63 - 1


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def text_bytes(text: Column | str = "text") -> Column:
    return null_to_empty(text).cast("binary")


def words(text: Column | str) -> Column:
    return F.regexp_extract_all(null_to_empty(text), F.lit(WORD_PATTERN), 0)


def word_count(text: Column | str) -> Column:
    return F.size(words(text)).cast("bigint")


def document_sort_key() -> Column:
    """Return a key that sorts documents by ``doc_id``, nulls last, breaking ties by text hash."""
    rank = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(MAX_DOC_ID))
    return F.struct(
        rank.alias("rank"), F.xxhash64(null_to_empty("text")).alias("text_hash")
    )


def unused_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def bucket_count(df: DataFrame, size: Column, bucket_size: int) -> int:
    """Return the number of hash buckets needed to average at most ``bucket_size`` of the total ``size`` each.

    The result is at least the number of shuffle partitions.
    """
    total_size = df.agg(F.sum(size)).first()[0] or 0
    return max(
        total_size // bucket_size + 1,
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row instead of once per element in an array function."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def apply_text_udf(
    func: Callable[[bytes], object], return_type: str, text: Column | str = "text"
) -> Column:
    """Apply ``func`` to each text's UTF-8 bytes. Texts arrive in Arrow batches and are converted one at a time."""
    data_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(data_type)

    @F.arrow_udf(data_type)
    def measure_texts(texts: pa.Array) -> pa.Array:
        return pa.array([func(value.as_py()) for value in texts], arrow_type)

    return measure_texts(text_bytes(text))
