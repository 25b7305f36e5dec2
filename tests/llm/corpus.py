"""Small test corpora. All texts, addresses and chat turns are synthetic."""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
SYLLABLES = (
    "ba",
    "ce",
    "di",
    "fo",
    "gu",
    "ha",
    "je",
    "ki",
    "lo",
    "mu",
    "né",
    "pö",
    "ra",
    "se",
    "ti",
    "vo",
)


def table(spark: SparkSession, rows, columns: str) -> DataFrame:
    schema = to_arrow_schema(DataType.fromDDL(columns))
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def documents(spark: SparkSession, rows) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` tuples."""
    full_rows = [
        (doc_id, text, "xx", *(source or ["web"]), text and len(text) or 0)
        for doc_id, text, *source in rows
    ]
    return table(spark, full_rows, DOCUMENTS_SCHEMA)


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add a literal column for each name, using the name as its value."""
    return df.withColumns({name: F.lit(name) for name in names})


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(rng: random.Random, word_count: int) -> str:
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(word_count)
    ]
    sentences = (
        " ".join(words[start : start + 9]) for start in range(0, word_count, 9)
    )
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering null, empty, blank, short, non-Latin and very long texts, duplicate rows and IDs, and null IDs."""
    rng = random.Random(99)
    duplicate_text = generate_text(rng, 60)
    return [
        (9001, None, None),
        (9002, "", "web"),
        (9003, " \t\r\n\x0b\x0c\n", ""),
        (9004, "One", "web"),
        (9005, "Two\N{NO-BREAK SPACE}joined \x1c ÉÀ\N{GRINNING FACE}\x00", None),
        (9006, "\n".join(generate_text(rng, 40) for _ in range(1750)), "books"),
        (9007, duplicate_text, "web"),
        (9007, duplicate_text, "web"),
        (9008, generate_text(rng, 30), "web"),
        (9008, generate_text(rng, 31), "web"),
        (None, generate_text(rng, 32), "web"),
        (-(2**63), generate_text(rng, 33), "web"),
    ]


def to_sorted_tuples(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
