"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the SparkSession, the previous stage's output and the input table directory.
All stages except the last preserve the input columns exactly, including arbitrary extra columns.
Text is never truncated, and null text is treated as empty. Rows with a null ID or source are
processed normally, and empty input produces empty output.
"""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from partnerledger.llm.line_dedup import remove_repeated_lines
from partnerledger.llm.mixing import assign_cyclic_weights, mix_sources, materialize_mix
from partnerledger.llm.packing import pack_documents
from partnerledger.llm.queries import held_out, read_table
from partnerledger.llm.simhash import drop_near_duplicates
from partnerledger.llm.texts import WORD_PATTERN
from partnerledger.llm.toxicity import drop_toxic, train_toxicity
from partnerledger.sources import files
from partnerledger.sources.scratch import new_scratch_path, scratch_scope


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a classifier trained on ``labels``. Null and empty texts are also scored."""
    return drop_toxic(
        docs,
        train_toxicity(docs, read_table(spark, sf_dir, "labels").filter(~held_out())),
    )


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate line sequences and update ``n_chars`` if present. Drop only modified documents with no words left."""
    deduped_df = remove_repeated_lines(docs.select("doc_id", "text", _pack_metadata()))
    is_unchanged = F.col("removed_lines") == 0
    filtered_df = deduped_df.filter(is_unchanged | F.col("text").rlike(WORD_PATTERN))
    if "n_chars" in docs.columns:
        n_chars = F.when(is_unchanged, F.col("carried.n_chars")).otherwise(
            F.length("text")
        )
        filtered_df = filtered_df.withColumn(
            "carried", F.col("carried").withField("n_chars", n_chars)
        )
    return _unpack_metadata(filtered_df, docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document per SimHash cluster. Texts with no words share a cluster, as do duplicate rows."""
    return drop_near_duplicates(docs, shingle_words=3, radius=3)


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to cyclic source weights (1, 2, 3, 1, ...; null source last), with at most three copies per document."""
    mixed_df = mix_sources(
        docs.select("doc_id", "source", "text", _pack_metadata()),
        assign_cyclic_weights(docs),
    )
    return _unpack_metadata(materialize_mix(mixed_df), docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all document chunks into sequences, keeping copies separate. Texts with no words are excluded."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", toxicity),
    ("line_dedup", line_dedup),
    ("simhash_near_dedup", near_dedup),
    ("mixing", mixing),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the pipeline on ``documents``, writing each stage's output to ``out_dir/<stage>`` and reading it back.

    Rerunning with the same ``out_dir`` resumes after the last completed stage.
    If it is omitted, outputs are kept in the shared checkpoint directory until the application exits.
    """
    out_dir = out_dir or new_scratch_path(spark)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if not files.exists(spark, output_path := f"{out_dir}/{name}"):
            staging_path = f"{output_path}-unfinished-{uuid.uuid4().hex}"
            with scratch_scope(spark):
                stage(spark, docs, sf_dir).write.parquet(staging_path)
            files.move_into_place(spark, staging_path, output_path)
        docs = spark.read.parquet(output_path)
    return docs


def _pack_metadata() -> Column:
    """Pack all columns except ``text`` into a struct to avoid name collisions with operator output columns."""
    return F.struct("*").dropFields("text").alias("carried")


def _unpack_metadata(df: DataFrame, docs: DataFrame) -> DataFrame:
    return df.select("text", "carried.*").select(
        *(f"`{name}`" for name in docs.columns)
    )
