"""Queries that run each corpus operator with standard settings on a full table from a Parquet data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from partnerledger.llm.chats import format_chats
from partnerledger.llm.collocations import find_frequent_phrases, rank_collocations
from partnerledger.llm.jaccard import find_jaccard_groups
from partnerledger.llm.lexical_search import rank_documents
from partnerledger.llm.line_dedup import remove_repeated_lines
from partnerledger.llm.mixing import assign_cyclic_weights, mix_sources
from partnerledger.llm.packing import pack_documents
from partnerledger.llm.quality import evaluate_quality
from partnerledger.llm.sharding import assign_shards, content_key, stored_size
from partnerledger.llm.simhash import find_near_duplicate_groups
from partnerledger.llm.texts import null_to_empty, word_count
from partnerledger.llm.toxicity import score_toxicity, train_toxicity
from partnerledger.llm.url_filter import classify_urls
from partnerledger.sources.scratch import materialize

# Default URL rules as (host and path prefix, verdict). A host also matches its subdomains.
URL_RULES = (
    ("net/", "block"),
    ("example.net/en/", "allow"),
    ("example.com/de/", "block"),
    ("org/fr/", "allow"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% holdout set used for classifier evaluation."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False)
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's allow/block verdict and matching rule from ``URL_RULES``. Unmatched pages are allowed."""
    rules = spark.createDataFrame(URL_RULES, "rule string, verdict string")
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return classify_urls(pages, rules).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign document pieces to 2,048-word sequences, keeping identical texts in separate sequences."""
    return pack_documents(read_table(spark, data_dir, "documents"))


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format conversations as ChatML with training spans, dropping those that are a prefix of another."""
    return format_chats(read_table(spark, data_dir, "conversations"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate runs of at least 3 lines or 50 words from each document and report their line ranges."""
    return remove_repeated_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count ``taken`` from each document by nested mixes of 100%, 50% and 10% of the corpus size.

    Source weights cycle through 1, 2 and 3, and no document is sampled more than three times.
    """
    docs = read_table(spark, data_dir, "documents")
    doc_sizes = materialize(
        docs.select("doc_id", "source", word_count("text").alias("size"))
    )
    return mix_sources(
        doc_sizes,
        assign_cyclic_weights(doc_sizes),
        budgets=(1.0, 0.5, 0.1),
        size=F.col("size"),
    ).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "mixes[0].target AS target",
        "mixes[0].copies * size AS taken",
        "source",
        "mixes[1].copies * size AS taken_by_half",
        "mixes[2].copies * size AS taken_by_tenth",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule statistics and whether it passes a quality filter calibrated on ``labels``."""
    scored = evaluate_quality(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )
    stat_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return scored.select("doc_id", *stat_columns, "base_failed", "kept", "anomaly")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the ``held_out`` labels."""
    docs = read_table(spark, data_dir, "documents")
    model = train_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~held_out())
    )
    return score_toxicity(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", "predicted"
    )


def sharded_documents(
    spark: SparkSession, data_dir: str, num_shards: int = 16
) -> DataFrame:
    """Return each document's shard, slot and text checksum. Identical texts share a shard.

    Shards are balanced by bytes, as recorded in ``law``. These shard boundaries shift when a shard is
    added, so ``grown_shard`` is null.
    """
    manifest = materialize(
        read_table(spark, data_dir, "documents").select(
            "doc_id",
            stored_size("text").alias("size"),
            F.crc32(null_to_empty("text").cast("binary")).alias("text_crc32"),
            content_key("text").alias("group_key"),
        )
    )
    return assign_shards(
        manifest, num_shards, F.col("group_key"), F.col("size")
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "group_key",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of 3-word shingles and its connected component at Hamming distance <= 3."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=3, radius=3
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's 5-word shingle count, plus its connected component and edges at Jaccard similarity >= 0.8."""
    return find_jaccard_groups(
        read_table(spark, data_dir, "documents"), shingle_words=5, percent=80
    )


def benchmark_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 documents by BM25 for each benchmark item, to surface benchmark contamination."""
    return rank_documents(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
        top=50,
    )


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 2,000 strongest collocations per language, among bigrams and trigrams with at least 10 occurrences."""
    phrases = find_frequent_phrases(
        read_table(spark, data_dir, "documents"), min_count=10, max_words=3
    )
    return rank_collocations(phrases, top=2000, nested_percent=50)
