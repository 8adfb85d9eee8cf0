"""Jobs that apply the operators to the tables in a corpus directory, given (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, broadcast, col, sha2, size

from tillstar.llm import (
    decontamination,
    language_id,
    line_dedup,
    mixing,
    ngram_join,
    toxicity,
    warc,
)
from tillstar.llm.frames import in_fold, read_corpus_table
from tillstar.llm.toxicity_model import ToxicityModel
from tillstar.sources.scratch import resolve_output_dir

SOURCE_WEIGHTS = mixing.cyclic_weights(5, 2, 1)
TOXICITY_THRESHOLD = 0.5


def near_duplicate_documents(
    spark: SparkSession, data_dir: str, width: int = 4, similarity: float = 0.85
) -> DataFrame:
    """Return each document's shingle count and near-duplicate group."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return ngram_join.find_near_duplicate_groups(docs, width, similarity)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A third are ``held_out`` from training for evaluation."""
    docs = read_corpus_table(spark, data_dir, "documents")
    is_held_out = in_fold(3, 1)
    filters = language_id.fit_language_filters(docs.filter(~is_held_out))
    predictions = language_id.identify_languages(docs, filters)
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's overlap with the benchmark and a hash of the matching item ids."""
    contamination = decontamination.find_contamination(
        read_corpus_table(spark, data_dir, "documents"),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, then read them back and return their inventory."""
    archive_dir = f"{resolve_output_dir(spark, output_dir)}/warc"
    warc.archive_pages(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    return warc.read_archive_inventory(spark, archive_dir)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count in the weighted mix, with its source's target."""
    mix = mixing.plan_mix(
        read_corpus_table(spark, data_dir, "documents"), SOURCE_WEIGHTS
    )
    join_condition = col("sources")[0].eqNullSafe(col("source"))
    # Safe to broadcast: plan_mix rejects more than mixing.MAX_PATTERNS sources.
    return mix.documents.join(broadcast(mix.sources), join_condition).select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. A fifth of the labels are ``held_out`` for evaluation."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return toxicity.score_toxicity(docs, train_toxicity_model(docs, data_dir)).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with duplicate lines removed, and the number removed."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return line_dedup.dedup_lines(docs.select("doc_id", "text"))


def train_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Train a model on ``docs`` using the labels in ``data_dir``, excluding the held-out fold."""
    labels = read_corpus_table(docs.sparkSession, data_dir, "labels")
    return toxicity.fit_toxicity(docs, labels.filter(~_is_held_out()))


def _is_held_out() -> Column:
    return in_fold(5, 0)
