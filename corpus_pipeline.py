"""Five-stage pipeline that turns raw documents into a training data mix.

Each stage takes the Spark session, the previous stage's output, and the corpus directory, which
also contains the ``labels`` and ``benchmark`` tables. Every stage preserves all input columns,
treats null and empty texts as clean documents with no words, and returns an empty DataFrame for
empty input. Rows with the same ``doc_id`` are kept or dropped together; rows with a null
``doc_id`` pass through until the mixing stage drops them.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillstar.llm import decontamination, jobs, line_dedup, mixing, ngram_join, toxicity
from tillstar.llm.frames import run_staged_job, read_corpus_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the corpus labels and drop the documents it flags."""
    return toxicity.drop_toxic(
        docs, jobs.train_toxicity_model(docs, sf_dir), jobs.TOXICITY_THRESHOLD
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines that duplicate an earlier line and drop documents that lose all their words."""
    return line_dedup.drop_repeated_lines(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ``doc_id`` in each near-duplicate group (5-word shingles, Jaccard >= 0.8)."""
    return ngram_join.drop_near_duplicates(docs, width=5, similarity=0.8)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which benchmark matches cover at least 5% of the words."""
    return decontamination.decontaminate(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents by source weight, returning one row per occurrence, numbered by ``copy``."""
    return mixing.apply_mix(docs, mixing.plan_mix(docs, jobs.SOURCE_WEIGHTS))


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("ngram_jaccard_join", remove_near_duplicates),
    ("benchmark_decontamination", remove_contaminated),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = run_staged_job(spark, partial(stage, spark, docs, sf_dir))
    return docs
