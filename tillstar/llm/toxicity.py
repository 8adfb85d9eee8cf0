"""Toxicity scoring with a recurrent neural network trained on labeled documents."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, octet_length, xxhash64

from tillstar.llm.frames import map_batches, select_texts, exclude_documents
from tillstar.llm.toxicity_model import ToxicityModel, train
from tillstar.llm.words import slice_batches
from tillstar.operators.reshape import union_all
from tillstar.sources.scratch import materialize

# Large enough to amortize each word's character lookup over many occurrences.
_CHUNK_BYTES = 3 << 20


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    examples_per_label: int = 2_500,
    bytes_per_label: int = 8 << 20,
    steps: int = 120,
    seed: int = 0,
) -> ToxicityModel:
    """Train on a bounded, seeded sample of the documents whose ``labels.toxic`` is 0 or 1.

    For each label, at most ``examples_per_label`` full texts are sampled, stopping once their total
    size reaches ``bytes_per_label``. Null texts and labels are ignored, and a document with both
    labels is treated as toxic.
    """
    sample_key = xxhash64(lit(seed), "doc_id")
    doc_labels = (
        labels.select("doc_id", col("toxic").cast("int"))
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    sampled_labels = union_all(
        doc_labels.filter(col("toxic") == label)
        .orderBy(sample_key)
        .limit(examples_per_label)
        for label in (0, 1)
    )
    text_bytes = octet_length("text")
    running_window = (
        Window.partitionBy("toxic")
        .orderBy(sample_key)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    examples = materialize(
        select_texts(docs).dropna().join(broadcast(sampled_labels), "doc_id").distinct()
    )
    within_budget = examples.select(
        "doc_id", (F.sum(text_bytes).over(running_window) - text_bytes).alias("ahead")
    )
    within_budget = within_budget.filter(col("ahead") < bytes_per_label)
    sample = examples.join(broadcast(within_budget), "doc_id", "left_semi").toArrow()
    sample = sample.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    return train(
        sample["text"].combine_chunks(), sample["toxic"].to_numpy(), steps, seed
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and a ``score`` from 0 to 1 for each row, based only on its full text.

    Null texts and texts with no words score 0. Duplicate rows and null IDs are preserved.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, _CHUNK_BYTES):
            scores = broadcast_model.value.scores(batch["text"])
            yield pa.record_batch({"doc_id": batch["doc_id"], "score": scores})

    return map_batches(select_texts(docs), score_batches, "doc_id long, score double")


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Drop documents that score at or above ``threshold``, preserving all columns."""
    toxic_docs = score_toxicity(docs, model).filter(col("score") >= threshold)
    return exclude_documents(docs, materialize(toxic_docs.select("doc_id")))
