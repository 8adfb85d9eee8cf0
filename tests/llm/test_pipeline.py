"""Test the corpus pipeline end to end and the jobs on empty tables. All texts are synthetic."""

import random

import pytest

import corpus_pipeline
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, prose
from tests.support import collect_tuples
from tillstar.llm import jobs
from tillstar.sources.scratch import materialize


def test_each_stage_removes_only_expected_content(spark, tmp_path):
    rng = random.Random(0)
    texts = {doc_id: prose(rng, 60) for doc_id in range(120)}
    toxic_texts = {
        doc_id: f"{prose(rng, 20)} zorgish {prose(rng, 20)} zorgling"
        for doc_id in range(200, 240)
    }
    question, footer = prose(rng, 30), prose(rng, 55)
    texts |= {
        300: f"{prose(rng, 60)}\n{footer}",
        301: f"{(unique_line := prose(rng, 60))}\n{footer} more",
        302: texts[0],
        303: texts[1].replace(" ", "\n", 1).replace("0 ", "0\n").replace("1 ", "1\n"),
        304: f"{prose(rng, 60)} {question}",
    }
    texts |= dict(enumerate(EDGE_CASE_TEXTS, 400))
    labels = [(doc_id, int(doc_id in toxic_texts)) for doc_id in range(230)]
    data_dir = corpus.write_corpus(tmp_path, labels=labels, benchmark=[(1, question)])
    rows = [
        (doc_id, text, None, "ab"[doc_id % 2])
        for doc_id, text in (texts | toxic_texts).items()
    ]
    docs = corpus.with_conflicting_columns(corpus.documents(spark, rows))

    *filter_stages, (_, mix_stage) = corpus_pipeline.STAGES
    for (_, stage), expected_dropped_ids in zip(
        filter_stages, [set(toxic_texts), {302}, {303}, {304}], strict=True
    ):
        filtered_df = materialize(stage(spark, docs, data_dir))
        assert filtered_df.dtypes == docs.dtypes
        assert {
            doc_id
            for (doc_id,) in set(collect_tuples(docs, "doc_id"))
            - set(collect_tuples(filtered_df, "doc_id"))
        } == expected_dropped_ids
        docs = filtered_df
    remaining_texts = dict(collect_tuples(docs, "doc_id", "text"))
    assert {
        doc_id: text
        for doc_id, text in remaining_texts.items()
        if text != texts[doc_id]
    } == {301: unique_line}

    word_counts = {"a": 0, "b": 0}
    for source, text in collect_tuples(
        mix_stage(spark, docs, data_dir), "source", "text"
    ):
        word_counts[source] += len(corpus.tokenize(text))
    assert word_counts["a"] / word_counts["b"] == pytest.approx(5 / 2, rel=0.01)


@pytest.mark.parametrize(
    "job",
    [
        corpus_pipeline.run,
        jobs.document_languages,
        jobs.benchmark_contamination,
        jobs.archived_pages,
        jobs.source_mix,
        jobs.toxicity_scores,
    ],
)
def test_empty_input_returns_empty_result(spark, tmp_path, job):
    assert collect_tuples(job(spark, corpus.write_corpus(tmp_path))) == []
