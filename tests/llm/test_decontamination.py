"""Test benchmark decontamination against reference implementations. All texts are synthetic."""

import random
from importlib import resources

import duckdb
import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, table
from tests.support import assert_same_rows, get_shared_data_dir, collect_tuples
from tillstar.llm import jobs
from tillstar.llm.decontamination import (
    decontaminate,
    find_contamination,
    build_suffix_array,
)

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def maximal_matches(text, items, window):
    doc_words = corpus.tokenize(text, WORD_PATTERN)
    for item_id, item in items:
        item_words = corpus.tokenize(item, WORD_PATTERN)
        for start, item_start in np.ndindex(len(doc_words), len(item_words)):
            if not (
                start
                and item_start
                and doc_words[start - 1] == item_words[item_start - 1]
            ):
                is_equal = [
                    a == b for a, b in zip(doc_words[start:], item_words[item_start:])
                ]
                length = [*is_equal, False].index(False)
                if length >= min(window, len(item_words)):
                    yield start, length, (
                        "" if item_id is None else str(item_id)
                    ), item_start


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 3), max_size=60))
def test_suffix_array_sorts_suffixes_up_to_sentinel(symbols):
    symbols = [*symbols, 0]
    suffix_array = build_suffix_array(np.array(symbols)).tolist()
    suffixes = [symbols[start : symbols.index(0, start)] for start in suffix_array]
    assert sorted(suffix_array) == np.flatnonzero(
        symbols
    ).tolist() and suffixes == sorted(suffixes)


def test_job_matches_reference_sql(spark):
    data_dir = get_shared_data_dir("sf0.01")
    sql = (
        resources.files("tillstar.llm") / "sql/benchmark_contamination.sql"
    ).read_text()
    with duckdb.connect(config={"temp_directory": ""}) as connection:
        for name in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        expected = connection.sql(sql)
        columns = expected.columns
        rows = expected.fetchall()
    assert any(row[-1] for row in rows)
    assert_same_rows(
        collect_tuples(jobs.benchmark_contamination(spark, data_dir), *columns), rows
    )


def test_match_lengths_and_offsets_are_correct_with_multiple_blocks(spark):
    rng = random.Random(2)
    items = [(item_id, prose(rng, rng.randint(3, 12), 3)) for item_id in range(8, 14)]
    items += [
        items[0],
        (20, None),
        (21, "?!"),
        (None, "émile, É"),
        (22, "X"),
        (23, "w0 " * 9),
    ]
    texts = [prose(rng, rng.randint(1, 50), 3) for _ in range(40)] + [
        "w0, " * 30,
        *EDGE_CASE_TEXTS,
    ]
    rows = [*enumerate(texts), (None, "x")]

    docs = documents(spark, [*rows, rows[0]])
    benchmark = table(spark, "benchmark", items)
    actual = find_contamination(docs, benchmark, window=5, block_bytes=100).collect()
    assert len(actual) == len(rows)
    for row in actual:
        expected = sorted(set(maximal_matches(dict(rows)[row.doc_id], items, 5)))
        assert list(map(tuple, row.matches)) == expected
        assert row.n_hit == len(
            {start + i for start, length, *_ in expected for i in range(length)}
        )
        assert row.longest_match == max((match[1] for match in expected), default=0)
        assert row.item_ids == sorted({match[2] for match in expected})


def test_drops_documents_with_at_least_five_percent_contamination(spark):
    rng = random.Random(3)
    item = prose(rng, 13)
    rows = [
        (1, f"{prose(rng, 247)} {item}"),
        (2, f"{prose(rng, 248)} {item}"),
        (3, item[:-6]),
        (4,),
    ]
    docs = corpus.with_conflicting_columns(documents(spark, rows))
    clean_df = decontaminate(docs, table(spark, "benchmark", [(1, item)]))
    assert clean_df.columns == docs.columns
    assert_same_rows(
        collect_tuples(clean_df), [row for row in collect_tuples(docs) if row[0] != 1]
    )
    assert decontaminate(docs, table(spark, "benchmark", [])).count() == len(rows)
