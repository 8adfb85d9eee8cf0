"""Test language identification on held-out documents. The small tests use synthetic languages."""

import random
import string
import zlib

import pyarrow as pa

from tests.llm import corpus
from tests.llm.corpus import documents
from tests.support import assert_same_rows, get_shared_data_dir, collect_tuples
from tillstar.llm import jobs
from tillstar.llm.language_id import fit_language_filters, identify_languages


def generate_random_text(rng, letters, num_words):
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(num_words)
    )


def test_predicts_language_of_held_out_documents(spark):
    data_dir = get_shared_data_dir("sf0.01")
    labels = dict(corpus.read_rows(data_dir, "documents", "doc_id", "lang"))
    rows = jobs.document_languages(spark, data_dir).collect()
    assert len(rows) == len(labels) and all(0 <= row.score <= 1 for row in rows)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    is_correct = [row.lang_pred == labels[row.doc_id] for row in rows if row.held_out]
    assert sum(is_correct) >= 0.97 * len(is_correct)


def test_training_excludes_held_out_documents(spark, tmp_path):
    def get_language(doc_id):
        return "hidden" if zlib.crc32(b"%d" % doc_id) % 3 == 1 else "shown"

    rows = [
        (doc_id, f"{get_language(doc_id)} words", get_language(doc_id))
        for doc_id in range(20)
    ]
    actual_df = jobs.document_languages(
        spark, corpus.write_corpus(tmp_path, documents=rows)
    )
    assert set(collect_tuples(actual_df, "held_out", "lang_pred")) == {
        (True, "shown"),
        (False, "shown"),
    }


def test_handles_many_languages_edge_cases_and_long_text_without_truncation(spark):
    rng = random.Random(0)
    alphabets = {
        f"l{n:02}": string.ascii_lowercase[2 * n : 2 * n + 2] for n in range(11)
    }
    alphabets |= {"greek": "αβγ", "twin": "ab"}
    texts = {
        lang: generate_random_text(rng, letters, 300)
        for lang, letters in alphabets.items()
    }
    texts["twin"] = texts["l00"]
    examples = [(0, text, lang) for lang, text in texts.items()] + [
        (1, "yz"),
        (2, None, "none"),
    ]
    filters = fit_language_filters(documents(spark, examples), cell_bits=16)
    assert filters.languages == tuple(sorted(alphabets))

    cases = [
        (generate_random_text(rng, alphabets[lang], 9).upper(), lang)
        for lang in filters.languages[:-1]
    ]
    cases += [
        (None, "und"),
        ("", "und"),
        ("12 + 3 = 😀", "und"),
        ("v", "l10"),
        ("v", "l10"),
    ]
    cases.append(
        (
            f"{generate_random_text(rng, 'cd', 60_000)} {generate_random_text(rng, 'ef', 70_000)}",
            "l02",
        )
    )
    docs = documents(
        spark, [(doc_id or None, text, "l05") for doc_id, (text, _) in enumerate(cases)]
    )
    actual_df = identify_languages(corpus.with_conflicting_columns(docs), filters)
    expected = [(doc_id or None, lang) for doc_id, (_, lang) in enumerate(cases)]
    assert_same_rows(collect_tuples(actual_df, "doc_id", "lang_pred"), expected)


def test_saturated_filter_score_is_corrected_for_false_positives(spark):
    rng = random.Random(1)
    examples = [
        (0, generate_random_text(rng, "abcdefgh", 5000), "rich"),
        (1, generate_random_text(rng, "yz", 50), "poor"),
    ]
    filters = fit_language_filters(documents(spark, examples), cell_bits=13)
    assert filters.false_positive_rates[1] > 0.5
    assert (
        abs(
            filters.shares(
                pa.array([generate_random_text(rng, "ijklmnopqrstuvwx", 3000)])
            )[0, 1]
        )
        < 0.1
    )


def test_language_is_undetermined_without_training_examples(spark):
    docs = documents(spark, [(1, "some words")])
    assert collect_tuples(identify_languages(docs, fit_language_filters(docs))) == [
        (1, "und", 0.0)
    ]
