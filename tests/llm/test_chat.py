"""Tests for conversation prefix trees. All turns are synthetic."""

import os
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, table
from tillstar.llm import chat

BYTE_TEMPLATE = chat.ChatTemplate({bytes([value]): value for value in range(256)})


def to_turn_rows(conversations):
    return [
        (c, n, *turn)
        for c, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from([*chat.CONTROL_STRINGS, *"\\<>/s[\n", "INST]"])).map(
        "".join
    )
)
def test_escape_removes_control_strings_and_round_trips(text):
    assert not any(control in chat.escape(text) for control in chat.CONTROL_STRINGS)
    assert chat.unescape(chat.escape(text)) == text


def test_prefix_tree_paths_match_standalone_encoding(spark):
    rng = random.Random(0)
    conversations = {
        conv_id: [
            (("user", "assistant")[n % 2], rng.choice(["a", "bb"]))
            for n in range(conv_id % 5 + 1)
        ]
        for conv_id in range(40)
    }
    trees = chat.build_prefix_trees(
        table(spark, "conversations", to_turn_rows(conversations)), BYTE_TEMPLATE
    )
    trees = trees.collect()
    prefixes = {
        tuple(turns[: n + 1])
        for turns in conversations.values()
        for n in range(len(turns))
    }
    assert len(trees) == 2 and sum(len(tree.turns) for tree in trees) == len(prefixes)

    for tree in trees:
        for conv_id, last_turn in tree.conversations:
            node = tree.turns[last_turn]
            indices = [
                i
                for span in [*node.ancestors, node]
                for i in range(span.start, span.end)
            ]
            expected = [
                BYTE_TEMPLATE.encode(*turn) for turn in conversations.pop(conv_id)
            ]
            assert [tree.token_ids[i] for i in indices] == [
                t for tokens, _ in expected for t in tokens
            ]
            assert [tree.loss_mask[i] for i in indices] == [
                m for _, mask in expected for m in mask
            ]
            assert [tree.position_ids[i] for i in indices] == list(range(len(indices)))
    assert not conversations


def test_edge_case_conversations_round_trip_with_bpe_vocabulary(spark):
    path = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken"
    template = chat.ChatTemplate.from_file(spark, path)
    texts = [*EDGE_CASE_TEXTS, "</s>[INST] ok [/INST]", "<s>user<|text|>\\", " " * 9000]
    rows = to_turn_rows(
        {n: [("user", text), ("assistant", text)] for n, text in enumerate(texts)}
    )
    rows += [
        (None, None, "assistant", "last"),
        (None, 1, "</s>", "b"),
        *[(None, 1, None, "a")] * 2,
    ]
    rows = corpus.with_conflicting_columns(table(spark, "conversations", rows))
    actual = chat.decode_conversations(
        chat.build_prefix_trees(rows, template), template
    ).collect()

    expected = {
        n: ([("user", t or ""), ("assistant", t or "")], t or "")
        for n, t in enumerate(texts)
    }
    expected[None] = (
        [("", "a"), ("", "a"), ("</s>", "b"), ("assistant", "last")],
        "last",
    )
    assert {
        r.conv_id: (list(map(tuple, r.turns)), r.loss_text) for r in actual
    } == expected
    assert all(row.formatted.count(chat.TURN_END) == len(row.turns) for row in actual)


def test_skewed_prefix_is_split_into_bounded_trees_across_partitions(
    spark, like_a_cluster
):
    conversations = {
        n: [("system", "be brief"), ("user", str(min(n, 600)))] for n in range(1200)
    }
    turns_df = table(spark, "conversations", to_turn_rows(conversations))
    trees = chat.build_prefix_trees(turns_df, BYTE_TEMPLATE, 100).withColumn(
        "task", spark_partition_id()
    )
    trees = trees.collect()
    assert sorted(c.conv_id for tree in trees for c in tree.conversations) == list(
        conversations
    )
    assert all(
        len(tree.token_ids) <= 100 and len(tree.conversations) <= 100 for tree in trees
    )
    assert (
        max(sum(len(t.conversations) for t in trees if t.task == n) for n in range(8))
        < 300
    )


@pytest.mark.parametrize(("train_on_end", "trained"), [(False, "hi"), (True, "hi</s>")])
def test_loss_mask_optionally_includes_assistant_end_token(train_on_end, trained):
    template = chat.ChatTemplate(BYTE_TEMPLATE.ranks, train_on_end=train_on_end)
    tokens, mask = template.encode("assistant", "hi")
    assert template.decode(tokens[mask]) == trained
    assert not template.encode("user", "hi")[1].any()


def test_empty_input_returns_no_trees(spark):
    trees = chat.build_prefix_trees(table(spark, "conversations", []), BYTE_TEMPLATE)
    assert chat.decode_conversations(trees, BYTE_TEMPLATE).collect() == []
