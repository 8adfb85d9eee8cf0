"""Format conversations as prefix trees for training.

Conversations that start with the same turns are merged into a tree whose tokens are stored once,
in depth-first order. Position ids and attention intervals give every token exactly the context it
has in its own conversation, so a shared system prompt is stored and computed once per tree.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from itertools import batched

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    lit,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from tillstar.llm.frames import map_batches
from tillstar.sources import files

# A turn is formatted as <s>role<|text|>text</s>. Each marker is a single special token.
TURN_START, TEXT_START, TURN_END = MARKERS = ("<s>", "<|text|>", "</s>")
# Text must not contain the markers or the instruction tags that inference servers interpret.
CONTROL_STRINGS = (*MARKERS, "[INST]", "[/INST]")
MAX_TREE_TOKENS = 16_384

_CONTROL_PATTERN = re.compile("|".join(map(re.escape, CONTROL_STRINGS)))
# Splits text into pieces before byte-level BPE merges are applied.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# BPE is slow on very long runs of whitespace or non-whitespace, so these are encoded in chunks.
_MAX_RUN_LENGTH = 2_000
_LONG_RUN_PATTERN = re.compile(rf"(\S{{{_MAX_RUN_LENGTH}}}|\s{{{_MAX_RUN_LENGTH}}})")
_ROWS_PER_BATCH = 64

_INTERVALS_TYPE = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
_NODE_TYPE = pa.struct(
    {
        "start": pa.int32(),
        "end": pa.int32(),
        "parent": pa.int32(),
        "ancestors": _INTERVALS_TYPE,
    }
)
_TREE_SCHEMA = pa.schema(
    {
        "tree_id": pa.int64(),
        "token_ids": pa.list_(pa.int32()),
        "position_ids": pa.list_(pa.int32()),
        "loss_mask": pa.list_(pa.bool_()),
        "turns": pa.list_(_NODE_TYPE),
        "conversations": pa.list_(
            pa.struct({"conv_id": pa.int64(), "last_turn": pa.int32()})
        ),
    }
)
_CONVERSATION_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "tree_id": pa.int64(),
        "turns": pa.list_(pa.struct({"role": pa.string(), "text": pa.string()})),
        "loss_text": pa.string(),
        "formatted": pa.string(),
    }
)

Turn = tuple[str, str]


def escape(text: str) -> str:
    """Double backslashes, then insert one after the first character of each control string."""
    return _CONTROL_PATTERN.sub(
        lambda match: f"{match[0][0]}\\{match[0][1:]}", text.replace("\\", "\\\\")
    )


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return re.sub(r"\\(.)", r"\1", text)


@dataclass(frozen=True)
class ChatTemplate:
    """Chat template for a byte-level BPE vocabulary. The markers use the next free token ids.

    Loss is computed on the text of ``trained_roles`` and, with ``train_on_end``, their end marker.
    """

    ranks: dict[bytes, int] = field(repr=False)
    trained_roles: tuple[str, ...] = ("assistant",)
    train_on_end: bool = False

    @classmethod
    def from_file(
        cls, spark: SparkSession, path: str, **options: object
    ) -> ChatTemplate:
        """Load a ``.tiktoken`` rank file. Ranks are broadcast, so executors don't need the file."""
        lines = map(str.split, files.read_text(spark, path).splitlines())
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, **options
        )

    @cached_property
    def _marker_ids(self) -> dict[str, int]:
        return {
            marker: i for i, marker in enumerate(MARKERS, max(self.ranks.values()) + 1)
        }

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "chat",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=self.ranks,
            special_tokens=self._marker_ids,
        )

    def encode(self, role: str, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids and loss mask for a turn."""
        turn_start, text_start, turn_end = self._marker_ids.values()
        header = [turn_start, *self._tokens(role), text_start]
        tokens = np.array([*header, *self._tokens(text), turn_end], np.int32)
        loss_mask = np.zeros(len(tokens), bool)
        loss_mask[len(header) : None if self.train_on_end else -1] = (
            role in self.trained_roles
        )
        return tokens, loss_mask

    def decode(self, tokens: np.ndarray) -> str:
        """Decode tokens to formatted text, keeping markers and escapes."""
        return self._encoding.decode(tokens.tolist())

    def _tokens(self, text: str) -> list[int]:
        chunks = (
            _LONG_RUN_PATTERN.split(escape(text))
            if len(text) > _MAX_RUN_LENGTH
            else [escape(text)]
        )
        return [
            token for chunk in chunks for token in self._encoding.encode_ordinary(chunk)
        ]


def parse_turns(formatted: str) -> list[Turn]:
    """Parse a formatted conversation into ``(role, text)`` pairs."""
    turns = [turn.removeprefix(TURN_START) for turn in formatted.split(TURN_END)[:-1]]
    return [tuple(map(unescape, turn.split(TEXT_START))) for turn in turns]


def build_prefix_trees(
    turns_df: DataFrame, template: ChatTemplate, max_tree_tokens: int = MAX_TREE_TOKENS
) -> DataFrame:
    """Merge conversations (``conv_id``, ``turn``, ``role``, ``text``) into prefix trees.

    Each tree has ``token_ids``, ``position_ids`` and a ``loss_mask``. ``turns`` holds each node's
    token range, its ``parent``, and the ``ancestors`` ranges that its tokens attend to in addition
    to the node's earlier tokens. ``conversations`` holds each conversation's ``last_turn``, and
    ``tree_id`` is the id of the first conversation.

    Sorting by turn hashes puts conversations in depth-first order and spreads even the most common
    prefix across many partitions. A tree ends at a partition boundary, or before it would exceed
    ``max_tree_tokens`` tokens or conversations. A longer conversation gets its own tree and is not
    truncated: like a document, it is a single training sequence and must fit in one row.

    Null roles and texts become empty strings. Null turn numbers sort last, ties are broken by role
    and text, and duplicate rows are kept as repeated turns. Rows with a null ``conv_id`` form one
    conversation.
    """
    turn = struct(
        col("turn").isNull().alias("unnumbered"),
        "turn",
        *[
            coalesce(col(name).cast("string"), lit("")).alias(name)
            for name in ("role", "text")
        ],
    )
    path = transform("turns", lambda turn: xxhash64(turn["role"], turn["text"]))
    sorted_df = (
        turns_df.groupBy(col("conv_id").cast("long").alias("conv_id"))
        .agg(sort_array(collect_list(turn)).alias("turns"))
        .withColumn("path", path)
        .repartitionByRange("path", "conv_id")
        .sortWithinPartitions("path", "conv_id")
        .select(
            "conv_id",
            col("turns.role").alias("roles"),
            col("turns.text").alias("texts"),
        )
    )
    template_bc = turns_df.sparkSession.sparkContext.broadcast(template)

    def build_trees(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
        tree = _PrefixTree(template_bc.value, max_tree_tokens)
        for batch in batches:
            for conv_id, roles, texts in zip(*batch.columns):
                conversation = conv_id.as_py(), list(zip(roles.as_py(), texts.as_py()))
                if not tree.add(*conversation):
                    yield tree.row()
                    tree = _PrefixTree(template_bc.value, max_tree_tokens)
                    tree.add(*conversation)
        if tree.conversations:
            yield tree.row()

    return map_batches(
        sorted_df,
        lambda batches: _to_record_batches(build_trees(batches), _TREE_SCHEMA),
        _TREE_SCHEMA,
    )


def decode_conversations(trees_df: DataFrame, template: ChatTemplate) -> DataFrame:
    """Decode each conversation from the tokens it attends to, as the model would see it.

    Returns ``conv_id``, ``tree_id``, the unescaped ``turns``, the unescaped ``loss_text`` selected
    by the loss mask, and the full ``formatted`` text.
    """
    template_bc = trees_df.sparkSession.sparkContext.broadcast(template)

    def decode_trees(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for tree_id, tokens, mask, nodes, conversations in zip(*batch.columns):
                tokens = tokens.values.to_numpy()
                mask = mask.values.to_numpy(zero_copy_only=False)
                nodes = nodes.as_py()
                for conversation in conversations.as_py():
                    node = nodes[conversation["last_turn"]]
                    spans = [*node["ancestors"], node]
                    indices = np.concatenate(
                        [np.arange(s["start"], s["end"]) for s in spans]
                    )
                    formatted = template_bc.value.decode(tokens[indices])
                    yield {
                        "conv_id": conversation["conv_id"],
                        "tree_id": tree_id.as_py(),
                        "turns": parse_turns(formatted),
                        "loss_text": unescape(
                            template_bc.value.decode(tokens[indices][mask[indices]])
                        ),
                        "formatted": formatted,
                    }

    input_df = trees_df.select(
        "tree_id", "token_ids", "loss_mask", "turns", "conversations"
    )
    return map_batches(
        input_df,
        lambda batches: _to_record_batches(decode_trees(batches), _CONVERSATION_SCHEMA),
        _CONVERSATION_SCHEMA,
    )


def _to_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for chunk in batched(rows, _ROWS_PER_BATCH):
        yield pa.RecordBatch.from_pylist(list(chunk), schema)


class _PrefixTree:
    """Prefix tree built from conversations in depth-first order by extending the last branch."""

    def __init__(self, template: ChatTemplate, limit: int) -> None:
        self._template = template
        self._limit = limit
        self._nodes: list[dict] = []
        self._encoded: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        self._branch: list[tuple[Turn, int]] = []
        self._size = 0
        self.conversations: list[dict] = []

    def add(self, conv_id: int | None, turns: Sequence[Turn]) -> bool:
        """Add a conversation, or return False if it shares no prefix or would exceed the limit."""
        prefix_len = 0
        while prefix_len < min(len(turns), len(self._branch)):
            if turns[prefix_len] != self._branch[prefix_len][0]:
                break
            prefix_len += 1
        if self.conversations and (
            not prefix_len or len(self.conversations) >= self._limit
        ):
            return False
        encoded = [self._template.encode(*turn) for turn in turns[prefix_len:]]
        new_token_count = sum(len(tokens) for tokens, _ in encoded)
        if (
            self.conversations
            and new_token_count
            and self._size + new_token_count > self._limit
        ):
            return False

        del self._branch[prefix_len:]
        for turn, (tokens, loss_mask) in zip(turns[prefix_len:], encoded):
            self._extend_branch(turn, tokens, loss_mask)
        self.conversations.append(
            {"conv_id": conv_id, "last_turn": self._branch[-1][1]}
        )
        return True

    def row(self) -> dict:
        """Return the tree as a row matching ``_TREE_SCHEMA``."""
        tokens, positions, loss_mask = map(np.concatenate, zip(*self._encoded))
        return {
            "tree_id": self.conversations[0]["conv_id"],
            "token_ids": tokens,
            "position_ids": positions,
            "loss_mask": loss_mask,
            "turns": self._nodes,
            "conversations": self.conversations,
        }

    def _extend_branch(
        self, turn: Turn, tokens: np.ndarray, loss_mask: np.ndarray
    ) -> None:
        parent = self._branch[-1][1] if self._branch else None
        ancestors = [] if parent is None else self._reach(self._nodes[parent])
        offset = sum(end - start for start, end in ancestors)
        start, self._size = self._size, self._size + len(tokens)
        self._branch.append((turn, len(self._nodes)))
        self._nodes.append(
            {
                "start": start,
                "end": self._size,
                "parent": parent,
                "ancestors": ancestors,
            }
        )
        self._encoded.append(
            (tokens, offset + np.arange(len(tokens), dtype=np.int32), loss_mask)
        )

    @staticmethod
    def _reach(node: dict) -> list[tuple[int, int]]:
        """Return the token intervals of a node and its ancestors, merging adjacent intervals."""
        ancestors = node["ancestors"]
        if ancestors and ancestors[-1][1] == node["start"]:
            return [*ancestors[:-1], (ancestors[-1][0], node["end"])]
        return [*ancestors, (node["start"], node["end"])]
