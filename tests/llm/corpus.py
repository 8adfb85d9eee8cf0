"""Small test corpora and pure-Python reference implementations. All texts are synthetic."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable
from fractions import Fraction
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import get_shared_data_dir

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
            "n_chars": pa.int64(),
        }
    ),
    "labels": pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()}),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
    "pages": pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ),
    "conversations": pa.schema(
        {
            "conv_id": pa.int64(),
            "turn": pa.int64(),
            "role": pa.string(),
            "text": pa.string(),
        }
    ),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "\x00 \x00\x00",
    "Émile É 日本語 😀\u00a0z",
    "q" * 70_000,
]
# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = "_row _salt size sources first lines copy taken score address block path turns".split()

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def to_arrow_table(name: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table with the named corpus schema. Omitted trailing columns are null."""
    schema = SCHEMAS[name]
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def table(
    spark: SparkSession, name: str, rows: Iterable[tuple], num_partitions: int = 2
) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(name, rows)).coalesce(num_partitions)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(spark, "documents", rows)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(f"own {name}") for name in CONFLICTING_COLUMNS})


def write_corpus(output_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write all corpus tables as Parquet and return the directory. Omitted tables are empty."""
    for name in SCHEMAS:
        pq.write_table(
            to_arrow_table(name, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def small_corpus() -> str:
    """Return the path of a generated corpus small enough for all-pairs comparison."""
    return get_shared_data_dir("sf0.001")


def read_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    rows = pq.read_table(
        f"{data_dir}/{name}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def tokenize(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(pattern, (text or "").translate(_LOWER))


def build_shingles(text: str | None, width: int) -> frozenset:
    words = tokenize(text)
    starts = range(max(len(words) - width + 1, bool(words)))
    return frozenset(tuple(words[start : start + width]) for start in starts)


def are_similar(left: frozenset, right: frozenset, threshold: float) -> bool:
    overlap = len(left & right)
    return overlap > 0 and overlap >= Fraction(str(threshold)) * (
        len(left) + len(right) - overlap
    )


def prose(draw: random.Random, words: int, vocabulary: int = 5000) -> str:
    return " ".join(f"w{draw.randrange(vocabulary)}" for _ in range(words))


def apply_random_edits(
    draw: random.Random, text: str, num_edits: int, vocabulary: int = 5000
) -> str:
    """Return ``text`` with words randomly replaced, deleted or inserted."""
    words = text.split(" ")
    for _ in range(num_edits):
        pos = draw.randrange(len(words) + 1)
        words[pos : pos + draw.randint(0, 1)] = prose(
            draw, draw.randint(0, 1), vocabulary
        ).split()
    return " ".join(words)
