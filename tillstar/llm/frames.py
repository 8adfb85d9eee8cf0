"""Helpers for reading corpus tables, running Python tasks and avoiding column name collisions."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator, Mapping
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, crc32, struct, transform, when
from pyspark.sql.pandas.types import from_arrow_schema

from tillstar.session import preferring
from tillstar.sources.scratch import materialize, materialize_steps

Task = Callable[[Iterable[pa.RecordBatch]], Iterable[pa.RecordBatch]]

_ROW_COLUMN = "_row"
_STAGED_JOB_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir`` without enforcing a schema."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, cast to the types that tasks expect."""
    return docs.select(col("doc_id").cast("long"), col("text").cast("string"))


def in_fold(num_folds: int, fold: int) -> Column:
    """Check if a document is in ``fold``, assigned deterministically by the CRC-32 of its id."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )


def nest_rows(rows: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``columns`` and nest each original row in a struct to avoid name collisions."""
    return rows.select(*columns, struct("*").alias(_ROW_COLUMN))


def nested_column(name: str) -> Column:
    """Return an original column from the struct created by ``nest_rows``."""
    return col(_ROW_COLUMN)[name]


def build_text_updates(
    docs: DataFrame, text: Column, changed: Column
) -> dict[str, Column]:
    """Build updates that set ``text`` and recompute ``n_chars``, if present, where ``changed``."""
    if "n_chars" not in docs.columns:
        return {"text": text}
    length = F.length(text).cast(docs.schema["n_chars"].dataType)
    return {
        "text": text,
        "n_chars": when(changed, length).otherwise(nested_column("n_chars")),
    }


def unnest_rows(rows: DataFrame, updates: Mapping[str, Column]) -> DataFrame:
    """Restore the rows nested by ``nest_rows``, adding or replacing the columns in ``updates``."""
    columns = {
        name.lower(): nested_column(name).alias(name)
        for name in rows.schema[_ROW_COLUMN].dataType.names
    }
    columns |= {name: value.alias(name) for name, value in updates.items()}
    return rows.select(*columns.values())


def exclude_documents(docs: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Remove documents whose ``doc_id`` is in ``rejected_df``. Rows with a null id are kept."""
    filtered_df = nest_rows(docs, "doc_id").join(
        hint_shuffle_hash(rejected_df.select("doc_id")), "doc_id", "left_anti"
    )
    return unnest_rows(filtered_df, {})


def hint_shuffle_hash(df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join for a narrow, corpus-scale table to avoid sorting document text."""
    return df.hint("shuffle_hash")


def run_staged_job(spark: SparkSession, job: Callable[[], DataFrame]) -> DataFrame:
    """Run a job with materialized intermediate steps, keeping only the final result.

    Each step's shuffle files are deleted as soon as it is materialized, and skew join optimization
    is applied even when it requires an extra shuffle.
    """
    with preferring(spark, _STAGED_JOB_CONF):
        return materialize_steps(spark, job)


def ship_library_to_workers(spark: SparkSession) -> None:
    """Add the library to ``PYTHONPATH`` so workers sharing this filesystem need not install it."""
    environment = spark.sparkContext.environment
    root = str(Path(__file__).parents[2])
    existing_paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys([*existing_paths, root]))


def map_batches(rows: DataFrame, task: Task, schema: pa.Schema | str) -> DataFrame:
    """Apply ``task`` with ``mapInArrow`` after making this library importable on the workers."""
    ship_library_to_workers(rows.sparkSession)
    return rows.mapInArrow(
        task, schema if isinstance(schema, str) else from_arrow_schema(schema)
    )


def map_to_tables(rows: DataFrame, task: Task, *schemas: pa.Schema) -> list[DataFrame]:
    """Run ``task`` in one pass, materialize its output and return one DataFrame per schema."""
    combined_schema = pa.schema(
        {f"table_{i}": pa.struct(schema) for i, schema in enumerate(schemas)}
    )

    def multiplex_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, task(batches)):
            columns = [pa.nulls(len(batch), field.type) for field in combined_schema]
            columns[schemas.index(batch.schema)] = batch.to_struct_array()
            yield pa.record_batch(columns, schema=combined_schema)

    combined_df = materialize(map_batches(rows, multiplex_batches, combined_schema))
    return [
        combined_df.where(col(name).isNotNull()).select(f"{name}.*")
        for name in combined_schema.names
    ]


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` only once.

    Spark does not eliminate common subexpressions inside higher-order array functions.
    """
    return transform(array(value), lambda bound: func(bound))[0]
