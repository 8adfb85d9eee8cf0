"""Scratch space in the cluster's shared checkpoint directory."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tillstar.session import is_local
from tillstar.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillstar-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession) -> str:
    """Create an empty shared directory, deleted when the ``scratch_scope`` or application exits."""
    temp_dir = files.TemporaryFolder(
        spark, f"{_get_checkpoint_root(spark)}/tillstar-{uuid.uuid4().hex}"
    )
    register_cleanup(temp_dir.discard)
    return temp_dir.path


def register_cleanup(callback: Callable[[], object]) -> None:
    """Register ``callback`` to run on exit from the current ``scratch_scope``, if any (LIFO)."""
    if scope := _scope.get():
        scope.callback(callback)


@contextmanager
def scratch_scope() -> Iterator[ExitStack]:
    """Delete the scratch directories created inside the block when it exits.

    They would otherwise accumulate in streaming or other long-running applications. DataFrames
    built in the block must not be used after it, unless ``pop_all`` has deferred their cleanup.
    """
    with ExitStack() as scope:
        token = _scope.set(scope)
        try:
            yield scope
        finally:
            _scope.reset(token)


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a new scratch directory for a trial run."""
    return output_dir.rstrip("/") if output_dir else create_scratch_dir(spark)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared storage and read it back, so it is computed only once.

    The result survives executor loss. Unlike a checkpoint, it is columnar and has accurate size
    statistics, which enables column pruning and broadcast join decisions downstream.
    """
    return _write_and_reload(df, create_scratch_dir(df.sparkSession))


def materialize_steps(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_df`` and clean up its intermediate scratch data."""
    scratch_dir = create_scratch_dir(spark)
    with scratch_scope():
        return _write_and_reload(build_df(), scratch_dir)


def _write_and_reload(df: DataFrame, directory: str) -> DataFrame:
    path = f"{directory}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
