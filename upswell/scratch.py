"""Scratch storage for intermediate results, shared by all executors and unaffected by executor loss.

Results are written to uniquely named directories under ``spark.checkpoint.dir``. Directories created inside a
``scratch_scope`` are deleted when it exits. Others are left in place, like Spark's own checkpoints.
"""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from upswell.files import resolve_hadoop_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch directories created in the block. Write or collect results before exiting."""
    with ExitStack() as exit_stack:
        exit_stack.callback(_scope.reset, _scope.set(exit_stack))
        yield


def register_cleanup(action: Callable[[], object]) -> None:
    """Register ``action`` to run when the innermost ``scratch_scope`` exits. No-op outside a scope."""
    if exit_stack := _scope.get():
        exit_stack.callback(action)


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch directory path, registered for cleanup if a ``scratch_scope`` is active."""
    path = _new_scratch_path(spark, label)
    register_cleanup(lambda: _delete_scratch_path(spark, path))
    return path


@contextmanager
def passing_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a temporary path that is deleted on exit. Other scratch paths created in the block are unaffected."""
    path = _new_scratch_path(spark, label)
    try:
        yield path
    finally:
        _delete_scratch_path(spark, path)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once, write it to a scratch Parquet table and return that table.

    Use this for a result reused by several branches or the next loop iteration. It truncates the lineage, gives
    the optimizer accurate size statistics and allows column pruning in each branch.
    """
    path = scratch_path(rows.sparkSession, "step")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, /, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Like ``materialize``, but also return aggregate metrics computed in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(
            observation, *[expr.alias(name) for name, expr in aggregates.items()]
        )
    )
    return materialized_df, observation.get


def _new_scratch_path(spark: SparkSession, label: str) -> str:
    return f"{_shared_folder(spark)}/upswell-{label}-{uuid.uuid4().hex}"


def _delete_scratch_path(spark: SparkSession, own_path: str) -> None:
    file_system, hadoop_path = resolve_hadoop_path(spark, own_path)
    file_system.delete(hadoop_path, True)


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="upswell-"))
    return sc.getCheckpointDir()
