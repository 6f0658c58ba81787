"""Intermediate results. Written ones go to the shared folder in `spark.checkpoint.dir`."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from flowsift.sources.files import TempFolder


def create_scratch_folder(spark: SparkSession) -> TempFolder:
    """Create an empty scratch folder accessible to all executors."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.split("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="flowsift-"))
        checkpoint_dir = sc.getCheckpointDir()
    return TempFolder(spark, f"{checkpoint_dir}/flowsift")


def _write_and_reload(rows: DataFrame, folder: TempFolder) -> DataFrame:
    folder.remove_at_exit()
    rows.write.parquet(f"{folder.path}/rows")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder.path}/rows")


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to temporary Parquet files that last for the session, and read them back.

    The files survive executor loss and provide size statistics, which Spark uses to choose between
    broadcast and shuffle joins.
    """
    return _write_and_reload(rows, create_scratch_folder(rows.sparkSession))


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the files when the `with` block exits."""
    folder = create_scratch_folder(rows.sparkSession)
    try:
        yield _write_and_reload(rows, folder)
    finally:
        folder.remove()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of a `with` block. Lost cache blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def iterate(
    state: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    finished: Callable[[DataFrame], bool],
) -> DataFrame:
    """Apply `step` until `finished`, materializing each state and deleting the previous one."""
    previous_folder = None
    while True:
        folder = create_scratch_folder(state.sparkSession)
        state = _write_and_reload(step(state), folder)
        if previous_folder:
            previous_folder.remove()
        if finished(state):
            return state
        previous_folder = folder
