"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names.

Nothing here lives on an executor's own disk, so losing executors never loses a result.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from reelwise.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scratch_in_scope: ContextVar[list[str] | None] = ContextVar(
    "scratch_in_scope", default=None
)


def shared_folder(spark: SparkSession) -> str:
    """Return the session's shared folder, which may be left unset only in local mode."""
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
        )
    folder = tempfile.mkdtemp(prefix="reelwise-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir()


def output_folder(spark: SparkSession, chosen: str | None, job: str) -> str:
    """Return a job's output path: ``chosen`` if given, else a new path in the shared folder."""
    return chosen or f"{shared_folder(spark)}/reelwise-output/{job}-{uuid.uuid4().hex}"


def scratch_folder(spark: SparkSession) -> str:
    """Return a unique path for temporary data and register it with any active scratch scope."""
    folder = f"{shared_folder(spark)}/reelwise-scratch/{uuid.uuid4().hex}"
    tracked_folders = _scratch_in_scope.get()
    if tracked_folders is not None:
        tracked_folders.append(folder)
    return folder


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete shuffle files after each write instead of at garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, using ``spark`` if given.

    This truncates the lineage like ``checkpoint()``. A checkpoint inherits a size estimate, but a
    table's actual size is known, so Spark broadcasts it exactly when it is small.
    """
    spark = spark or rows.sparkSession
    folder = scratch_folder(spark)
    with releasing_shuffles(rows.sparkSession):
        rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def checkpoint_state(state: DataFrame) -> DataFrame:
    """Truncate the lineage of a loop's state with a reliable checkpoint in the shared folder."""
    sc = state.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_folder(state.sparkSession))
    return state.checkpoint()


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created inside the block on exit.

    Results are lazy and may read those tables, so write or collect them inside the block.
    """
    tracked_folders: list[str] = []
    try:
        with _track_scratch_folders(tracked_folders):
            yield
    finally:
        _delete_folders(spark, tracked_folders)


def repeated(
    step: Callable[[DataFrame], DataFrame], state: DataFrame, times: int
) -> DataFrame:
    """Iterate a ``step`` that materializes its result.

    Only the last iteration's scratch tables are retained.
    """
    outer_folders = _scratch_in_scope.get()
    previous_folders: list[str] = []
    for _ in range(times):
        current_folders: list[str] = []
        try:
            with _track_scratch_folders(current_folders):
                state = step(state)
        finally:
            if outer_folders is not None:
                outer_folders.extend(current_folders)
        _delete_folders(state.sparkSession, previous_folders)
        previous_folders = current_folders
    return state


@contextmanager
def _track_scratch_folders(made: list[str]) -> Iterator[None]:
    token = _scratch_in_scope.set(made)
    try:
        yield
    finally:
        _scratch_in_scope.reset(token)


def _delete_folders(spark: SparkSession, made: list[str]) -> None:
    for folder in made:
        file_system, hadoop_path = files.locate(spark, folder)
        file_system.delete(hadoop_path, True)
