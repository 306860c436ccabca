"""Staging and cleanup of large intermediate tables in corpus jobs."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from reelwise.sources.workspace import releasing_shuffles, scratch_folder, scratch_scope

# Rows contain full texts or long arrays. Small row groups limit how much a reader decodes at once.
_PARQUET_OPTIONS = {"compression": "zstd", "parquet.block.size": str(16 * 2**20)}


def stage_to_parquet(df: DataFrame, path: str | None = None) -> DataFrame:
    """Materialise a DataFrame as Parquet on shared storage so that it survives executor loss."""
    spark = df.sparkSession
    path = path or scratch_folder(spark)
    with releasing_shuffles(spark):
        df.write.options(**_PARQUET_OPTIONS).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def workbench(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Open a scope that deletes its `stage_to_parquet` scratch tables on exit.

    Yields a function that stages one result outside the scope, so that it survives cleanup.
    """
    result_path = scratch_folder(spark)
    with scratch_scope(spark):
        yield lambda result: stage_to_parquet(result, result_path)
