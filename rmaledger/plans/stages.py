"""Stored intermediate results in the shared checkpoint folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from ..session import bound_python_batches, new_run_id, work_path

# Parquet gathers a row group in memory before it writes it; each running task holds one.
ROW_GROUP_BYTES = 32 << 20

# Folders of the stages that the innermost running `temporary_stages` owns.
_owned: ContextVar[list[str] | None] = ContextVar("owned_stages", default=None)


@contextmanager
def temporary_stages(spark: SparkSession) -> Iterator[None]:
    """Remove the stages written within the block when it ends, also by an error.

    Results that read them must be written by then.  Stages of other runs, and
    those written outside such a block, stay.
    """
    made: list[str] = []
    token = _owned.set(made)
    try:
        yield
    finally:
        _owned.reset(token)
        path_of = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        for path in map(path_of, made):
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def write_stage(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write `df` as Parquet under the shared checkpoint folder and read it back.

    The result's plan starts at the stored files, which cuts lineage (a lost
    executor recomputes from them), gives the optimizer real sizes, and lets
    several consumers share one computation while keeping column pruning.
    """
    bound_python_batches(spark)
    path = work_path(spark, "stages", f"{name}-{new_run_id()}")
    made = _owned.get()
    if made is not None:
        made.append(path)
    df.write.mode("errorifexists").option("parquet.block.size", ROW_GROUP_BYTES).parquet(path)
    return spark.read.parquet(path)
