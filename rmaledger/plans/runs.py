"""Running the ledger in stored stages and comparing two runs."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.detail import AMOUNT_COLUMNS, amount_lots, lot_context, return_detail
from ..operators.reconciliation import Matches, account_detail, allocated_detail, posting_matches
from ..sources import Tables, read_staged, write_staged
from .ledger import inventory_rows, ledger_from

STAGES = ("staged", "context", "detail", "allocated", "matched", "inventory", "ledger")


def _exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def source_files(spark: SparkSession, paths: list[str]) -> list[tuple[str, int, int]]:
    """Name, size and time of change of every file under the paths, sorted."""
    jvm, conf, found = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration(), []
    for path in paths:
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        files = hpath.getFileSystem(conf).listFiles(hpath, True)
        while files.hasNext():
            f = files.next()
            found.append((f.getPath().toString(), f.getLen(), f.getModificationTime()))
    return sorted(found)


def stage_done(spark: SparkSession, path: str) -> bool:
    """A stage is finished when its commit marker is present."""
    return _exists(spark, os.path.join(path, "_SUCCESS"))


def stored_stage(spark: SparkSession, path: str, build: Callable[[], DataFrame]) -> DataFrame:
    """Read a finished stage, or build, write and then read it."""
    if not stage_done(spark, path):
        build().write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def return_ledger_resumable(spark: SparkSession, tables: Tables, run_dir: str,
                            include_reconciled: bool = False,
                            fan_out_returns: bool = True,
                            stop_after: str | None = None) -> DataFrame | None:
    """The fact table computed as stored stages under `run_dir`.

    Each stage is written once and read back by the next, so a run that
    stops (or is stopped with `stop_after`) resumes from its last finished
    stage and gives the same final rows.  Reading stages back also cuts the
    lineage, so a lost executor recomputes at most one stage.
    """
    staged_dir = os.path.join(run_dir, "staged")
    if not all(stage_done(spark, os.path.join(staged_dir, f"{n}.parquet")) for n in tables):
        write_staged(tables, staged_dir)
    t = read_staged(spark, staged_dir)
    if stop_after == "staged":
        return None
    context = stored_stage(spark, os.path.join(run_dir, "context"), lambda: lot_context(t))
    if stop_after == "context":
        return None
    # Allocation reads the detail three times.
    detail = stored_stage(spark, os.path.join(run_dir, "detail"), lambda: return_detail(t, amount_lots(t)).select(*AMOUNT_COLUMNS))
    if stop_after == "detail":
        return None
    allocated = stored_stage(spark, os.path.join(run_dir, "allocated"), lambda: allocated_detail(t, detail).select(*AMOUNT_COLUMNS, "settled"))
    if stop_after == "allocated":
        return None
    matched = stored_stage(
        spark, os.path.join(run_dir, "matched"),
        lambda: posting_matches(t, allocated, fan_out_returns).postings)
    if stop_after == "matched":
        return None
    inventory = stored_stage(spark, os.path.join(run_dir, "inventory"),
                             lambda: inventory_rows(t))
    if stop_after == "inventory":
        return None
    return stored_stage(spark, os.path.join(run_dir, "ledger"),
                        lambda: ledger_from(t, Matches(matched, account_detail(allocated)), include_reconciled, inventory, context))


def _counted(first: DataFrame, second: DataFrame) -> DataFrame:
    """Each different row once, with its number of repeats in both runs (n_first, n_second)."""
    def tagged(df: DataFrame, a: int, b: int) -> DataFrame:
        return df.select("*", F.lit(a).alias("n_first"), F.lit(b).alias("n_second"))

    both = tagged(first, 1, 0).unionByName(tagged(second, 0, 1))
    return both.groupBy(*first.columns).agg(F.sum("n_first").alias("n_first"), F.sum("n_second").alias("n_second"))


def compare_ledger_runs(first: DataFrame, second: DataFrame) -> DataFrame:
    """Per row type: rows in each run and rows found in only one, repeats counted.

    Both runs are grouped together once, so their columns are shuffled once."""
    only = F.col("n_first") - F.col("n_second")
    return _counted(first, second).groupBy("row_type").agg(
        F.sum("n_first").alias("rows_first"), F.sum("n_second").alias("rows_second"),
        F.sum(F.greatest(only, F.lit(0))).alias("only_in_first"), F.sum(F.greatest(-only, F.lit(0))).alias("only_in_second"))


def ledger_differences(first: DataFrame, second: DataFrame) -> DataFrame:
    """The rows found in only one run, as often as it has more of them; `run` names the run."""
    only = F.col("n_first") - F.col("n_second")
    copies = F.explode(F.sequence(F.lit(1), F.abs(only).cast("int")))
    return (_counted(first, second).where(only != 0).withColumn("run", F.when(only > 0, "first").otherwise("second"))
            .withColumn("_copy", copies).select(*first.columns, "run"))
