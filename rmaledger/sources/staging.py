"""Writing staged tables and checking source keys."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .loader import Tables, normalise_codes, read_staged, table_path, write_staged
from .schemas import KEYS, TABLES

# Key parts that number lines and must be positive.
LINE_NUMBER_KEYS = ("memo_line_no", "return_line_no", "order_line_no")


def stage_sources(spark: SparkSession, tables: Tables, target: str) -> DataFrame:
    """Write every staged table under `target` and report rows read and staged.

    Returns one row per table: table_name, rows_read, rows_staged.  The
    staged counts are read back from the written tables.
    """
    write_staged(tables, target)
    staged = read_staged(spark, target)
    parts = [
        tables.raw(name).agg(F.count(F.lit(1)).alias("n"))
        .select(F.lit(name).alias("table_name"), F.col("n").alias("rows_read"),
                F.lit(None).cast("bigint").alias("rows_staged"))
        .unionByName(
            staged[name].agg(F.count(F.lit(1)).alias("n"))
            .select(F.lit(name).alias("table_name"), F.lit(None).cast("bigint").alias("rows_read"),
                    F.col("n").alias("rows_staged")))
        for name in TABLES
    ]
    counts = reduce(DataFrame.unionByName, parts)
    return counts.groupBy("table_name").agg(F.max("rows_read").alias("rows_read"),
                                            F.max("rows_staged").alias("rows_staged"))


def key_violations(df: DataFrame, name: str) -> DataFrame:
    """One row for table `name`: NULL key rows, rows sharing a key, non-positive line numbers.

    `df` must already be staged and fully deduplicated.
    """
    keys = list(KEYS[name])
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    line_keys = [k for k in keys if k in LINE_NUMBER_KEYS]
    nonpositive = (reduce(lambda a, b: a | b, [F.col(k) <= F.lit(0) for k in line_keys])
                   if line_keys else F.lit(False))
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))

    def rows(condition: F.Column) -> F.Column:
        return F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0)).cast("bigint")

    return per_key.agg(rows(any_null).alias("null_key_rows"),
                       rows(~any_null & (F.col("n") > 1)).alias("conflicting_key_rows"),
                       rows(nonpositive).alias("nonpositive_line_rows")).select(
        F.lit(name).alias("table_name"), "null_key_rows", "conflicting_key_rows", "nonpositive_line_rows")


def validate_source_keys(tables: Tables) -> DataFrame:
    """Key checks for the eleven keyed tables, staged with every table deduplicated."""
    parts = [key_violations(normalise_codes(tables.raw(n), n).distinct(), n) for n in KEYS]
    return reduce(DataFrame.unionByName, parts)


__all__ = ["key_violations", "stage_sources", "table_path", "validate_source_keys"]
