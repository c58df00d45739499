"""Numbering the rows of groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..plans.stages import write_stage


def number_rows(df: DataFrame, group: Sequence[str], order: Sequence[str], name: str = "row_number") -> DataFrame:
    """Add each row's number within its group by `order`, ascending, NULLs first, from 1.

    A window would sort a whole group in one task.  Here rows are dealt by
    range over group and order, so a large group spans several parts; a row's
    number is its place in its part plus the group's rows in the parts before.
    The parts are stored, as their borders could fall elsewhere in a retry.
    Rows that are equal in group and order are numbered in any order.
    """
    keys, sort = list(group), [F.col(c).asc_nulls_first() for c in order]
    dealt = df.repartitionByRange(*[F.col(c).asc_nulls_first() for c in keys], *sort)
    parts = write_stage(df.sparkSession, dealt.withColumn("_part", F.spark_partition_id()), "ranges")
    before = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per group and part.
    counts = (parts.groupBy(*keys, "_part").agg(F.count("*").alias("_n"))
              .withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0))))
    later = counts.where("_before > 0").select(*[F.col(k).alias(f"_{k}") for k in keys], F.col("_part").alias("_later"), "_before")
    place = F.row_number().over(Window.partitionBy(*keys, "_part").orderBy(*sort))
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys] + [F.col("_part") == F.col("_later")]
    numbered = parts.withColumn("_place", place).join(later, same, "left")
    return numbered.withColumn(name, F.col("_place") + F.coalesce("_before", F.lit(0))).select(*df.columns, name)
