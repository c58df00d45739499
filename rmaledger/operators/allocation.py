"""Spreading an amount over the rows of a group, exact to the cent.

`allocate_pro_rata` gives each row `round(total × n / d, 2)` where the row's
weight is n and the group's weight sum is d (with the zero guards of
`pro_rata_cents`).  `settle_rounding` then moves the cents lost to rounding
onto the group's last row in a given order, so that the settled values add up
to the rounded total.

Group statistics (weight sum, row count, the last row's order key, the sum
of shares) are grouped aggregates joined back to the rows, not window
aggregates: they combine partially before the shuffle, and the join back is
one that adaptive execution can split when one group holds a large share of
the rows.  A window would put every row of a group into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import CENTS, pro_rata_cents, round_cents
from .relational import last_by, order_key


def allocate_pro_rata(df: DataFrame, group: Sequence[str], total: str, weight: str,
                      order: Sequence[str | Column], share: str = "share") -> DataFrame:
    """Add the pro-rata `share` of `total`, the group's `weight_sum`, `lot_count`
    and `is_settling_lot` (the last row by `order`, ascending, NULLs first).

    `group` names non-NULL key columns; `order` must be a total order within
    each group.
    """
    keys = list(group)
    stats = df.groupBy(*keys).agg(F.sum(weight).alias("weight_sum"),
                                  F.count(F.lit(1)).alias("lot_count"),
                                  last_by(order).alias("_last_key"))
    out = df.join(stats, keys)
    return out.withColumns({
        share: pro_rata_cents(total, weight, "weight_sum"),
        "is_settling_lot": order_key(order) == F.col("_last_key"),
    }).drop("_last_key")


def settle_rounding(df: DataFrame, group: Sequence[str], total: str,
                    share: str = "share", settled: str = "settled") -> DataFrame:
    """Add `settled`: the share, plus on the settling lot the difference between
    the rounded total and the rounded sum of the group's shares.

    A NULL share stays NULL, and a group whose shares are all NULL is left as is.
    """
    keys = list(group)
    sums = df.groupBy(*keys).agg(F.sum(share).alias("share_sum"))
    out = df.join(sums, keys)
    target = round_cents(total)
    summed = round_cents("share_sum")
    true_up = F.col("is_settling_lot") & (target != summed)
    value = F.when(true_up, F.col(share) + target - summed).otherwise(F.col(share))
    return out.withColumn(settled, value.cast(CENTS))


def allocate(df: DataFrame, group: Sequence[str], total: str, weight: str,
             order: Sequence[str | Column]) -> DataFrame:
    """Pro-rata shares settled to the cent: `share`, `settled` and helpers."""
    return settle_rounding(allocate_pro_rata(df, group, total, weight, order), group, total)
