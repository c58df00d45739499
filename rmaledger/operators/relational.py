"""Small relational building blocks used by several operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def code_lookup(df: DataFrame) -> DataFrame:
    """Mark a fixed code list (sales types, ledger document types) for broadcast.

    Only tables whose size is fixed by definition go through here; every other
    lookup is left to Catalyst's size-checked broadcast threshold and to AQE.
    """
    return F.broadcast(df)


def referenced_dimension(dim: DataFrame, fact: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Distinct rows of `dim` whose keys occur in `fact` (a semi-join)."""
    return dim.join(fact.select(*keys), list(keys), "left_semi").distinct()


def semi_join(left: DataFrame, right: DataFrame, on: Column | Sequence[str]) -> DataFrame:
    """Rows of `left` with at least one match in `right` (SQL EXISTS)."""
    return left.join(right, on, "left_semi")


def anti_join(left: DataFrame, right: DataFrame, on: Column | Sequence[str]) -> DataFrame:
    """Rows of `left` with no match in `right` (SQL NOT EXISTS)."""
    return left.join(right, on, "left_anti")


def last_by(order: Sequence[Column | str]) -> Column:
    """Aggregate that keeps the greatest order key in a group.

    Struct comparison orders NULL first, so this is the last row of an
    ascending, NULLs-first sort.  Being an ordinary aggregate it combines
    partially before the shuffle, so a hot group never lands in one task.
    """
    return F.max(F.struct(*[F.col(c) if isinstance(c, str) else c for c in order]))


def order_key(order: Sequence[Column | str]) -> Column:
    """The row's own order key, comparable with `last_by`."""
    return F.struct(*[F.col(c) if isinstance(c, str) else c for c in order])


def union_all(*dfs: DataFrame) -> DataFrame:
    """Bag union by column name."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df)
    return out
