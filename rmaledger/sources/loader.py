"""Reading and staging the source tables.

Staging does three things and nothing else: it reads each table with its
declared schema, normalises code columns (upper case, trailing blanks
removed) and keeps one copy of repeated rows in the tables whose consumers
need set semantics.  Everything stays lazy; Catalyst prunes the columns each
query actually uses down to the Parquet scan.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .schemas import CODE_COLUMNS, DEDUPLICATED, SCHEMAS, TABLES


def table_path(location: str, name: str) -> str:
    """Path of one table under a folder of `<name>.parquet` files or folders."""
    return os.path.join(location, f"{name}.parquet")


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read one source table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(location, name))


def normalise_code(col: str | F.Column) -> F.Column:
    """A code as compared everywhere: upper case without trailing blanks."""
    c = F.col(col) if isinstance(col, str) else col
    return F.rtrim(F.upper(c))


def normalise_codes(df: DataFrame, name: str) -> DataFrame:
    """Normalise the code columns of table `name`; other columns keep their values."""
    cols = CODE_COLUMNS.get(name, ())
    if not cols:
        return df
    return df.withColumns({c: normalise_code(c) for c in cols})


def stage_table(df: DataFrame, name: str) -> DataFrame:
    """Normalise codes, then deduplicate the tables that stage as sets."""
    out = normalise_codes(df, name)
    if name in DEDUPLICATED:
        out = out.distinct()
    return out


class Tables(Mapping[str, DataFrame]):
    """Lazily read and staged source tables of one location.

    `tables["gl_posting"]` is the staged table; `tables.raw("gl_posting")` is
    the table as stored.  Each table is planned once per instance so that
    repeated uses share one logical subtree (and one exchange where Spark can
    reuse it).
    """

    def __init__(self, spark: SparkSession, location: str | None = None,
                 frames: Mapping[str, DataFrame] | None = None, staged: bool = False):
        self.spark = spark
        self.location = location
        self._raw: dict[str, DataFrame] = {}
        self._staged: dict[str, DataFrame] = {}
        # Tables given as staged; what was stored before isn't known.
        self._given: set[str] = set(frames or ()) if staged else set()
        if frames:
            target = self._staged if staged else self._raw
            target.update(frames)

    @classmethod
    def from_frames(cls, spark: SparkSession, frames: Mapping[str, DataFrame],
                    staged: bool = False) -> "Tables":
        """Wrap DataFrames that already hold the tables (as stored, or staged)."""
        return cls(spark, None, frames, staged)

    def raw(self, name: str) -> DataFrame:
        if name not in self._raw:
            if self.location is None:
                raise KeyError(name)
            self._raw[name] = read_table(self.spark, self.location, name)
        return self._raw[name]

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._staged:
            self._staged[name] = stage_table(self.raw(name), name)
        return self._staged[name]

    def distinct(self, name: str, *columns: str) -> DataFrame:
        """Distinct values of some columns of a staged table.

        Other columns, such as long descriptions, are neither read nor shuffled."""
        if name in self._given:
            return self._staged[name].select(*columns).distinct()
        rows = self.raw(name).select(*columns)
        codes = [c for c in CODE_COLUMNS.get(name, ()) if c in columns]
        return rows.withColumns({c: normalise_code(c) for c in codes}).distinct()

    def __iter__(self):
        return iter(TABLES)

    def __len__(self) -> int:
        return len(TABLES)

    def replace(self, **frames: DataFrame) -> "Tables":
        """A copy whose named staged tables are replaced."""
        out = Tables(self.spark, self.location)
        out._raw = dict(self._raw)
        out._staged = dict(self._staged)
        out._staged.update(frames)
        out._given = self._given | set(frames)
        return out

    def with_raw(self, **frames: DataFrame) -> "Tables":
        """A copy whose named tables are replaced as stored; they are staged on use."""
        out = self.replace()
        out._raw.update(frames)
        for name in frames:
            out._staged.pop(name, None)
        out._given -= set(frames)
        return out


def load_tables(spark: SparkSession, location: str) -> Tables:
    """The staged source tables stored under `location`."""
    return Tables(spark, location)


# Staged tables stored in a folder per value of a code that most jobs filter on.
PARTITIONED = {"gl_posting": ["source"]}


def write_staged(tables: Tables, target: str, names: Iterable[str] = TABLES,
                 mode: str = "overwrite") -> dict[str, str]:
    """Write staged tables as Parquet under `target`; returns the paths.

    Postings are partitioned by source, so jobs on one source read only its
    files.  A blank source reads back as null; both match no source."""
    paths = {}
    for name in names:
        path = table_path(target, name)
        by = PARTITIONED.get(name, [])
        tables[name].write.mode(mode).partitionBy(*by).parquet(path)
        paths[name] = path
    return paths


def read_staged(spark: SparkSession, target: str, names: Iterable[str] = TABLES) -> Tables:
    """Staged tables written by `write_staged`, ready to use without restaging."""
    frames = {n: spark.read.schema(SCHEMAS[n]).parquet(table_path(target, n)).select(*SCHEMAS[n].names) for n in names}
    return Tables.from_frames(spark, frames, staged=True)
