"""Exact copies of texts, found by hash partitioning and comparing whole contents.

Records are dealt by hash into buckets.  A bucket that is too large for one
task's table is dealt again by further bits of the hash, until every bucket
fits.  Each bucket then fills a hash table (a dict: open addressing, keys
compared in full) of its distinct contents.  Copies are merged within every
input task first, so a text that makes up a third of all rows reaches a bucket
as one row per task.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..plans.stages import write_stage
from .pieces import pieces

_MERGED = "digest string, content string, keep long, copies long"
_ARROW = pa.schema([("digest", pa.string()), ("content", pa.string()), ("keep", pa.int64()), ("copies", pa.int64())])


def one_spaced(text: Column) -> Column:
    """The text with each run of ASCII white space replaced by one space; null as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")


def _add(table: dict, batch: pa.RecordBatch) -> int:
    """Merge a batch into {content: [digest, smallest id, copies]}; returns the bytes of new contents."""
    new = 0
    for digest, content, keep, copies in zip(*(batch.column(c).to_pylist() for c in _ARROW.names)):
        entry = table.get(content)
        if entry is None:
            table[content] = [digest, keep, copies]
            new += len(content)
        else:
            entry[1] = keep if entry[1] is None else entry[1] if keep is None else min(entry[1], keep)
            entry[2] += copies
    return new


def _rows(table: dict) -> pa.RecordBatch:
    columns = [[v[0] for v in table.values()], list(table), [v[1] for v in table.values()], [v[2] for v in table.values()]]
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _ARROW)], schema=_ARROW)


def _merge_within_tasks(records: DataFrame, most: int) -> DataFrame:
    """One row per distinct content and task; the table is emptied at `most` characters."""
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, held = {}, 0
        for batch in pieces(batches):
            held += _add(table, batch)
            if held > most:
                yield _rows(table)
                table, held = {}, 0
        yield _rows(table)
    return records.mapInArrow(merge, _MERGED)


def _compare(bucket: pa.Table) -> pa.Table:
    """The contents of a bucket that occur more than once."""
    table: dict = {}
    for batch in pieces(bucket.select(_ARROW.names).to_batches()):
        _add(table, batch)
    if len({v[0] for v in table.values()}) < len(table):
        raise ValueError("different texts have the same SHA-256 digest")
    found = [v for v in table.values() if v[2] > 1]
    return pa.table({"digest": pa.array([v[0] for v in found], pa.string()),
                     "keep_id": pa.array([v[1] for v in found], pa.int64()),
                     "group_size": pa.array([v[2] for v in found], pa.int64())})


def repeated_texts(records: DataFrame, bucket_bytes: int = 16 << 20) -> DataFrame:
    """(digest, keep_id, group_size) of each content that several of `records` (id, digest, content) have."""
    spark = records.sparkSession
    total = records.agg(F.sum(F.octet_length("content"))).first()[0] or 0
    fan = max(1, 2 * total // bucket_bytes)
    pending = _merge_within_tasks(records.select("digest", "content", F.col("id").alias("keep"),
                                                 F.lit(1).cast("long").alias("copies")), bucket_bytes)
    pending, found = pending.withColumn("bucket", F.lit(0).cast("long")), []
    for level in range(64):
        # The level's hash of a content picks one of `fan` parts of the bucket it was in.
        part = F.pmod(F.xxhash64(F.lit(level), "digest"), F.lit(fan))
        dealt = pending.withColumn("bucket", F.xxhash64("bucket", part))
        sizes = dealt.groupBy("bucket").agg(F.sum(F.octet_length("content")).alias("bytes"),
                                            F.min("digest").alias("x"), F.max("digest").alias("y"))
        large = write_stage(spark, sizes.where((F.col("bytes") > bucket_bytes) & (F.col("x") < F.col("y"))), "copies_large")
        some = large.limit(1).count() > 0
        fits = dealt.join(large, "bucket", "left_anti") if some else dealt
        found.append(fits.groupBy("bucket").applyInArrow(_compare, "digest string, keep_id long, group_size long"))
        if not some:
            break
        pending, fan = dealt.join(large, "bucket", "left_semi"), 16
    out = found[0]
    for more in found[1:]:
        out = out.union(more)
    return out


def _copy_groups(docs: DataFrame, id_col: str, text_col: str, bucket_bytes: int) -> tuple[DataFrame, DataFrame]:
    """The stored (id, digest, content) of all documents, and the groups of those that are copies."""
    records = write_stage(docs.sparkSession, docs.select(
        F.col(id_col).cast("long").alias("id"), one_spaced(F.col(text_col)).alias("content")).withColumn("digest", F.sha2("content", 256)),
        "copies_records")
    groups = write_stage(docs.sparkSession, repeated_texts(records, bucket_bytes), "copies_groups")
    return records, groups.withColumnRenamed("digest", "text_sha256")


def without_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         bucket_bytes: int = 16 << 20, large: int = 1000) -> DataFrame:
    """One row of `docs` for each text, that with the smallest id; texts are compared as by `exact_copies`.

    Copies in groups of more than `large` are dropped first, so that no text
    gathers in one task.  There are few such groups, at most one for so many
    rows.  The others are then dealt by their text once, and joined and reduced there.
    """
    groups = _copy_groups(docs, id_col, text_col, bucket_bytes)[1].select(
        F.col("text_sha256").alias("_digest"), F.col("keep_id").alias("_keep"), "group_size", F.lit(True).alias("_copied"))
    first = F.col("_copied").isNull() | F.col(id_col).eqNullSafe(F.col("_keep"))
    rows = docs.withColumn("_digest", F.sha2(one_spaced(F.col(text_col)), 256))
    for found in (F.broadcast(groups.where(F.col("group_size") > large)), groups):
        rows = rows.join(found.drop("group_size"), "_digest", "left").where(first).drop("_keep", "_copied")
    return rows.dropDuplicates(["_digest"]).select(*docs.columns)


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 bucket_bytes: int = 16 << 20) -> DataFrame:
    """`docs` with `text_sha256`, `keep_id`, `group_size` and `kept` added.

    Texts are equal when they are identical after replacing each run of ASCII
    white space by one space; null counts as empty.  Of equal texts the row
    with the smallest id is kept.  Null ids lose against others; rows that
    repeat both text and id are all marked kept.  Columns of the input that
    clash with the added ones are replaced.
    """
    added = ("text_sha256", "keep_id", "group_size", "kept")
    content = one_spaced(F.col(text_col))
    records, groups = _copy_groups(docs, id_col, text_col, bucket_bytes)
    if set(docs.columns) <= {id_col, text_col}:
        rows = records.select(F.col("id").alias(id_col), F.col("digest").alias("text_sha256"))
    else:
        rows = docs.drop(*added).withColumn("text_sha256", F.sha2(content, 256))
    return (rows.join(groups, "text_sha256", "left").select(
                *(rows[c] for c in rows.columns),
                F.when(F.col("group_size").isNull(), F.col(id_col)).otherwise(F.col("keep_id")).alias("keep_id"),
                F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"))
            .withColumn("kept", F.col(id_col).eqNullSafe(F.col("keep_id"))))
