"""Groups of documents whose sets of word shingles overlap strongly.

Two documents link when their sets share at least `percent` per cent of their
union.  The join is exact; every step only drops pairs that cannot link.

1. Documents with equal sets become one point.  A point is the document's
   vector of shingle counts, the shingles dealt by hash into about as many
   groups as there are shingles.
2. Points go into one bucket per shingle of a prefix of their set.  All sets
   are ordered alike, shingles that many documents share last, and the prefix
   is so long that two linking sets must have a shingle of it in common.
3. In a bucket, every point is first held against one pivot.  The overlap of
   two sets is at most the sum of their vectors' coordinate minima; each
   point's most promising pivot is verified on the texts.
4. Points that the verified links did not join are compared within their
   buckets.  Large buckets pack them into leaves by size and vector, an R-tree
   of two levels: leaves are compared by their boxes, then their points by
   coordinate minima.  The texts decide on the pairs that survive.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.components import component_labels
from ..plans.stages import write_stage
from .pieces import pieces
from .words import shingle_sets

LEAF = 64
# Groups of the short vectors that pairs are held against first.
BRIEF = 128


def _groups(n: int) -> int:
    """Groups of a set of n shingles: a power of two near n, so that vectors of other lengths can be folded to it."""
    return 1 << min(16, max(6, (n - 1).bit_length()))


def _folded(counts: bytes, groups: int) -> np.ndarray:
    """A count vector as if its shingles had been dealt into fewer groups."""
    return np.frombuffer(counts, "u1").reshape(-1, groups).sum(axis=0, dtype="i4")


def shingle_levels(texts: DataFrame, width: int, slots: int = 1 << 23, block: int = 1 << 14) -> np.ndarray:
    """How often the shingles of each slot occur in all documents, as the bit length of their number.

    Shingles are dealt into `slots` by hash, so the result has a fixed size.
    It only sets the order of the prefixes: two shingles that share a slot cost
    time, not links."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(slots, "u2")
        for batch in pieces(batches):
            found = np.concatenate([np.zeros(0, "u8"), *shingle_sets(batch.column("text"), width)])
            at, n = np.unique(found % np.uint64(slots), return_counts=True)
            counts[at] = np.minimum(counts[at] + n, 65535)
        for first in range(0, slots, block):
            part = counts[first:first + block]
            if part.any():
                yield pa.RecordBatch.from_arrays([pa.array([first], pa.int64()), pa.array([part.tobytes()], pa.binary())], ["first", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for first, counts in zip(batch.column("first").to_pylist(), batch.column("counts")):
                total = sums.setdefault(first, np.zeros(block, "i8"))
                total += np.frombuffer(counts.as_buffer(), "u2")
        for first, total in sums.items():
            levels = np.frexp(total.astype("f8"))[1].astype("u1")
            yield pa.RecordBatch.from_arrays([pa.array([first], pa.int64()), pa.array([levels.tobytes()], pa.binary())], ["first", "levels"])

    counted = texts.mapInArrow(count, "first long, counts binary").repartition("first").mapInArrow(add, "first long, levels binary")
    levels = np.zeros(slots, "u1")
    for first, part in write_stage(texts.sparkSession, counted, "shingle_levels").collect():
        levels[first:first + block] = np.frombuffer(part, "u1")
    return levels


def _points(texts: DataFrame, width: int, percent: int, levels: np.ndarray) -> DataFrame:
    """Per document: size, digest, prefix and count vector of its shingle set."""
    schema = pa.schema([("id", pa.int64()), ("n", pa.int64()), ("digest", pa.binary()),
                        ("prefix", pa.list_(pa.int64())), ("counts", pa.binary()), ("excess", pa.int64()),
                        ("brief", pa.binary()), ("brief_excess", pa.int64())])

    def point(batches):
        for batch in pieces(batches):
            rows = []
            for s in shingle_sets(batch.column("text"), width):
                groups = _groups(len(s))
                counts = np.bincount((s % np.uint64(groups)).astype("i8"), minlength=groups)
                held = np.minimum(counts, 255).astype("u1")
                few = counts.reshape(-1, min(groups, BRIEF)).sum(axis=0)
                brief = np.minimum(few, 255).astype("u1")
                length = len(s) - -(-len(s) * percent // 100) + 1 if len(s) else 0
                # Rare shingles first; those of one level stay in the order of their hashes.
                ordered = s[np.argsort(levels[s % np.uint64(len(levels))], kind="stable")]
                rows.append((len(s), hashlib.blake2b(s.tobytes(), digest_size=16).digest(),
                             ordered[:length].view("i8"), held.tobytes(), int(counts.sum()) - int(held.sum()),
                             brief.tobytes(), int(few.sum()) - int(brief.sum())))
            columns = list(zip(*rows)) if rows else [[]] * 7
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), *(pa.array(c, f.type) for c, f in zip(columns, list(schema)[1:]))],
                schema=schema)

    return texts.mapInArrow(point, "id long, n long, digest binary, prefix array<long>, counts binary, excess long, "
                            "brief binary, brief_excess long")


def _needed(n: np.ndarray, m: np.ndarray, percent: int) -> np.ndarray:
    """The least overlap of two linking sets of sizes n and m."""
    return -(-(n + m) * percent // (100 + percent))


def _bound(percent: int):
    @F.pandas_udf("long")
    def bound(a: pd.Series, b: pd.Series, x: pd.Series, y: pd.Series, n: pd.Series, m: pd.Series) -> pd.Series:
        """How far the sum of coordinate minima exceeds the overlap needed; below 0 the pair can't link."""
        least = []
        for left, right in zip(a, b):
            groups = min(len(left), len(right))
            least.append(np.minimum(_folded(left, groups), _folded(right, groups)).sum())
        most = np.array(least, "i8") + np.minimum(x.to_numpy(), y.to_numpy())
        return pd.Series(most - _needed(n.to_numpy(), m.to_numpy(), percent))
    return bound


def _verified(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose texts really link."""
    ends = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    used = write_stage(texts.sparkSession, texts.join(ends, "id", "left_semi"), "similar_texts")
    joined = (pairs.join(used.select(F.col("id").alias("a"), F.col("text").alias("s")), "a")
              .join(used.select(F.col("id").alias("b"), F.col("text").alias("t")), "b"))

    def check(batches):
        for batch in pieces(batches, 256):
            coded = pa.chunked_array([batch.column("t")]).combine_chunks().dictionary_encode()
            pivots = shingle_sets(coded.dictionary, width)
            keep = []
            for s, k in zip(shingle_sets(batch.column("s"), width), coded.indices.to_pylist()):
                shared = len(np.intersect1d(s, pivots[k], assume_unique=True))
                keep.append(shared * (100 + percent) >= percent * (len(s) + len(pivots[k])))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], ["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return joined.select("a", "b", "s", "t").mapInArrow(check, "a long, b long")


def _leaf_pairs(leaves: DataFrame, percent: int) -> DataFrame:
    """Pairs of points of different components that pass the bounds, from pairs of leaves."""
    def survivors(batches):
        for batch in pieces(batches, 64):
            found = []
            for row in batch.to_pylist():
                left, right = row["left"], row["right"]
                groups = min(len(p["counts"]) for p in left + right)
                a, b = (np.stack([_folded(p["counts"], groups) for p in side]) for side in (left, right))
                ids, n, own, more = zip(*((np.array([p["id"] for p in side]), np.array([p["n"] for p in side]),
                                           np.array([p["own"] for p in side]), np.array([p["excess"] for p in side]))
                                          for side in (left, right)))
                box = np.minimum(a.max(axis=0), b.max(axis=0)).sum(dtype="i8") + min(more[0].max(), more[1].max())
                if box < _needed(n[0].min(), n[1].min(), percent):
                    continue
                for i in range(len(a)):
                    most = np.minimum(a[i], b).sum(axis=1, dtype="i8") + np.minimum(more[0][i], more[1])
                    fit = (own[0][i] != own[1]) & (most >= _needed(n[0][i], n[1], percent))
                    found += [(min(ids[0][i], k), max(ids[0][i], k)) for k in ids[1][fit].tolist()]
            found = sorted(set(found))
            yield pa.RecordBatch.from_arrays([pa.array([int(p[0]) for p in found], pa.int64()),
                                              pa.array([int(p[1]) for p in found], pa.int64())], ["a", "b"])
    return leaves.mapInArrow(survivors, "a long, b long").distinct()


def similar_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5,
                   percent: int = 80) -> DataFrame:
    """`docs` with columns `n_shingles` and `component_id` added.

    component_id is the smallest id reachable by links, the row's own included.
    Null and empty texts have no shingles and link with nothing.  Rows that
    repeat an id count as one document.  Rows with a null id take no part; their
    component_id is null.  Columns of the input that clash with the added ones
    are replaced.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    points = write_stage(spark, _points(texts, width, percent, shingle_levels(texts, width)), "similar_points")
    sized = points.where("n > 0 and id is not null")
    one = sized.groupBy("digest").agg(F.min(F.struct("id", "n", "prefix", "counts", "excess")).alias("p")).select("p.*")
    copies = (sized.select("id", "digest").join(sized.groupBy("digest").agg(F.min("id").alias("first")), "digest")
              .select("id", "first"))
    filed = one.select("id", "n", F.explode("prefix").alias("shingle"))
    pivots = filed.groupBy("shingle").agg(F.min("id").alias("pivot"), F.count("*").alias("size")).where("size > 1")
    buckets = write_stage(spark, filed.join(pivots, "shingle").select("shingle", "size", "pivot", "id", "n"), "similar_buckets")
    vectors = sized.groupBy("digest").agg(F.min(F.struct("id", "n", "counts", "excess", "brief", "brief_excess")).alias("p")).select("p.*")
    vectors = write_stage(spark, vectors.join(buckets.select("id").distinct(), "id", "left_semi"), "similar_vectors")

    def promising(pairs: DataFrame) -> DataFrame:
        """The pairs (id, id_2) that pass the bound, by short vectors and then by long ones."""
        pairs = pairs.distinct()
        for counts, excess in (("brief", "brief_excess"), ("counts", "excess")):
            left = vectors.select("id", "n", F.col(counts).alias("v"), F.col(excess).alias("x"))
            right = left.toDF("id_2", "n_2", "v_2", "x_2")
            pairs = (pairs.select("id", "id_2").join(left, "id").join(right, "id_2")
                     .where(F.least("n", "n_2") * 100 >= F.greatest("n", "n_2") * percent)
                     .withColumn("over", _bound(percent)("v", "v_2", "x", "x_2", "n", "n_2")).where("over >= 0"))
        return pairs

    best = (promising(buckets.where("id != pivot").select("id", F.col("pivot").alias("id_2")))
            .groupBy(F.col("id").alias("a")).agg(F.max_by("id_2", F.struct("over", "id_2")).alias("b")))
    links = write_stage(spark, _verified(write_stage(spark, best, "similar_stars"), texts, width, percent), "similar_links")

    joined = component_labels(links, "a", "b").select(F.col("node").alias("id"), "component")
    state = write_stage(spark, buckets.join(joined, "id", "left").select(
        "shingle", "size", "id", "n", F.coalesce("component", "id").alias("own")), "similar_state")
    few, many = state.where(F.col("size") <= LEAF), state.where(F.col("size") > LEAF)
    # Sets whose sizes are too far apart can't link, whatever they share.
    pairs = (few.join(few.select("shingle", F.col("id").alias("id_2"), F.col("n").alias("n_2"), F.col("own").alias("own_2")), "shingle")
             .where("id < id_2 and own != own_2").where(F.least("n", "n_2") * 100 >= F.greatest("n", "n_2") * percent)
             .select("id", "id_2"))
    mixed = many.groupBy("shingle").agg(F.min("own").alias("x"), F.max("own").alias("y")).where("x < y").select("shingle")
    by_size = Window.partitionBy("shingle").orderBy("n", "counts", "id")
    leaves = (many.drop("n").join(mixed, "shingle").join(vectors, "id")
              .withColumn("leaf", F.floor((F.row_number().over(by_size) - 1) / LEAF))
              .groupBy("shingle", "leaf").agg(F.min("n").alias("low"), F.max("n").alias("high"),
                                              F.collect_list(F.struct("id", "n", "own", "counts", "excess")).alias("points")))
    leaves = write_stage(spark, leaves, "similar_leaves")
    right = leaves.select("shingle", *(F.col(c).alias(f"{c}_2") for c in ("leaf", "low", "high", "points")))
    near = (leaves.join(right, "shingle").where((F.col("leaf") <= F.col("leaf_2"))
            & (F.col("high") * 100 >= F.col("low_2") * percent)
            & (F.col("high_2") * 100 >= F.col("low") * percent))
            .select(F.col("points").alias("left"), F.col("points_2").alias("right")))
    rest = promising(pairs).select(F.col("id").alias("a"), F.col("id_2").alias("b")).union(_leaf_pairs(near, percent)).distinct()
    rest = write_stage(spark, rest, "similar_pairs")
    links = links.union(_verified(rest, texts, width, percent))
    found = component_labels(links.union(copies.select(F.col("id").alias("a"), F.col("first").alias("b"))), "a", "b")

    sizes = points.groupBy("id").agg(F.max("n").alias("n_shingles"))
    labels = sizes.join(found, sizes["id"] == found["node"], "left").select(
        "id", "n_shingles", F.coalesce("component", "id").alias("component_id"))
    kept = docs.drop("n_shingles", "component_id")
    found = kept.join(labels, kept[id_col].eqNullSafe(labels["id"]), "left")
    return found.select(*(kept[c] for c in kept.columns), "n_shingles", "component_id")
