"""Hard negatives: rows that score almost as high as an anchor's positives, but carry another label.

A score is the inner product of two vectors of whole numbers.  Rows are dealt by
range into tiles, and each tile is packed sort-tile-recursive into an R-tree: by
the first coordinate into slabs, each slab by the next one, and so on down to
leaves.  A node's bounding box gives an interval for its rows' inner products
with an anchor: the sum of the intervals of each coordinate.  A queue visits the
most promising node first.  It leaves out boxes that lie outside the wanted
scores, and ends when no box can reach the k-th best row found.

Anchors meet the tiles in blocks, so a task holds one tile and one block.  Each
tile gives its k best rows for an anchor, and the best of all tiles are kept.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..plans.stages import write_stage

LEAF, FAN = 128, 8
# Larger components could make an inner product exceed a long.
LARGEST = 1 << 26


class BoxTree:
    """Points packed into leaves, and leaves into nodes of `FAN` children, with bounding boxes."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, points: np.ndarray):
        order = self._packed(points, np.argsort(ids), 0)
        self.ids, self.labels, self.points = ids[order], labels[order], points[order]
        starts = np.arange(0, len(ids), LEAF)
        self.low, self.high = [np.minimum.reduceat(self.points, starts)], [np.maximum.reduceat(self.points, starts)]
        self.first = [np.minimum.reduceat(self.ids, starts)]
        while len(self.first[-1]) > FAN:
            starts = np.arange(0, len(self.first[-1]), FAN)
            self.low.append(np.minimum.reduceat(self.low[-1], starts))
            self.high.append(np.maximum.reduceat(self.high[-1], starts))
            self.first.append(np.minimum.reduceat(self.first[-1], starts))

    @staticmethod
    def _packed(points: np.ndarray, rows: np.ndarray, axis: int) -> np.ndarray:
        """The rows in the order of their leaves."""
        leaves = -(-len(rows) // LEAF)
        if leaves <= 1 or axis == points.shape[1]:
            return rows
        rows = rows[np.argsort(points[rows, axis], kind="stable")]
        # As many slabs as leaves lie along one side, were all remaining coordinates cut alike, but two at least.
        slabs = max(2, round(leaves ** (1 / (points.shape[1] - axis))))
        width = -(-leaves // slabs) * LEAF
        return np.concatenate([BoxTree._packed(points, rows[k:k + width], axis + 1) for k in range(0, len(rows), width)])

    def bounds(self, anchors: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """The least and greatest score that the rows of each node can have, per level and anchor."""
        up, down = np.maximum(anchors, 0), np.minimum(anchors, 0)
        return [(up @ low.T + down @ high.T, up @ high.T + down @ low.T) for low, high in zip(self.low, self.high)]


class Search:
    """One anchor's search of a tree; scores of visited leaves are kept for its next question."""

    def __init__(self, tree: BoxTree, anchor: np.ndarray, bounds: list[tuple[np.ndarray, np.ndarray]]):
        self.tree, self.anchor = tree, anchor
        self.least, self.most = [b[0].tolist() for b in bounds], [b[1].tolist() for b in bounds]
        self.scores: dict[int, np.ndarray] = {}

    def best(self, k: int, allowed: np.ndarray, low: float = -np.inf, high: float = np.inf) -> list[tuple[int, int]]:
        """(score, id) of the k best allowed rows with scores from low to high; of equal scores the smaller id first."""
        tree, found = self.tree, []  # found: a heap whose root is the worst row, as (score, -id)
        top = len(tree.first) - 1

        def entries(level: int, nodes: range):
            return [(-self.most[level][n], int(tree.first[level][n]), level, n) for n in nodes
                    if self.most[level][n] >= low and self.least[level][n] <= high]

        queue = entries(top, range(len(tree.first[top])))
        heapq.heapify(queue)
        while queue:
            most, first, level, node = heapq.heappop(queue)
            if len(found) == k and (-most, -first) < found[0]:
                break
            if level:
                for entry in entries(level - 1, range(node * FAN, min(len(tree.first[level - 1]), (node + 1) * FAN))):
                    heapq.heappush(queue, entry)
                continue
            rows = slice(node * LEAF, (node + 1) * LEAF)
            if node not in self.scores:
                self.scores[node] = tree.points[rows] @ self.anchor
            scores = self.scores[node]
            fit = np.flatnonzero(allowed[rows] & (scores >= max(low, found[0][0] if len(found) == k else low)) & (scores <= high))
            if len(fit) > k:
                fit = fit[np.lexsort((tree.ids[rows][fit], -scores[fit]))[:k]]
            for score, row in zip(scores[fit].tolist(), tree.ids[rows][fit].tolist()):
                if len(found) < k:
                    heapq.heappush(found, (score, -row))
                elif (score, -row) > found[0]:
                    heapq.heapreplace(found, (score, -row))
        return [(int(score), -row) for score, row in sorted(found, reverse=True)]


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Vectors of whole numbers as rows, shorter ones filled up with zeros."""
    lists = vectors.combine_chunks()
    ends = np.asarray(lists.offsets)
    sizes = np.diff(ends)
    out = np.zeros((len(sizes), int(sizes.max(initial=1))), "i8")
    row = np.repeat(np.arange(len(sizes)), sizes)
    out[row, np.arange(ends[0], ends[-1]) - np.repeat(ends[:-1], sizes)] = np.asarray(lists.values)[ends[0]:ends[-1]]
    return out


def _alike(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both matrices with as many columns, and as floats where every inner product stays exact."""
    width = max(a.shape[1], b.shape[1])
    a, b = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (a, b))
    exact = width * float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) < 2 ** 53
    return (a.astype("f8"), b.astype("f8")) if exact else (a, b)


def _best(tiles: DataFrame, blocks: DataFrame, question: str, k: int, schema: str, by: list[str]) -> DataFrame:
    """The k best rows for each anchor (and wanted range of scores) over all tiles.

    `question` is `same` for rows of the anchor's label, `other` for rows of
    other labels whose scores lie in the anchor's ranges."""
    def search(points: pa.Table, anchors: pa.Table) -> pa.Table:
        out: list[tuple] = []
        if points.num_rows and anchors.num_rows:
            rows, asked = _alike(_matrix(points["v"]), _matrix(anchors["v"]))
            tree = BoxTree(points["id"].to_numpy(), points["label"].to_numpy(), rows)
            levels = tree.bounds(asked)
            for a, (anchor, label) in enumerate(zip(anchors["id"].to_pylist(), anchors["label"].to_pylist())):
                one = Search(tree, asked[a], [(least[a], most[a]) for least, most in levels])
                if question == "same":
                    allowed = (tree.labels == label) & (tree.ids != anchor)
                    out += [(anchor, row, score) for score, row in one.best(k, allowed)]
                else:
                    allowed = tree.labels != label
                    for r in anchors["ranges"][a].as_py():
                        out += [(anchor, r["positive"], r["score"], row, score)
                                for score, row in one.best(k, allowed, r["low"], r["high"])]
        names = [part.split()[0] for part in schema.split(", ")]
        return pa.table({n: pa.array([r[i] for r in out], pa.int64()) for i, n in enumerate(names)})

    found = (tiles.groupBy("tile", "block").cogroup(blocks.groupBy("tile", "block")).applyInArrow(search, schema))
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(F.desc("score"), "row"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, id_col: str = "vec_id", vector_col: str = "embedding",
                   label_col: str = "label", positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95,
                   scale: int = 256, tile_rows: int = 1 << 14, block_rows: int = 1 << 12) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    Components become floor(scale * x).  An anchor's positives are its
    `positives` best other rows of its label; for each, the best `negatives`
    rows of other labels are returned whose scores lie from `low` to `high` per
    cent of the positive's.  Higher scores come first, then smaller ids.

    Rows with a null id, label or vector, a component that is null or not
    finite, or one beyond 2**26 after scaling take no part.  Of rows that repeat an id, one
    counts, with the smallest label and vector.  Missing components of shorter
    vectors count as 0.  Other columns are ignored.
    """
    spark = vectors.sparkSession
    scaled = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale))
    usable = F.forall(vector_col, lambda x: F.coalesce(F.abs(x.cast("double") * scale) < LARGEST, F.lit(False)))
    rows = (vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
                           F.when(usable, scaled).alias("v"), F.coalesce(is_anchor, F.lit(False)).alias("anchor"))
            .dropna(subset=["id", "label", "v"]).groupBy("id").agg(F.min(F.struct("label", "v", "anchor")).alias("r")).select("id", "r.*"))
    rows = write_stage(spark, rows, "negatives_rows")
    total, asked = rows.agg(F.count("*"), F.count_if("anchor")).first()
    n_tiles, n_blocks = max(1, -(-total // tile_rows)), max(1, -(-asked // block_rows))

    # Equal vectors are dealt by id, so that a very frequent one fills several tiles.
    ranged = rows.repartitionByRange(n_tiles, *(F.get("v", F.lit(k)) for k in range(3)), "id")
    tiles = write_stage(spark, ranged.withColumn("tile", F.spark_partition_id()), "negatives_tiles")
    last = tiles.agg(F.max("tile")).first()[0] or 0
    tiles = tiles.select("tile", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))).alias("block"), "id", "label", "v")
    block = F.pmod(F.xxhash64("id"), F.lit(n_blocks)).cast("int")
    anchors = rows.where("anchor").select(F.explode(F.sequence(F.lit(0), F.lit(last))).alias("tile"), block.alias("block"), "id", "label", "v")

    best = _best(tiles, anchors, "same", positives, "anchor long, row long, score long", ["anchor"])
    best = write_stage(spark, best, "negatives_positives")
    # The window's ends as whole numbers: low * positive <= 100 * score <= high * positive.
    ranges = best.groupBy(F.col("anchor").alias("id")).agg(F.collect_list(F.struct(
        F.col("row").alias("positive"), "score", F.expr(f"-((-{low} * score - pmod(-{low} * score, 100)) div 100)").alias("low"),
        F.expr(f"({high} * score - pmod({high} * score, 100)) div 100").alias("high"))).alias("ranges"))
    found = _best(tiles, anchors.join(ranges, "id"), "other", negatives,
                  "anchor long, positive long, positive_score long, row long, score long", ["anchor", "positive"])
    return found.select(F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), F.col("rank").cast("int"),
                        F.col("row").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
