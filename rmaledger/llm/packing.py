"""Documents encoded and packed into sequences of a fixed length, almost without padding.

Documents are dealt into random groups that are packed apart.  Within a group,
long documents first give up their full sequences.  What remains is placed
first-fit decreasing: from the longest on, each remainder goes into the first
sequence with room, which a tournament tree of free room finds in a few steps.
The emptiest sequences are then cut up to fill the gaps of the others.  The
tokens left at the end of a group form sequences whose lengths are powers of
two, which need no padding either.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..plans.stages import write_stage
from .tokens import encode_each

_PIECE = "start long, length long, sequence_id long, offset long, tokens array<int>, total long"


class RoomTree:
    """Free room of bins, as a tournament: every node holds the larger room of its two children."""

    def __init__(self, bins: int, size: int):
        self.leaves = 1 << max(0, bins - 1).bit_length()
        self.room = [size] * (2 * self.leaves)

    def take(self, length: int) -> int:
        """The first bin with room for `length`, which is taken; there must be one."""
        room, node = self.room, 1
        while node < self.leaves:
            node *= 2
            if room[node] < length:
                node += 1
        found = node - self.leaves
        room[node] -= length
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
        return found


def first_fit_decreasing(lengths: np.ndarray, size: int) -> list[list[int]]:
    """The items of each bin; no length exceeds `size`.  Of equal lengths the earlier item goes first."""
    tree, bins = RoomTree(len(lengths), size), []
    for item in np.argsort(-lengths, kind="stable").tolist():
        place = tree.take(int(lengths[item]))
        if place == len(bins):
            bins.append([])
        bins[place].append(item)
    return bins


def layout(lengths: np.ndarray, size: int) -> list[list[tuple[int, int, int]]]:
    """Sequences of pieces (item, start, length) that hold every token of the items once.

    All sequences are full, but for at most one of each smaller power of two."""
    whole = [[(k, start, size)] for k, n in enumerate(lengths.tolist()) for start in range(0, n - size + 1, size)]
    rest = np.flatnonzero(lengths % size)
    bins = first_fit_decreasing(lengths[rest] % size, size)
    pieces = [[(int(rest[k]), int(lengths[rest[k]] // size * size), int(lengths[rest[k]] % size)) for k in b] for b in bins]
    used = [sum(p[2] for p in b) for b in pieces]
    order = sorted(range(len(pieces)), key=lambda b: (-used[b], b))
    # From the fullest bin on, gaps are filled with what the emptiest bins held.
    pieces.sort(key=lambda b: -sum(p[2] for p in b))
    full, last, loose = 0, len(pieces) - 1, []
    while full <= last:
        gap = size - sum(p[2] for p in pieces[full])
        while gap and (loose or full < last):
            if not loose:
                loose, last = pieces[last], last - 1
            item, start, length = loose.pop()
            taken = min(gap, length)
            pieces[full].append((item, start + length - taken, taken))
            if taken < length:
                loose.append((item, start, length - taken))
            gap -= taken
        if gap:
            loose = pieces[full]
            break
        full += 1
    sequences = whole + pieces[:full]
    left = sum(p[2] for p in loose)
    for room in (1 << k for k in range(left.bit_length() - 1, -1, -1) if left >> k & 1):
        sequence = []
        while room:
            item, start, length = loose.pop()
            taken = min(room, length)
            sequence.append((item, start + length - taken, taken))
            if taken < length:
                loose.append((item, start, length - taken))
            room -= taken
        sequences.append(sequence)
    return sequences


def _encoded(text: Column, ranks: bytes, end: int | None) -> Column:
    """The ids of each text as 32-bit numbers, `end` after them; one value that Spark need not take apart."""
    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        last = [] if end is None else [end]
        return pa.array([np.array(ids + last, "i4").tobytes() for ids in encode_each(texts, ranks)], pa.binary())
    return encode(text)


def pack_documents(docs: DataFrame, ranks: bytes, text_col: str = "text", size: int = 2048, end: int | None = None,
                   group_tokens: int = 1 << 21) -> DataFrame:
    """One row per piece: the columns of `docs` but the text, and the struct column `piece`.

    piece has start (the document's tokens before it), length, sequence_id,
    offset (its place in the sequence, without gaps from 0), its tokens and the
    document's number of tokens (total).  Texts are encoded by the ranks without
    special tokens, and `end` is appended to every document.  Documents are packed
    in random groups of about `group_tokens` tokens.  Null texts count as empty; an
    empty document without `end` has no piece.  Every row counts as a document of
    its own, repeated ones too.  A column named `piece` is replaced.
    """
    docs = docs.drop(*({"piece"} - {text_col}))
    kept = [c for c in docs.columns if c != text_col]
    # Stored, so that the row numbers that deal out the groups are the same in every retry.
    rows = write_stage(docs.sparkSession, docs.select(
        F.struct(F.monotonically_increasing_id().alias("number"), *[F.col(f"`{c}`").alias(f"c{k}") for k, c in enumerate(kept)]).alias("row"),
        _encoded(F.col(text_col), ranks, end).alias("tokens")).withColumn("bytes", F.length("tokens")), "packing_tokens")
    total = (rows.agg(F.sum("bytes")).first()[0] or 0) // 4
    groups = max(1, -(-total // group_tokens))

    def pack(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        group = group.take(pc.sort_indices(pc.struct_field(group["row"], "number"))).combine_chunks()
        held = group["tokens"].chunk(0)
        ends = np.frombuffer(held.buffers()[1], "i4")[held.offset:held.offset + len(held) + 1].astype("i8") // 4
        totals = np.diff(ends)
        pieces = np.array([(item, start, length, (key[0].as_py() << 32) + k) for k, sequence in enumerate(layout(totals, size))
                           for item, start, length in sequence], "i8").reshape(-1, 4)
        item, start, length, sequence = pieces.T
        before = np.cumsum(length) - length
        first = np.maximum.accumulate(np.where(np.diff(sequence, prepend=-1) != 0, before, 0))
        places = np.repeat(ends[item] + start - before, length) + np.arange(length.sum())
        ids = np.frombuffer(held.buffers()[2] or b"", "i4")[places]
        cut = pa.ListArray.from_arrays(pa.array(np.append(before, length.sum()), pa.int32()), pa.array(ids))
        piece = pa.StructArray.from_arrays(
            [pa.array(start), pa.array(length), pa.array(sequence), pa.array(before - first), cut, pa.array(totals[item])],
            ["start", "length", "sequence_id", "offset", "tokens", "total"])
        return pa.table({"row": group["row"].take(pa.array(item)), "piece": piece})

    schema = T.StructType([rows.schema["row"], T.StructField("piece", T.StructType.fromDDL(_PIECE))])
    group = F.pmod(F.xxhash64("row.number"), F.lit(groups))
    packed = rows.select(group.alias("group"), "row", "tokens").groupBy("group").applyInArrow(pack, schema)
    return packed.select(*(F.col(f"row.c{k}").alias(c) for k, c in enumerate(kept)), "piece")


def ids_crc32(tokens: Column) -> Column:
    """CRC-32 of the ids as little-endian unsigned 32-bit numbers."""
    @F.arrow_udf("long")
    def checksum(rows: pa.Array) -> pa.Array:
        values, ends = np.asarray(rows.values).astype("<u4"), np.asarray(rows.offsets)
        return pa.array([zlib.crc32(values[a:b]) for a, b in zip(ends[:-1], ends[1:])], pa.int64())
    return checksum(tokens)
