"""Byte-level BPE: texts to token ids and back.

A long text is cut into blocks that different tasks pre-tokenise, each reading
some way into the next block.  Where the pre-token boundaries of two
neighbours coincide, both go on alike from there: the text is cut at that
point, and the pieces are encoded apart.  A text whose blocks don't come into
step is encoded whole.  Decoding concatenates the tokens' bytes.
"""

from __future__ import annotations

import base64
import functools
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@functools.lru_cache(maxsize=2)
def _ranks(content: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}


@functools.lru_cache(maxsize=2)
def _encoding(content: bytes) -> tiktoken.Encoding:
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=_ranks(content), special_tokens={})


@functools.lru_cache(maxsize=2)
def _token_bytes(content: bytes) -> tuple[np.ndarray, np.ndarray]:
    """All tokens' bytes in one array, by rank, and where each begins."""
    ranks = _ranks(content)
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    return np.frombuffer(b"".join(tokens), "u1"), np.concatenate([[0], np.cumsum([len(t) for t in tokens])])


def encode_each(texts: pa.Array, ranks: bytes) -> Iterator[list[int]]:
    """The token ids of each text of a batch, null as empty."""
    encoding = _encoding(ranks)
    return (encoding.encode_ordinary(text.as_py() or "") for text in texts)


def encode_column(text: Column, ranks: bytes) -> Column:
    """The token ids of each text, null as empty; `ranks` is the content of a rank file."""
    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        encoding, parts, sizes = _encoding(ranks), [], [0]
        for k in range(len(texts)):
            ids = encoding.encode_ordinary(texts[k].as_py() or "")
            parts.append(np.array(ids, "i4"))
            sizes.append(len(ids))
        values = np.concatenate(parts) if parts else np.zeros(0, "i4")
        return pa.ListArray.from_arrays(pa.array(np.cumsum(sizes), pa.int32()), pa.array(values, pa.int32()))
    return encode(text)


def decode_column(tokens: Column, ranks: bytes) -> Column:
    """The bytes that each row's tokens stand for; null as none."""
    @F.arrow_udf("binary")
    def decode(rows: pa.Array) -> pa.Array:
        data, starts = _token_bytes(ranks)
        out = []
        for k in range(len(rows)):
            ids = np.asarray(rows[k].values) if rows[k].is_valid else np.zeros(0, "i4")
            sizes = starts[ids + 1] - starts[ids]
            shift = np.repeat(starts[ids] - np.cumsum(sizes) + sizes, sizes)
            out.append(data[np.arange(len(shift)) + shift].tobytes())
        return pa.array(out, pa.binary())
    return decode(tokens)


def ids_digest(tokens: Column) -> Column:
    """SHA-256 of the decimal ids joined by spaces, in lower-case hex."""
    @F.arrow_udf("string")
    def digest(rows: pa.Array) -> pa.Array:
        out = []
        for start in range(0, len(rows), 500):
            texts = pc.binary_join(pc.cast(rows.slice(start, 500), pa.list_(pa.string())), " ")
            out += [hashlib.sha256(t.as_buffer() if t.is_valid else b"").hexdigest() for t in texts]
        return pa.array(out, pa.string())
    return digest(tokens)


def _boundaries(block: Column, ahead: Column) -> Column:
    """Where pre-tokens start in the first characters of a block, and in those of the next.

    `ahead` holds the next block's first characters.  Only starts after a
    character that isn't white space count: a piece that ends there is split
    as it is within the whole text.
    """
    @F.arrow_udf("struct<head:array<int>,tail:array<int>>")
    def scan(blocks: pa.Array, nexts: pa.Array) -> pa.Array:
        pattern, rows = regex.compile(PATTERN), []
        for here, there in zip(blocks.to_pylist(), nexts.to_pylist()):
            text = here + (there or "")
            starts = [m.start() for m in pattern.finditer(text) if m.start() and not text[m.start() - 1].isspace()]
            rows.append({"head": starts, "tail": [s - len(here) for s in starts if s >= len(here)]})
        return pa.array(rows, pa.struct([("head", pa.list_(pa.int32())), ("tail", pa.list_(pa.int32()))]))
    return scan(block, ahead)


def _encode_long(texts: DataFrame, ranks: bytes, block: int, overlap: int) -> DataFrame:
    """(key, tokens) of long texts (key, text)."""
    order = Window.partitionBy("key").orderBy("pos")
    blocks = texts.select("key", F.posexplode(F.regexp_extract_all("text", F.lit(f"(?s).{{1,{block}}}+"), F.lit(0))).alias("pos", "here"))
    blocks = blocks.withColumn("ahead", F.lead(F.substring("here", 1, overlap)).over(order)).repartition("key", "pos")
    scans = blocks.withColumn("starts", _boundaries(F.col("here"), F.col("ahead"))).select(
        "key", "pos", "here", "ahead", F.filter("starts.head", lambda s: s < overlap).alias("head"), "starts.tail")
    cuts = scans.withColumn("cut", F.array_min(F.array_intersect("tail", F.lead("head").over(order))))
    cuts = (cuts.withColumn("begin", F.coalesce(F.lag("cut").over(order), F.lit(0)))
            .withColumn("whole", F.max(F.col("ahead").isNotNull() & F.col("cut").isNull()).over(Window.partitionBy("key"))))
    piece = F.when(F.col("whole"), F.col("here")).otherwise(F.concat(
        F.expr("substring(here, begin + 1)"), F.coalesce(F.expr("substring(ahead, 1, cut)"), F.lit(""))))
    pieces = cuts.select("key", F.when(F.col("whole"), 0).otherwise(F.col("pos")).alias("part"), "pos", piece.alias("piece"))
    joined = pieces.groupBy("key", "part").agg(F.array_join(F.transform(
        F.array_sort(F.collect_list(F.struct("pos", "piece"))), lambda p: p["piece"]), "").alias("piece"))
    encoded = joined.withColumn("tokens", encode_column(F.col("piece"), ranks))
    return encoded.groupBy("key").agg(F.flatten(F.transform(
        F.array_sort(F.collect_list(F.struct("part", "tokens"))), lambda p: p["tokens"])).alias("tokens"))


def encode_texts(docs: DataFrame, ranks: bytes, text_col: str = "text", block: int = 1 << 16,
                 overlap: int = 1 << 10) -> DataFrame:
    """`docs` with the column `tokens` (array<int>) added, a clashing one replaced.

    `ranks` is the content of a rank file.  Each match of PATTERN is encoded
    separately, without special tokens.  Null and empty texts have no tokens.
    Texts of more than `block` characters are encoded in pieces.
    """
    docs = docs.drop("tokens")
    long = F.coalesce(F.length(text_col) > block, F.lit(False))
    short = docs.where(~long).withColumn("tokens", encode_column(F.col(text_col), ranks))
    keyed = docs.where(long).withColumn("_key", F.sha2(text_col, 256))
    texts = keyed.select(F.col("_key").alias("key"), F.col(text_col).alias("text")).dropDuplicates(["key"])
    tokens = _encode_long(texts, ranks, block, overlap)
    return short.union(keyed.join(tokens, keyed["_key"] == tokens["key"]).select(*docs.columns, "tokens"))
