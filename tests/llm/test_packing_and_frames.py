"""Packing, texts in compressed frames, and hard negatives, against plain versions of the same."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
import pytest

from rmaledger.llm.frames import Frames, fill_in_middle, output_digest, output_text, restored_digest, restored_text
from rmaledger.llm.negatives import hard_negatives
from rmaledger.llm.packing import first_fit_decreasing, ids_crc32, layout, pack_documents
from rmaledger.llm.queries import rank_file
from rmaledger.llm.tokens import encode_each


def test_first_fit_decreasing_equals_a_plain_scan():
    rng = np.random.default_rng(1)
    for n in (0, 1, 7, 200):
        lengths, bins, room = rng.integers(1, 65, n), [], []
        for item in sorted(range(n), key=lambda k: -lengths[k]):
            place = next((b for b, free in enumerate(room) if free >= lengths[item]), len(bins))
            if place == len(bins):
                bins.append([])
                room.append(64)
            bins[place].append(item)
            room[place] -= lengths[item]
        assert first_fit_decreasing(lengths, 64) == bins


@pytest.mark.parametrize("lengths", [[], [0, 0], [5], [64], [65, 1, 0, 200], [33] * 50, list(range(150))])
def test_a_layout_holds_every_token_once_and_needs_no_padding(lengths):
    sequences = layout(np.array(lengths, "i8"), 64)
    seen = sorted((item, start + k) for s in sequences for item, start, length in s for k in range(length))
    assert seen == [(item, k) for item, n in enumerate(lengths) for k in range(n)]
    sizes = [sum(p[2] for p in s) for s in sequences]
    short = [n for n in sizes if n < 64]
    assert all(n <= 64 and n & (n - 1) == 0 for n in sizes) and len(set(short)) == len(short)


def test_packed_documents_can_be_read_back(spark):
    texts = ["a few words", None, "", "one long text, " * 40, "x"]
    docs = [(1, texts[0], "x"), (1, texts[0], "x"), (2, None, "y"), (None, texts[3], None), (3, "", "z"), (4, texts[4], "z")]
    frame = spark.createDataFrame(docs, "doc_id long, text string, piece string")
    ranks = rank_file()
    expected = dict(zip(texts, ([*ids, 99] for ids in encode_each(pa.array(texts, pa.string()), ranks))))
    pieces = pack_documents(frame, ranks, size=16, end=99, group_tokens=40).collect()
    sequences: dict[int, list] = {}
    for row in pieces:
        assert len(row.piece.tokens) == row.piece.length
        sequences.setdefault(row.piece.sequence_id, []).append(row.piece)
    for parts in sequences.values():
        parts.sort(key=lambda p: p.offset)
        assert [p.offset for p in parts] == [sum(q.length for q in parts[:k]) for k in range(len(parts))]
        assert sum(p.length for p in parts) in (1, 2, 4, 8, 16)
    for doc_id, text in ((2, None), (None, texts[3]), (3, ""), (4, "x")):
        own = sorted((r.piece.start, r.piece.tokens) for r in pieces if r.doc_id == doc_id)
        assert [t for _, tokens in own for t in tokens] == expected[text]
        assert all(r.piece.total == len(expected[text]) for r in pieces if r.doc_id == doc_id)
    assert sum(r.piece.length for r in pieces if r.doc_id == 1) == 2 * len(expected[texts[0]])
    empty = pack_documents(frame.limit(0), ranks, size=16)
    assert empty.columns == ["doc_id", "piece"] and empty.count() == 0


def test_the_checksum_is_that_of_little_endian_numbers(spark):
    import zlib
    rows = spark.createDataFrame([([1, 50255],), ([],)], "t array<int>")
    expected = [zlib.crc32(bytes([1, 0, 0, 0, 0x4F, 0xC4, 0, 0])), 0]
    assert [r[0] for r in rows.select(ids_crc32(rows["t"])).collect()] == expected


def test_any_part_of_a_framed_text_can_be_read():
    text = "aé😀\n" * 30 + "<S>" + "z" * 5
    frames = Frames.of(text, size=7)
    for a in range(0, len(text), 5):
        for b in range(a, len(text) + 1, 9):
            assert b"".join(frames.read(a, b)).decode() == text[a:b]
            assert b"".join(frames.part(a, b).read()).decode() == text[a:b]
    assert frames.find("<S>") == text.find("<S>") and frames.find("<M>") == -1
    whole = frames.part(7, 14)
    assert whole.data == frames.data[1:2]  # taken over without packing it again


def _plain(doc_id, text):
    """The form and the new text by slices of one string."""
    digest = hashlib.sha256(f"1:{'null' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[k:k + 8], 16) for k in range(0, 32, 8)]
    a, b = sorted((h[0] % (len(text) + 1), h[1] % (len(text) + 1)))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return "plain", text
    if h[3] % 100 < 20:
        return "spm", f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return "psm", f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


def test_middles_move_to_the_end_and_back(spark):
    # Made-up texts with marks, parts of marks, characters of several bytes and more than one frame.
    texts = ["", None, "x", "<", "<<", "S><S", "has <M> itself", "é😀" * 40_000, "a b\r\n\u0000c" * 9]
    rows = [(k, texts[k % len(texts)], "kept") for k in range(180)] + [(None, "no id", "kept"), (5, "S><S", "kept")]
    docs = fill_in_middle(spark.createDataFrame(rows, "doc_id long, text string, fim string"))
    assert docs.columns == ["doc_id", "fim"]
    found = docs.select("doc_id", "fim.form", "fim.units", output_text(docs["fim"]).alias("out"), restored_text(docs["fim"]).alias("back"),
                        output_digest(docs["fim"]).alias("out_digest"), restored_digest(docs["fim"]).alias("digest")).collect()
    for (doc_id, text, _), row in zip(rows, found):
        text = text or ""
        assert (row.form, row.out) == _plain(doc_id, text) and row.back == text and row.units == len(text)
        assert row.out_digest == hashlib.sha256(row.out.encode()).hexdigest()
        assert row.digest == hashlib.sha256(text.encode()).hexdigest()
    assert {r.form for r in found} == {"plain", "psm", "spm"}


def _mined(rows, is_anchor):
    """Hard negatives by comparing every anchor with every row."""
    held = {i: (label, [math.floor(256 * x) for x in v]) for i, v, label in rows
            if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for a in filter(is_anchor, held):
        scored = sorted((-sum(x * y for x, y in zip(held[a][1], v)), i, label) for i, (label, v) in held.items())
        for p, positive, _ in [s for s in scored if s[2] == held[a][0] and s[1] != a][:5]:
            fit = [s for s in scored if s[2] != held[a][0] and -50 * p <= -100 * s[0] <= -95 * p]
            out |= {(a, positive, k + 1, i, -p, -score) for k, (score, i, _) in enumerate(fit[:3])}
    return out


@pytest.mark.parametrize("wide", [3, 24])
def test_hard_negatives_equal_a_comparison_of_all_rows(spark, wide):
    rng = np.random.default_rng(wide)
    centres = rng.normal(size=(4, wide))
    rows = [(k, [float(x) for x in (centres[k % 4] + rng.normal(size=wide)).astype("f4")], int(rng.integers(0, 5))) for k in range(900)]
    rows += [(1000 + k, rows[0][1], k % 3) for k in range(300)]  # one frequent vector
    rows += [(None, rows[0][1], 1), (2000, None, 1), (2001, rows[1][1], None), (2002, [float("nan")] * wide, 1),
             (2003, [None] * wide, 1), (2004, [float("inf")] * wide, 2), (2005, [], 3), (2010, [0.0] * wide, 3)]
    frame = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, label int, id string")
    found = hard_negatives(frame, frame["vec_id"] % 10 == 0, tile_rows=400, block_rows=50)
    assert {tuple(r) for r in found.collect()} == _mined(rows, lambda i: i % 10 == 0)
    again = hard_negatives(frame.union(frame.where("vec_id < 50")), frame["vec_id"] % 10 == 0)
    assert {tuple(r) for r in again.collect()} == {tuple(r) for r in found.collect()} and again.count() == found.count()


def test_no_vectors_no_negatives(spark):
    frame = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert hard_negatives(frame, frame["vec_id"] % 10 == 0).count() == 0
