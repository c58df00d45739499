"""Texts kept as seekable compressed frames, and their rearrangement for filling in the middle.

A text is stored as independent zstandard frames beside the number of code
points up to each frame's end.  Any part of it is then read by decompressing
only the frames that the part touches.  Rearranging a text decompresses the one
or two frames that are cut; all others change places as they are.  Digests read
the frames in order, so no text is held whole once it is stored.
"""

from __future__ import annotations

import bisect
import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FRAME_UNITS = 1 << 16
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
_ROW = pa.struct([("units", pa.int64()), ("form", pa.string()), ("prefix_units", pa.int64()), ("middle_units", pa.int64()),
                  ("frames", pa.list_(pa.binary())), ("ends", pa.list_(pa.int64()))])
_DDL = "struct<units:long,form:string,prefix_units:long,middle_units:long,frames:array<binary>,ends:array<long>>"


@dataclass
class Frames:
    """A text as compressed frames; `ends` counts the code points up to the end of each."""

    data: list[bytes] = field(default_factory=list)
    ends: list[int] = field(default_factory=list)

    @classmethod
    def of(cls, text: str, size: int = FRAME_UNITS) -> Frames:
        out, pack = cls(), zstandard.ZstdCompressor(level=1).compress
        for start in range(0, len(text), size):
            out.add(pack(text[start:start + size].encode()), min(size, len(text) - start))
        return out

    def __len__(self) -> int:
        return self.ends[-1] if self.ends else 0

    def add(self, data: bytes, units: int) -> None:
        self.data.append(data)
        self.ends.append(len(self) + units)

    def _touched(self, start: int, end: int) -> Iterator[tuple[int, int, int]]:
        """(frame, first and last code point in it) of each frame that the part touches."""
        k = bisect.bisect_right(self.ends, start)
        while start < end:
            before = self.ends[k - 1] if k else 0
            stop = min(end, self.ends[k])
            yield k, start - before, stop - before
            start, k = stop, k + 1

    def _units(self, k: int) -> int:
        return self.ends[k] - (self.ends[k - 1] if k else 0)

    def read(self, start: int = 0, end: int | None = None) -> Iterator[bytes]:
        """The part's UTF-8 bytes, frame by frame."""
        unpack = zstandard.ZstdDecompressor().decompress
        for k, a, b in self._touched(start, len(self) if end is None else end):
            whole = unpack(self.data[k])
            yield whole if (a, b) == (0, self._units(k)) else whole.decode()[a:b].encode()

    def part(self, start: int, end: int) -> Frames:
        """A part of the text; frames that it holds whole are taken over as they are."""
        out, pack, unpack = Frames(), zstandard.ZstdCompressor(level=1).compress, zstandard.ZstdDecompressor().decompress
        for k, a, b in self._touched(start, end):
            whole = (a, b) == (0, self._units(k))
            out.add(self.data[k] if whole else pack(unpack(self.data[k]).decode()[a:b].encode()), b - a)
        return out

    def find(self, mark: str, start: int = 0) -> int:
        """The place of the first `mark` from `start` on, or -1; it may lie across frames."""
        place, tail = start, ""
        for data in self.read(start):
            text = tail + data.decode()
            found = text.find(mark)
            if found >= 0:
                return place + found
            tail = text[max(0, len(text) - len(mark) + 1):]
            place += len(text) - len(tail)
        return -1

    def sha256(self, *parts: tuple[int, int]) -> str:
        """The digest of the parts one after another, of the whole text by default."""
        digest = hashlib.sha256()
        for start, end in parts or ((0, len(self)),):
            for data in self.read(start, end):
                digest.update(data)
        return digest.hexdigest()


def joined(*parts: Frames | str) -> Frames:
    """Texts one after another; strings become frames of their own."""
    out = Frames()
    for part in parts:
        part = Frames.of(part) if isinstance(part, str) else part
        for k, data in enumerate(part.data):
            out.add(data, part._units(k))
    return out


def rearranged(text: Frames, form: str, a: int, b: int) -> Frames:
    """The text with its middle, code points a to b, moved to the end."""
    prefix, middle, suffix = text.part(0, a), text.part(a, b), text.part(b, len(text))
    if form == "psm":
        return joined(PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle)
    if form == "spm":
        return joined(SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle)
    return text


def original_parts(output: Frames, form: str) -> list[tuple[int, int]]:
    """Where an output holds the parts of its text, in the text's order."""
    if form == "plain":
        return [(0, len(output))]
    marks = (PREFIX, SUFFIX, MIDDLE) if form == "psm" else (SUFFIX, PREFIX, MIDDLE)
    second = output.find(marks[1], len(marks[0]))
    third = output.find(marks[2], second + len(marks[1]))
    one, two, middle = (len(marks[0]), second), (second + len(marks[1]), third), (third + len(marks[2]), len(output))
    return [one, middle, two] if form == "psm" else [two, middle, one]


def _choices(seed: bytes) -> list[int]:
    digest = hashlib.sha256(seed).hexdigest()
    return [int(digest[k:k + 8], 16) for k in range(0, 32, 8)]


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 1, moved: int = 90,
                   suffix_first: int = 20) -> DataFrame:
    """`docs` with the struct column `fim` in place of the text (a clashing column is replaced).

    fim has the text's code points (units), the form, the code points of prefix
    and middle, and the new text as frames with their cumulative code points
    (ends).  `moved` per cent of the texts get their middle moved to the end, of
    these `suffix_first` per cent with the suffix before the prefix (spm), the
    others as psm.  The cuts fall evenly over the text.  All choices follow from
    the seed and the row's id, a null id counting as `null`, so repeated rows are
    treated alike.  A text that is null, empty or holds a mark itself stays plain,
    with null lengths of prefix and middle.
    """
    @F.arrow_udf(_DDL)
    def transform(ids: pa.Array, texts: pa.Array) -> pa.Array:
        rows = []
        for k in range(len(texts)):
            text = texts[k].as_py() or ""
            first, second, share, order = _choices(f"{seed}:{ids[k].as_py() or 'null'}".encode())
            n, frames = len(text), Frames.of(text)
            a, b = sorted((first % (n + 1), second % (n + 1)))
            plain = not text or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)) or share % 100 >= moved
            form = "plain" if plain else "spm" if order % 100 < suffix_first else "psm"
            out = rearranged(frames, form, a, b)
            rows.append({"units": n, "form": form, "prefix_units": None if plain else a, "middle_units": None if plain else b - a,
                         "frames": out.data, "ends": out.ends})
        return pa.array(rows, _ROW)
    moved_texts = transform(F.col(id_col).cast("string"), F.col(text_col))
    out = docs.withColumn("fim", moved_texts)
    return out if text_col == "fim" else out.drop(text_col)


def _per_text(fim: Column, value) -> Column:
    @F.arrow_udf("string")
    def each(forms: pa.Array, frames: pa.Array, ends: pa.Array) -> pa.Array:
        return pa.array([value(forms[k].as_py(), Frames(frames[k].as_py(), ends[k].as_py()))
                         for k in range(len(forms))], pa.string())
    return each(fim["form"], fim["frames"], fim["ends"])


def output_text(fim: Column) -> Column:
    """The rearranged text."""
    return _per_text(fim, lambda form, text: b"".join(text.read()).decode())


def restored_text(fim: Column) -> Column:
    """The original text, put together again from the rearranged one and its form."""
    return _per_text(fim, lambda form, text: b"".join(
        data for part in original_parts(text, form) for data in text.read(*part)).decode())


def output_digest(fim: Column) -> Column:
    """SHA-256 of the rearranged text."""
    return _per_text(fim, lambda form, text: text.sha256())


def restored_digest(fim: Column) -> Column:
    """SHA-256 of the original text, read from the rearranged one and its form."""
    return _per_text(fim, lambda form, text: text.sha256(*original_parts(text, form)))
