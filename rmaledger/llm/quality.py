"""Document quality from a conditional random field over lines.

The field labels every line good or bad from features of the line and its
neighbours; forward-backward gives each line's probability, and their mean,
weighted by the lines' lengths, is calibrated to the document's quality.
Labels exist for documents only, so a line learns from its document's label.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .pieces import pieces
from .sequences import Sequences, blocks
from .words import word_lists

# Classes of bytes: 1 A-Z, 2 digits, 3 white space, 4 full stop and comma, 5 other ASCII signs, 0 the rest.
_CLASS = np.array([1 if 65 <= c <= 90 else 2 if 48 <= c <= 57 else 3 if c == 32 or 9 <= c <= 13 else 4 if c in b".,"
                   else 5 if c < 128 and not 97 <= c <= 122 else 0 for c in range(256)], "u1")


def line_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of all lines of a batch, each text's offsets in them, and the lines' lengths.

    A null or empty text is one empty line."""
    lists = pc.split_pattern(pc.fill_null(texts, ""), "\n")
    lines = lists.flatten()
    offsets = np.asarray(lists.offsets).astype("i8")
    data = np.frombuffer(lines.buffers()[2] or b"", "u1")
    ends = np.frombuffer(lines.buffers()[1], "i4")[lines.offset:lines.offset + len(lines) + 1]
    kinds = _CLASS[data[ends[0]:ends[-1]]]
    counts = [np.diff(np.concatenate([[0], np.cumsum(kinds == k, dtype="i4")])[ends - ends[0]]) for k in range(1, 6)]
    length = np.diff(ends)
    words, starts = word_lists(lines)
    codes = words.dictionary_encode().indices.to_numpy()
    twice = np.concatenate([[0], np.cumsum(codes[1:] == codes[:-1]), [0]])[:len(codes) + 1]
    repeats = twice[np.maximum(starts[1:] - 1, starts[:-1])] - twice[starts[:-1]] if len(codes) else np.zeros(len(lines))
    n_words = np.diff(starts)
    share = np.stack([counts[0], counts[1], counts[4]], axis=1) / np.maximum(1, length)[:, None]
    per_word = np.stack([counts[3], counts[4], repeats], axis=1) / np.maximum(1, n_words)[:, None]
    own = np.concatenate([share, per_word, share > 0.1, per_word > 0.5, np.log1p(length)[:, None] / 5,
                          (length < 20)[:, None], (length / np.maximum(1, n_words))[:, None] / 10], axis=1)
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    before[offsets[:-1]], after[offsets[1:] - 1] = 0, 0
    return np.concatenate([np.ones((len(own), 1)), own, before, after], axis=1), offsets, length


@dataclass(frozen=True)
class LineField:
    weights: np.ndarray
    moves: np.ndarray  # log weight of moving between bad (0) and good (1)
    slope: float
    shift: float


def _carried(scores: np.ndarray, moves: np.ndarray, offsets: np.ndarray, block: int = 512) -> np.ndarray:
    """The log odds that each line is good, given the lines of its text up to it.

    Blocks of a text are worked through side by side.  A block is repeated
    while what enters it changes, so the result is that of one pass."""
    def move(odds: np.ndarray) -> np.ndarray:
        return np.logaddexp(moves[0, 1], moves[1, 1] + odds) - np.logaddexp(moves[0, 0], moves[1, 0] + odds)

    starts, sizes, joined = blocks(offsets, block)
    odds, enter, todo = np.zeros(len(scores)), np.zeros(len(starts)), np.arange(len(starts))
    while len(todo):
        runs = Sequences(starts[todo], sizes[todo])
        moved = enter[todo][runs.order]
        for n, at in runs.forward():
            odds[at] = scores[at] + moved[:n]
            moved = move(odds[at])
        now = np.where(joined, move(odds[starts - 1]), 0.0)
        todo = np.flatnonzero(np.abs(now - enter) > 1e-9)
        enter[todo] = now[todo]
    return odds


def _marginals(scores: np.ndarray, moves: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The probability that each line is good, and the expected number of each move."""
    ahead = _carried(scores, moves, offsets)
    behind = _carried(scores[::-1], moves.T, len(scores) - offsets[::-1])[::-1]
    inner = np.ones(len(scores), bool)
    inner[offsets[1:] - 1] = False
    here = np.flatnonzero(inner)
    x, y = ahead[here], behind[here + 1]
    joint = np.stack([np.full(len(here), moves[0, 0]), moves[0, 1] + y, moves[1, 0] + x, moves[1, 1] + x + y])
    joint = np.exp(joint - joint.max(axis=0))
    return (1 / (1 + np.exp(-np.clip(ahead + behind - scores, -50, 50))),
            (joint / joint.sum(axis=0)).sum(axis=1).reshape(2, 2))


def _document_scores(features: np.ndarray, offsets: np.ndarray, length: np.ndarray, field: LineField) -> np.ndarray:
    scores = features @ field.weights
    good, _ = _marginals(scores, field.moves, offsets)
    weight = length + 1.0
    mean = np.add.reduceat(good * weight, offsets[:-1]) / np.add.reduceat(weight, offsets[:-1])
    mean = np.clip(mean, 1e-6, 1 - 1e-6)
    return 1 / (1 + np.exp(-(field.slope * np.log(mean / (1 - mean)) + field.shift)))


def train_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality", sample: int = 4000, longest: int = 1 << 17, rounds: int = 150) -> LineField:
    """Fit the field on about `sample` labelled documents of at most `longest` characters.

    Rows of `labels` with a null id or label are left out.  Without any labelled
    document every text scores 0.5."""
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).dropna()
    rate = min(1.0, sample / max(1, known.count()))
    chosen = F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < int(rate * (1 << 20)) + 1
    rows = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where(chosen & (F.length("text") <= longest))
            .join(known.where(chosen), "id").orderBy("id").select("text", "label").toArrow().combine_chunks())
    if not rows.num_rows:
        return LineField(np.zeros(line_features(pa.array([""]))[0].shape[1]), np.zeros((2, 2)), 1.0, 0.0)
    features, offsets, length = line_features(rows["text"].combine_chunks())
    labels_of = rows["label"].to_numpy().astype(float)
    sizes = np.diff(offsets)
    target = np.repeat(labels_of, sizes)
    pairs = np.array([[((1 - labels_of) * (sizes - 1)).sum(), 0], [0, (labels_of * (sizes - 1)).sum()]])
    values = np.zeros(features.shape[1] + 4)
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, rounds + 1):  # Adam on the penalised likelihood
        good, expected = _marginals(features @ values[:-4], values[-4:].reshape(2, 2), offsets)
        slope = np.concatenate([(target - good) @ features, (pairs - expected).ravel()]) / len(target) - 1e-3 * values
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        values += 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    field = LineField(values[:-4], values[-4:].reshape(2, 2), 1.0, 0.0)
    raw = _document_scores(features, offsets, length, field)
    odds = np.log(np.clip(raw, 1e-6, 1 - 1e-6) / (1 - np.clip(raw, 1e-6, 1 - 1e-6)))
    inputs, fit = np.stack([odds, np.ones_like(odds)], axis=1), np.array([1.0, 0.0])
    for _ in range(25):  # Newton steps of a logistic regression
        p = 1 / (1 + np.exp(-np.clip(inputs @ fit, -30, 30)))
        curve = (inputs * (p * (1 - p))[:, None]).T @ inputs + 1e-2 * np.eye(2)
        fit += np.clip(np.linalg.solve(curve, inputs.T @ (labels_of - p) - 1e-2 * fit), -1, 1)
    return LineField(field.weights, field.moves, float(max(fit[0], 1e-3)), float(fit[1]))


def score_quality(docs: DataFrame, field: LineField, text_col: str = "text") -> DataFrame:
    """`docs` with `quality_score` (0 to 1, higher is better) added, a clashing column replaced.

    Null and empty texts are scored as one empty line."""
    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = [_document_scores(*line_features(part), field) for part in pieces([texts], 200)]
            yield pa.array(np.concatenate(parts) if parts else np.zeros(0), pa.float64())
    return docs.withColumn("quality_score", score(F.col(text_col)))
