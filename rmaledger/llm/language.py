"""Languages of mixed texts, span by span.

Every word gets a score for each language from the character trigrams that a
model has counted; scripts that a language doesn't use rule it out first.  A
Viterbi pass then labels the words, at a price for each switch of language,
so that a few odd words don't break a span.
"""

from __future__ import annotations

import bisect
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .sequences import Sequences, blocks

# First code points of script ranges, and the script from there on.
SCRIPTS = [(0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"), (0x0590, "hebrew"),
           (0x0600, "arabic"), (0x0900, "indic"), (0x0E00, "thai"), (0x0E80, "other"), (0x10A0, "georgian"),
           (0x1100, "hangul"), (0x1200, "other"), (0x1E00, "latin"), (0x1F00, "greek"), (0x2000, "other"),
           (0x3040, "kana"), (0x3100, "other"), (0x3400, "han"), (0xA000, "other"), (0xAC00, "hangul"), (0xD7B0, "other")]
_FIRST = [first for first, _ in SCRIPTS]
_NAMES = sorted({name for _, name in SCRIPTS})
_CODE = [_NAMES.index(name) for _, name in SCRIPTS]


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # log probability of a hashed trigram in each language, above the mean of all
    scripts: np.ndarray  # [script, language]: whether the language uses the script


def _letter_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct lower-case words of a batch, the words' indices in them, and each text's offsets."""
    plain = pc.replace_substring_regex(pc.utf8_lower(pc.fill_null(texts, "")), r"[^\pL]+", " ")
    lists = pc.ascii_split_whitespace(pc.utf8_trim(plain, " "))
    words = lists.flatten()
    real = pc.not_equal(words, "")
    ends = np.concatenate([[0], np.cumsum(real.to_numpy(zero_copy_only=False))])
    offsets = ends[np.asarray(lists.offsets) - lists.offsets[0].as_py()]
    coded = words.filter(real).dictionary_encode()
    return coded.dictionary, coded.indices.to_numpy(), offsets


def _trigrams(words: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashed byte trigrams of all words, their ends marked by spaces, and where each word's begin."""
    joined = np.frombuffer((" " + " ".join(words.to_pylist()) + " ").encode(), "u1").astype("u4")
    codes = ((joined[:-2] * 65599 + joined[1:-1]) * 65599 + joined[2:]) * np.uint32(2654435761) >> np.uint32(8)
    inside = joined[1:-1] != 32
    starts = np.flatnonzero(inside & (joined[:-2] == 32))
    return (codes % buckets)[inside], (np.cumsum(inside) - inside)[starts]


def _word_scripts(words: pa.Array) -> np.ndarray:
    return np.array([_CODE[bisect.bisect(_FIRST, ord(w[0])) - 1] for w in words.to_pylist()], "i8")


def train_languages(texts: DataFrame, text_col: str = "text", lang_col: str = "lang", sample: int = 20_000,
                    buckets: int = 1 << 15, rare_script: float = 0.01) -> LanguageModel:
    """Count trigrams and scripts per language over about `sample` of the labelled rows.

    Rows with a null text or language are left out.  The model's size is
    bounded by `buckets` times the number of languages."""
    known = texts.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna()
    rate = min(1.0, sample / max(1, known.count()))
    some = known.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < int(rate * (1 << 20)) + 1)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in pc.unique(batch.column("lang")):
                own = batch.filter(pc.equal(batch.column("lang"), lang))
                words, index, _ = _letter_words(own.column("text"))
                if not len(words):
                    continue
                times = np.bincount(index, minlength=len(words))
                codes, starts = _trigrams(words, buckets)
                sums = np.bincount(codes, np.repeat(times, np.diff(np.append(starts, len(codes)))), buckets)
                scripts = np.bincount(_word_scripts(words), times, len(_NAMES))
                values = np.concatenate([scripts, sums])
                used = np.flatnonzero(values)
                yield pa.RecordBatch.from_arrays([pa.array([lang.as_py()] * len(used), pa.string()), pa.array(used),
                                                  pa.array(values[used])], ["lang", "feature", "n"])

    rows = some.mapInArrow(count, "lang string, feature long, n double").groupBy("lang", "feature").agg(F.sum("n").alias("n"))
    found = rows.toPandas()
    languages = sorted(found["lang"].unique())
    counts = np.zeros((len(_NAMES) + buckets, len(languages)))
    counts[found["feature"], [languages.index(x) for x in found["lang"]]] = found["n"]
    scripts, sums = counts[:len(_NAMES)], counts[len(_NAMES):]
    logs = np.log((sums + 0.5) / (sums.sum(axis=0) + 0.5 * buckets)) if languages else sums
    uses = scripts >= rare_script * np.maximum(1, scripts.sum(axis=0))
    return LanguageModel(languages, logs - logs.mean(axis=1, keepdims=True) if languages else logs, uses)


def _label_words(scores: np.ndarray, index: np.ndarray, offsets: np.ndarray, price: float, block: int = 1024) -> np.ndarray:
    """The language of every word on the best path through each whole text.

    Blocks of a text are worked through side by side.  A block is repeated
    while what enters it from its neighbour changes, so the path is that of
    one pass over the text."""
    starts, sizes, joined = blocks(offsets, block)
    best_before, stayed = np.zeros(len(index), "i2"), np.zeros((len(index), scores.shape[1]), bool)
    enter = np.zeros((len(starts), scores.shape[1]))
    leave, todo = np.zeros_like(enter), np.arange(len(starts))
    while len(todo):
        runs = Sequences(starts[todo], sizes[todo])
        value = enter[todo][runs.order]
        for n, at in runs.forward():
            own = value[:n]
            top = own.argmax(axis=1)
            switch = own[np.arange(n), top][:, None] - price
            best_before[at], stayed[at] = top, own >= switch
            value[:n] = np.maximum(own, switch) + scores[index[at]]
        leave[todo[runs.order]] = value - value.max(axis=1, keepdims=True)
        now = np.concatenate([np.zeros_like(leave[:1]), leave[:-1]]) * joined[:, None]
        todo = np.flatnonzero(np.abs(now - enter).max(axis=1) > 1e-9)
        enter[todo] = now[todo]
    label, last, todo = np.zeros(len(index), "i2"), leave.argmax(axis=1), np.arange(len(starts))
    while len(todo):
        runs = Sequences(starts[todo], sizes[todo])
        chosen = last[todo][runs.order]
        for n, at, _ in runs.backward():
            own = chosen[:n]
            label[at] = own
            chosen[:n] = np.where(stayed[at, own], own, best_before[at])
        done = todo[runs.order]
        before, chosen = done[joined[done]] - 1, chosen[joined[done]]
        todo = before[last[before] != chosen]
        last[before] = chosen
    return label


def label_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text", price: float = 12.0) -> DataFrame:
    """`docs` with the struct column `language` (lang, score, spans) added, a clashing one replaced.

    lang is the language with the most letters, score its share of them; spans
    are runs of words of one language, words being runs of letters.  A text
    that is null or has no letter is `und` with score 0 and no spans.
    """
    names = np.array([*model.languages, "und"], object)
    weights, scripts = model.weights, model.scripts

    @F.arrow_udf("struct<lang:string,score:double,spans:array<struct<lang:string,words:int>>>")
    def label(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            rows = []
            for first in range(0, len(texts), 4000):
                words, index, offsets = _letter_words(texts.slice(first, 4000))
                if not len(words) or not model.languages:
                    rows += [{"lang": "und", "score": 0.0, "spans": []}] * (len(offsets) - 1)
                    continue
                codes, starts = _trigrams(words, len(weights))
                allowed = scripts[_word_scripts(words)]
                scores = np.add.reduceat(weights[codes], starts) - 50.0 * (~allowed & allowed.any(axis=1, keepdims=True))
                found = _label_words(scores, index, offsets, price)
                letters = pc.utf8_length(words).to_numpy()[index]
                edges = np.flatnonzero(np.diff(found)) + 1
                for a, b in zip(offsets[:-1], offsets[1:]):
                    if a == b:
                        rows.append({"lang": "und", "score": 0.0, "spans": []})
                        continue
                    sums = np.bincount(found[a:b], letters[a:b])
                    cuts = [a, *edges[np.searchsorted(edges, a, "right"):np.searchsorted(edges, b)], b]
                    rows.append({"lang": names[sums.argmax()], "score": float(sums.max() / sums.sum()), "spans": [
                        {"lang": names[found[x]], "words": int(y - x)} for x, y in zip(cuts[:-1], cuts[1:])]})
            yield pa.array(rows, pa.struct([("lang", pa.string()), ("score", pa.float64()), ("spans", pa.list_(
                pa.struct([("lang", pa.string()), ("words", pa.int32())])))]))

    return docs.withColumn("language", label(F.col(text_col)))
