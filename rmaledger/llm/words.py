"""Words and word shingles of whole Arrow batches, without a Python loop per word.

A word is a run of characters other than ASCII white space; A-Z count as a-z.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

_MIX = np.array([0x9E3779B97F4A7C15], "u8")
_FOLD = np.uint64(0x100000001B3)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def word_lists(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of a batch in order, and the offsets of each text's words.

    Null and empty texts have no words.
    """
    lists = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    words = lists.flatten()
    real = pc.not_equal(words, "")
    ends = np.concatenate([[0], np.cumsum(real.to_numpy(zero_copy_only=False))])
    starts = np.asarray(lists.offsets) - lists.offsets[0].as_py()
    return words.filter(real), ends[starts]


def hashed_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each word of a batch, and the offsets of each text's words."""
    words, offsets = word_lists(texts)
    coded = words.dictionary_encode()
    vocabulary = coded.dictionary.to_numpy(zero_copy_only=False)
    hashes = pd.util.hash_array(vocabulary, categorize=False) if len(vocabulary) else np.zeros(0, "u8")
    return hashes[coded.indices.to_numpy()], offsets


def shingle_sets(texts: pa.Array, width: int = 5) -> list[np.ndarray]:
    """Each text's distinct `width`-word shingles as sorted 64-bit hashes.

    A text with fewer words has its whole sequence as its one shingle; a text
    without words has none.
    """
    hashes, offsets = hashed_words(texts)
    rolled = np.zeros(max(0, len(hashes) - width + 1), "u8")
    for k in range(width):
        rolled = rolled * _FOLD + hashes[k:k + len(rolled)]
    rolled = mix(rolled)
    out = []
    for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        if b - a >= width:
            out.append(np.unique(rolled[a:b - width + 1]))
        elif b > a:
            whole = _MIX[:1] * np.uint64(b - a)
            for k in range(a, b):
                whole = whole * _FOLD + hashes[k:k + 1]
            out.append(mix(whole))
        else:
            out.append(np.zeros(0, "u8"))
    return out
