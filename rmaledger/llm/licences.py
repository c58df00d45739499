"""Licences that a text names: notice phrases and identifier tags.

An Aho-Corasick automaton runs once over each text's words and finds all
phrases, those that tell of an identifier tag included.  The expression after
a tag, such as `(MIT OR Apache-2.0) AND GPL-2.0-only WITH Classpath-exception-2.0`,
is put into postfix order by a shunting yard and then evaluated.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Notice phrases, as lower-case words, and the label that each stands for.
NOTICES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}
# Further phrases; their places aren't counted.
MORE_NOTICES = {
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "mozilla public license": "mpl",
    "bsd license": "bsd",
    "isc license": "isc",
    "creative commons": "cc",
    "cc by": "cc",
    "the unlicense": "unlicense",
    "mit licence": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "apache licence": "apache",
    "general public licence": "gpl",
    "redistribution and use in source and binary forms": "bsd",
    "permission to use copy modify and or distribute this software for any purpose": "isc",
    "eclipse public license": "epl",
    "european union public licence": "eupl",
    "common development and distribution license": "cddl",
    "boost software license": "bsl",
    "artistic license": "artistic",
    "sil open font license": "ofl",
    "zlib license": "zlib",
}
# Identifiers that are complete as they are, and first parts of those that a version or variant follows.
SINGLE = frozenset(["0bsd", "beerware", "curl", "gpl", "icu", "isc", "lgpl", "libpng", "mit", "ncsa", "ntp", "openssl", "postgresql",
                    "ruby", "sleepycat", "unlicense", "vim", "wtfpl", "x11", "xnet", "zlib"])
VERSIONED = frozenset(["afl", "agpl", "apache", "apsl", "artistic", "blueoak", "bsd", "bsl", "cc", "cc0", "cddl", "cecill", "cpl", "ecl",
                       "efl", "epl", "eupl", "gfdl", "gpl", "lgpl", "licenseref", "lppl", "mit", "mpl", "ms", "mulanpsl", "ofl", "osl",
                       "php", "psf", "python", "upl", "w3c", "zpl"])
# Labels of licences that allow use in closed products.
PERMISSIVE = frozenset(["mit", "apache", "bsd", "isc", "unlicense", "cc0", "zlib", "0bsd"])
TAG = "spdx license identifier"
# An expression ends with its line, or before the next tag.
_TAG = re.compile(r"(?i)spdx-license-identifier:[ \t]*((?:(?!spdx-license-identifier:)[^\r\n])+)")
_PARTS = re.compile(r"[()]|[A-Za-z0-9.+:-]+")
_STRENGTH = {"or": 1, "and": 2, "with": 3}

# A-Z become a-z; all ASCII characters but letters and digits separate words.
_TO_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))


def postfix(expression: str) -> list[str]:
    """A licence expression in postfix order; empty if it isn't well formed.

    Reading stops at the first word that can't continue the expression, such
    as the end of a comment."""
    out, held, operand, depth = [], [], False, 0
    for found in _PARTS.finditer(expression):
        part = found[0]
        word = part.lower()
        if word in _STRENGTH:
            if not operand:
                return []
            while held and held[-1] != "(" and _STRENGTH[held[-1]] >= _STRENGTH[word]:
                out.append(held.pop())
            held.append(word)
            operand = False
        elif part == "(":
            if operand:
                break
            held.append(part)
            depth += 1
        elif part == ")":
            if not operand or not depth:
                break
            while held[-1] != "(":
                out.append(held.pop())
            held.pop()
            depth -= 1
        elif operand:
            break
        else:
            out.append(part)
            operand = True
    return out + held[::-1] if operand and not depth else []


def evaluate(expression: str, accepted: frozenset[str] = frozenset()) -> tuple[frozenset[str], bool]:
    """The labels that an expression names, and whether the accepted ones satisfy it."""
    stack: list[tuple[frozenset[str], bool]] = []
    for part in postfix(expression):
        if part in _STRENGTH:
            (right, fits), (left, fit) = stack.pop(), stack.pop()
            stack.append((left, fit) if part == "with" else
                         (left | right, fit or fits if part == "or" else fit and fits))
        else:
            label = family(part)
            stack.append((frozenset([label] if label else []), label in accepted))
    return stack[0] if stack else (frozenset(), False)


def family(identifier: str) -> str:
    """The label of an identifier: its first part, as in gpl for GPL-2.0-only; empty for words that are no identifier."""
    first, _, rest = identifier.lower().rstrip("+").partition("-")
    return first if first in (VERSIONED if rest else SINGLE) else ""


@functools.lru_cache(maxsize=4)
def _automaton(notices: tuple[tuple[str, str, bool], ...]) -> ahocorasick.Automaton:
    machine = ahocorasick.Automaton()
    for phrase, label, counts in notices:
        machine.add_word(f" {phrase} ", (len(phrase) + 1, label, counts))
    machine.make_automaton()
    return machine


def scan(text: str, notices: tuple[tuple[str, str, bool], ...]) -> tuple:
    """(n_words, n_base, first_word, last_word, base_labels, labels, score, permissive) of one text."""
    words = text.encode().translate(_TO_WORDS).split(b" ")
    words = [w for w in words if w]
    stream = " " + b" ".join(words).decode("latin-1") + " "
    found, base, labels, tagged = [], set(), set(), False
    for end, (length, label, counts) in _automaton(notices).iter(stream):
        if label == TAG:
            tagged = True
            continue
        labels.add(label)
        if counts:
            base.add(label)
            found.append(end - length)
    permissive, certain = labels <= PERMISSIVE if labels else None, False
    for tag in _TAG.finditer(text) if tagged else ():
        named, fits = evaluate(tag[1], PERMISSIVE)
        if named:
            labels |= named
            certain = True
            permissive = fits and permissive is not False
    starts = [stream.count(" ", 0, at) for at in (min(found), max(found))] if found else [None, None]
    score = 0.0 if not labels else 1.0 if certain else 0.5 + 0.5 * len(base) / len(labels)
    return len(words), len(found), *starts, ",".join(sorted(base)), ",".join(sorted(labels)), score, permissive


FOUND = pa.struct([("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()), ("last_word", pa.int64()),
                   ("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64()), ("permissive", pa.bool_())])


def licence_column(text: Column, notices: dict[str, str] = NOTICES, more: dict[str, str] = MORE_NOTICES) -> Column:
    """What `scan` finds in each text, as a struct.

    A word is a run of letters, digits and non-ASCII characters, A-Z taken as
    a-z.  n_base counts the places where the words of a phrase of `notices`
    stand consecutively; first_word and last_word are the smallest and largest
    of their first words, counted from 0.  Labels also come from the phrases of
    `more` and from known identifiers after tags.  The score is 0 without a licence, 1 with such
    an identifier, otherwise higher the more of the labels stem from `notices`.
    `permissive` tells whether permissive licences satisfy all that was found,
    and is null where nothing was.  Null texts count as empty.
    """
    patterns = (*((p, label, True) for p, label in notices.items()), *((p, label, False) for p, label in more.items()),
                (TAG, TAG, False))

    @F.arrow_udf("struct<n_words:long,n_base:long,first_word:long,last_word:long,base_labels:string,"
                 "labels:string,score:double,permissive:boolean>")
    def licences(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            rows = [scan(texts[k].as_py() or "", patterns) for k in range(len(texts))]
            yield pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), FOUND)] if rows else
                                             [pa.array([], f.type) for f in FOUND], fields=list(FOUND))
    return licences(text)
