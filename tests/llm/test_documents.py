"""Operators on documents against brute force, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from rmaledger.llm import copies, language, leaks, licences, pseudonyms, quality, queries, similar, tokens

DOCS = "doc_id long, text string, keep_id string"


def _words(seed: int, n: int) -> list[str]:
    pick = random.Random(seed)
    return ["".join(pick.choice("abcdefgh") for _ in range(4)) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    """Near copies, exact copies, odd white space, nulls, empty and long texts, and a clashing column."""
    base, rows = _words(1, 120), []
    for k in range(12):
        text = list(base)
        text[k * 9] = f"changed{k}"
        rows.append(" ".join(text))
    rows += [None, "", " \n ", "one two", "One\ttwo", "one  two", " ".join(_words(2, 9000)), "a" * 3000, "é ü x", rows[0]]
    return spark.createDataFrame([(k, t, "x") for k, t in enumerate(rows)], DOCS)


def _shingles(text: str | None) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def test_near_copies_equal_all_pairs(spark, docs):
    texts = {r.doc_id: _shingles(r.text) for r in docs.collect()}
    label = {k: k for k in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                if texts[a] and 100 * len(texts[a] & texts[b]) >= 80 * len(texts[a] | texts[b]):
                    label[a] = label[b] = min(label[a], label[b])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar.similar_groups(docs).collect()}
    assert got == {k: (len(texts[k]), label[k]) for k in texts}


@pytest.mark.parametrize("bucket_bytes", [1 << 24, 500])
def test_exact_copies_equal_a_dictionary(docs, bucket_bytes):
    groups: dict = {}
    for r in docs.collect():
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", r.text or ""), []).append(r.doc_id)
    want = {k: (min(g), len(g), k == min(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for k in g}
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256)
           for r in copies.exact_copies(docs, bucket_bytes=bucket_bytes).collect()}
    assert got == want


@pytest.mark.parametrize("block, overlap", [(1 << 16, 1 << 10), (700, 40)])
def test_tokens_equal_the_tokenizer_and_decode_exactly(docs, block, overlap):
    ranks = queries.rank_file()
    encoded = tokens.encode_texts(docs, ranks, block=block, overlap=overlap)
    rows = encoded.select("text", "tokens", tokens.decode_column(F.col("tokens"), ranks).alias("back")).collect()
    assert len(rows) == docs.count()
    for r in rows:
        assert r.tokens == tokens._encoding(ranks).encode_ordinary(r.text or "")
        assert bytes(r.back).decode() == (r.text or "")


def test_licence_places_and_expressions(spark):
    text = "MIT license, mit\nLicense. // SPDX-License-Identifier: (BSD-3-Clause OR GPL-2.0-only) AND ISC"
    rows = spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string").select(
        licences.licence_column(F.col("text")).alias("r")).select("r.*").collect()
    assert tuple(rows[0])[1:6] == (2, 0, 2, "mit", "bsd,gpl,isc,mit") and rows[0].permissive
    assert tuple(rows[1])[:6] == (0, 0, None, None, "", "")
    assert licences.postfix("MIT OR Apache-2.0 AND ISC") == ["MIT", "Apache-2.0", "ISC", "and", "or"]
    assert licences.evaluate("(MIT") == (frozenset(), False)


def test_long_licence_expressions():
    long = "SPDX-License-Identifier: (" + "MIT OR " * 200 + "ISC) AND Zlib"
    notices = ((licences.TAG, licences.TAG, False),)
    assert licences.scan(long, notices)[5] == "isc,mit,zlib"
    assert licences.scan(f"{long} */ SPDX-License-Identifier: BSD-3-Clause", notices)[5] == "bsd,isc,mit,zlib"


def test_only_known_licences_follow_a_tag():
    patterns = (("mit license", "mit", True), (licences.TAG, licences.TAG, False))
    for text, labels, score in [("see the file COPYING", "", 0.0), ("Apache", "", 0.0), ("Apache-2.0", "apache", 1.0), ("GPL-2.0+ WITH Bison-exception-2.2", "gpl", 1.0),
                                ("Foo-1.0 OR MIT", "mit", 1.0), ("see below. MIT license", "mit", 1.0)]:
        assert licences.scan(f"SPDX-License-Identifier: {text}", patterns)[5:7] == (labels, score)


def test_licence_places_equal_a_plain_search():
    pick = random.Random(3)
    notices = tuple((p, label, True) for p, label in licences.NOTICES.items())
    for _ in range(300):
        text = "".join(pick.choice(["MIT", "license", "General", "public", "apache", "é", "x"]) + pick.choice([" ", "\n", ", ", "-", ""]) for _ in range(30))
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        at = [(k, label) for p, label, _ in notices for k in range(len(words)) if words[k:k + len(p.split())] == p.split()]
        starts = [k for k, _ in at]
        assert licences.scan(text, notices)[:5] == (len(words), len(at), min(starts, default=None), max(starts, default=None),
                                                    ",".join(sorted({label for _, label in at})))


def test_pseudonyms_keep_formats_and_links(spark):
    # Made-up numbers.
    values = ["4111 1111 1111 1111", "4111111111111111", "4111111111111112", "2001-02-28", "2001-02-30", "10.0.0.1", "v 2.0", None]
    got = [r.text for r in pseudonyms.pseudonymise(
        spark.createDataFrame(list(enumerate(values)), "id int, text string").coalesce(1), "key").orderBy("id").collect()]
    assert got[0].replace(" ", "") == got[1] != values[1] and re.fullmatch(r"\d{4} \d{4} \d{4} \d{4}", got[0])
    assert sum(int(d) if k % 2 else sum(divmod(2 * int(d), 10)) for k, d in enumerate(got[1])) % 10 == 0
    assert got[2] == values[2] and got[4:5] == values[4:5] and got[6:] == values[6:]
    assert re.fullmatch(r"\d{4}-\d\d-\d\d", got[3]) and got[3] != values[3]
    moved = spark.range(1000).select(pseudonyms.permute_digits(F.lpad(F.col("id").cast("string"), 3, F.lit("0")), "key").alias("x"))
    assert moved.distinct().count() == 1000


def test_pseudonyms_of_values_side_by_side(spark):
    # Made-up values: each is replaced as if it stood alone, and what stands beside it stays.
    card, spaced, phone, address, day = "4111111111111111", "4111 1111 1111 1111", "+1 (826) 555-4081", "192.168.100.200", "2001-02-28"
    alone = [card, spaced, phone, address, day, "555-123-4567", "+49 30 1234567", "123-45-6789"]
    rows = [(card, " ", card), (spaced, " ", spaced), ("2353820953013748 ", card), (phone, " ", address), (phone, " ", phone), (address, ":8080"),
            (address, "/24 ", card), (card, " 2nd"), (spaced, " 2nd"), (phone, " 2nd"), (spaced, " 123"), ("1234 ", spaced), (day, " 10:15:00"), (day, "T10:15:00.123456"),
            ("10:15 ", day), (day, "-", day), ("12 ", spaced), ("555-123-4567", " ", "555-123-4567"), (day, " ", phone),
            ("+49 30 1234567", " 12345"), ("123-45-6789", " ", card), (address, " ", address), (card, "/", day), ("7 ", address)]
    texts = alone + ["".join(r) for r in rows]
    got = [r.text for r in pseudonyms.pseudonymise(
        spark.createDataFrame(list(enumerate(texts)), "id int, text string").coalesce(1), "key").orderBy("id").collect()]
    new = dict(zip(alone, got))
    assert all(a != b for a, b in new.items())
    assert got[len(alone):] == ["".join(new.get(part, part) for part in r) for r in rows]


def test_ordinary_numbers_stay(spark):
    texts = ["years 1990 1995 2000", "years 1990 1995 2000 2005", "1990 1995 2000 2006", "scores 12 34 56 78 90", "ISBN 978-3-16-148410-0", "ISBN 9783161484100",
             "1,299.00 and 12.50", "total 100 200 300 400", "(12) 345 678 901", "v 1.22.333", "3 17 28 36 41 49", "100 20 30", "2019-2023", "pages 120-135 140-150"]
    docs = spark.createDataFrame([(t,) for t in texts], "text string").coalesce(1)
    assert [(r.text, r.n_replaced) for r in pseudonyms.pseudonymise(docs, "key").collect()] == [(t, 0) for t in texts]


def test_pseudonyms_need_a_key(spark, monkeypatch, small_dir):
    monkeypatch.delenv("PSEUDONYM_KEY", raising=False)
    with pytest.raises(ValueError, match="secret key"):
        queries.pseudonymous_documents(spark, small_dir)


def test_leaks_verbatim_paraphrased_and_clean(spark):
    item, other = _words(5, 40), _words(6, 400)
    loose = [w if k % 4 or k > 33 else "new" for k, w in enumerate(item)]
    rows = [other[:100] + item + other[100:], other[:50] + loose, other, item[:10] + other]
    docs = spark.createDataFrame([*((k, " ".join(r)) for k, r in enumerate(rows)), (9, None)], "doc_id long, text string")
    bench = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, "too short")], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.share for r in leaks.find_leaks(docs, bench).collect()}
    assert set(got) == {(0, 1), (1, 1)} and got[0, 1] == 1.0
    assert leaks.find_leaks(docs, bench.limit(0)).count() == 0


def _passages(seed: int, n: int) -> list[list[str]]:
    """Passages of 30 to 50 words, few words being frequent and many rare."""
    pick, words = random.Random(seed), _words(seed, 4000)
    return [[words[int(4000 * pick.random() ** 3)] for _ in range(pick.randint(30, 50))] for _ in range(n)]


@pytest.mark.parametrize("n", [600, 2000])
def test_leaks_of_large_benchmarks(spark, n):
    items, around = _passages(7, n), _passages(8, 2 * n)
    docs = spark.createDataFrame([(k, " ".join(around[2 * k] + item + around[2 * k + 1])) for k, item in enumerate(items)], "doc_id long, text string")
    bench = spark.createDataFrame([(k, " ".join(item)) for k, item in enumerate(items)], "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in leaks.find_leaks(docs, bench).collect()}
    assert got == {(k, k) for k in range(n)}


def test_leaks_that_a_third_of_the_documents_hold(spark):
    items, around = _passages(9, 200), _passages(10, 300)
    # Rarer words of the benchmark stand on both sides.
    rare = random.Random(11).choices(sorted({w for item in items[1:] for w in item} - set(items[0])), k=18000)
    rows = [rare[60 * k:60 * k + 30] + items[0] + rare[60 * k + 30:60 * k + 60] if k % 3 == 0 else around[k] for k in range(300)]
    docs = spark.createDataFrame([(k, " ".join(r)) for k, r in enumerate(rows)], "doc_id long, text string")
    bench = spark.createDataFrame([(k, " ".join(item)) for k, item in enumerate(items)], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in leaks.find_leaks(docs, bench).collect()} == {(k, 0) for k in range(0, 300, 3)}


@pytest.mark.parametrize("replaced", [0.2, 0.3])
def test_paraphrased_leaks(spark, replaced):
    """At least nine of ten items are found with words replaced at random, and no others."""
    items, around, pick = _passages(15, 300), _passages(16, 900), random.Random(17)
    words = [w for part in around for w in part]
    loose = [[pick.choice(words) if pick.random() < replaced else w for w in item] for item in items]
    rows = [around[3 * k] + text + around[3 * k + 1] for k, text in enumerate(loose)] + around[2::3]
    docs = spark.createDataFrame([(k, " ".join(r)) for k, r in enumerate(rows)], "doc_id long, text string")
    bench = spark.createDataFrame([(k, " ".join(item)) for k, item in enumerate(items)], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in leaks.find_leaks(docs, bench).collect()}
    assert all(a == b for a, b in found) and len(found) >= 0.9 * len(items)


def test_short_leaks_only_in_a_row(spark):
    item, other = _words(12, 5), _words(13, 90)
    rows = [other[:61] + item + other[61:], other[:30] + item[:3] + ["new"] + item[3:] + other, item[:2] + ["(", "..."] + item[2:], item[::-1], item[:1] * 4, item]
    docs = spark.createDataFrame([(k, " ".join(r)) for k, r in enumerate(rows)], "doc_id long, text string")
    bench = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(_words(14, 40))), (3, "?!")], "item_id long, text string")
    assert {(r.doc_id, r.item_id, r.share) for r in leaks.find_leaks(docs, bench).collect()} == {(0, 1, 1.0), (2, 1, 1.0), (5, 1, 1.0)}


def _held_out(n: int, part: int):
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(n)) == part


def test_languages_on_held_out_documents(spark, mid_dir):
    rows = queries.document_languages(spark, mid_dir).where("held_out").join(
        spark.read.parquet(f"{mid_dir}/documents.parquet").select("doc_id", "lang"), "doc_id").dropna(subset=["lang"])
    assert rows.where("lang = lang_pred").count() > 0.97 * rows.count()
    model = language.train_languages(spark.read.parquet(f"{mid_dir}/documents.parquet"))
    odd = language.label_languages(spark.createDataFrame([(None,), ("",), ("12 !",)], "text string"), model)
    assert {tuple(r.language)[:2] for r in odd.collect()} == {("und", 0.0)}


def test_quality_on_held_out_documents(spark, mid_dir):
    rows = queries.document_quality(spark, mid_dir).where("held_out").join(
        spark.read.parquet(f"{mid_dir}/labels.parquet"), "doc_id")
    assert rows.where("predicted = quality").count() > 0.95 * rows.count()
    docs, labels = (spark.read.parquet(f"{mid_dir}/{t}.parquet") for t in ("documents", "labels"))
    odd = quality.score_quality(spark.createDataFrame([(None,), ("",), ("\n\n",)], "text string"), quality.train_quality(docs, labels))
    assert all(0 <= r.quality_score <= 1 for r in odd.collect())


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert similar.similar_groups(none).count() == copies.exact_copies(none).count() == 0
    assert tokens.encode_texts(none, queries.rank_file()).count() == pseudonyms.pseudonymise(none, "key").count() == 0
