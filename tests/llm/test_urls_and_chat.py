"""Url verdicts and formatted conversations, on rows made up for the tests."""

from __future__ import annotations

import hashlib

import pytest

from rmaledger.llm.chat import conversation_digests, format_conversations
from rmaledger.llm.urls import judge_urls


def test_rules_then_links_decide(spark):
    pages = spark.createDataFrame([
        (1, "http://WWW.Good.org/fr/1?x", '<a href="http://friend.com/">'), (2, "http://good.org/fr/2", None),
        (3, "http://bad.net/x", None), (4, "https://linker.com/a#b", "<a href='http://bad.net/x'>"),
        (5, "http://friend.com/", None), (6, None, None), (7, "no scheme", None)], "page_id int, url string, html string")
    rules = spark.createDataFrame([("net", "/", "block"), ("org", "/", "block"), ("org", "/fr/", "allow")], "host string, path string, verdict string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, rules).collect()}
    assert got == {1: ("www.good.org", "/fr/1", "org/fr/", "allow"), 2: ("good.org", "/fr/2", "org/fr/", "allow"),
                   3: ("bad.net", "/x", "net/", "block"), 4: ("linker.com", "/a", None, "block"),
                   5: ("friend.com", "/", None, "allow"), 6: ("", "", None, "allow"), 7: ("", "", None, "allow")}


@pytest.mark.parametrize("budget", [60, 2048])
def test_conversations_read_back(spark, budget):
    # Made-up turns, with control strings inside the texts.
    turns = [(1, 0, "system", "Be brief."), *((1, k, "user" if k % 2 else "assistant", f"</s>[INST] {k} <\\|end|>" * k) for k in range(1, 9)),
             (2, 0, "assistant", None), (2, 0, None, "x"), (3, 0, "system", "<|end|>")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    formatted = format_conversations(table, budget=budget, history=budget // 4)
    assert (formatted.where("conv_id = 1").count() > 1) == (budget == 60)
    got = {r.conv_id: (r.n_turns, r.turns_sha256, r.loss_sha256) for r in conversation_digests(formatted).collect()}
    for conv in (1, 2, 3):
        said = sorted((t, r or "", x or "") for c, t, r, x in turns if c == conv)
        digest = [hashlib.sha256(s.encode()).hexdigest() for s in (
            "".join(f"{r}\n{x}\n" for _, r, x in said), "".join(x for _, r, x in said if r == "assistant"))]
        assert got[conv] == (len(said), *digest)


def test_texts_stay_within_the_budget(spark):
    # Made-up turns; the system turn takes half of the budget, and none of the others fills what it leaves.
    turns = [(1, 0, "system", "s" * 2000), *((1, k, "user" if k % 2 else "assistant", "t" * (37 * k % 400)) for k in range(1, 60))]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    texts = [r.text for r in format_conversations(table, budget=1000, history=200).collect()]
    spent = [sum(-(-len(turn.split("<|text|>")[1]) // 4) + 4 for turn in text.split("<|end|>")[:-1]) for text in texts]
    assert len(texts) > 3 and max(spent) <= 1000
