"""Empty tables, repeated rows, nulls and columns with clashing names, for operators and pipeline stages."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from rmaledger.llm.copies import exact_copies, without_exact_copies
from rmaledger.llm.quality import score_quality, train_quality
from rmaledger.llm.similar import similar_groups
from rmaledger.llm.urls import judge_urls

DOCS = "doc_id long, text string, lang string, source string, n_chars int"
LONG = " ".join(f"word{k}" for k in range(60))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Labels and a benchmark item made up for these tests."""
    root = tmp_path_factory.mktemp("corpus")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([(1, "which of these rivers runs north past nine old mills to the sea")],
                          "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return str(root)


def test_clashing_columns_stay(spark):
    texts = spark.createDataFrame([(1, "a b", "mine", "mine", "mine")], "doc_id long, text string, id string, digest string, rules string")
    for found in (exact_copies(texts), similar_groups(texts)):
        assert found.select("id", "digest", "rules").first() == ("mine",) * 3
    rules = spark.createDataFrame([("org", "/", "block")], "host string, path string, verdict string")
    pages = spark.createDataFrame([(1, "http://a.org/x", "", "mine")], "page_id long, url string, html string, rules string")
    assert judge_urls(pages, rules).select("rules", "rule", "verdict").first() == ("mine", "org/", "block")


def test_texts_are_dealt_once_to_drop_copies(spark):
    docs = spark.createDataFrame([(k, f"text {k % 7}") for k in range(40)] + [(None, "text 3"), (0, "text 0")],
                                 "doc_id long, text string")
    joined = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for large in (2, 1000):
            found = without_exact_copies(docs, large=large)
            plan = found._jdf.queryExecution().executedPlan().toString()
            assert sorted(r.doc_id for r in found.collect()) == list(range(7))
            # One exchange deals the documents, one the groups.
            assert plan.count("Exchange hashpartitioning") == 2
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", joined)


def test_without_labels_every_text_gets_the_middle_score(spark):
    docs = spark.createDataFrame([(1, "x"), (2, None)], "doc_id long, text string")
    field = train_quality(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert [r.quality_score for r in score_quality(docs, field).collect()] == [0.5, 0.5]


def test_stages_take_empty_tables(spark, folder):
    empty = spark.createDataFrame([], DOCS)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, folder).count() == 0


def test_stages_tell_rows_apart_by_id_and_text(spark, folder):
    near = LONG.replace("word59", "other")
    rows = [(1, LONG), (1, LONG), (1, "one id with another text"), (2, LONG), (None, LONG), (None, "no id"), (None, "no id"),
            (3, near), (4, None), (4, None), (5, ""), (6, "now: which of these rivers runs north past nine old mills to the sea")]
    docs = spark.createDataFrame([(*r, "en", "web", 0) for r in rows], DOCS)
    stages = dict(corpus_pipeline.STAGES)

    def kept(docs):
        return sorted((r.doc_id or 0, r.text or "") for r in docs.collect())

    exact = stages["exact copies"](spark, docs, folder)
    assert kept(exact) == sorted([(1, LONG), (1, rows[2][1]), (0, "no id"), (3, near), (4, ""), (6, rows[-1][1])])
    left = stages["near copies"](spark, exact, folder)
    assert exact.columns == left.columns == docs.columns
    assert len([t for _, t in kept(left) if t in (LONG, near)]) == 1 and left.count() == 5
    clean = stages["benchmark"](spark, left, folder)
    assert clean.count() == 4 and clean.where(F.col("doc_id") == 6).count() == 0
