"""The operators applied to the tables of a folder: (spark, folder) -> DataFrame.

The folder holds `<table>.parquet`.  Rank files come from the folder that the
environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .copies import exact_copies
from .frames import fill_in_middle, output_digest, restored_digest
from .language import label_languages, train_languages
from .leaks import find_leaks
from .licences import licence_column
from .packing import ids_crc32, pack_documents
from .pseudonyms import pseudonymise
from .quality import score_quality, train_quality
from .similar import similar_groups
from .tokens import decode_column, encode_texts, ids_digest
from .urls import judge_urls

# Host, path and verdict of the url rules.
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]
# Documents with a lower quality score are rejected.
GOOD_ENOUGH = 0.3


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def rank_file(name: str = "byte_bpe_50k.tiktoken") -> bytes:
    return Path(os.environ["TOKENIZER_DIR"], name).read_bytes()


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's token count, and digests of its token ids and of the decoded text."""
    ranks = rank_file()
    encoded = encode_texts(_table(spark, folder, "documents").select("doc_id", "text"), ranks)
    return encoded.select("doc_id", F.size("tokens").cast("long").alias("n_tokens"),
                          ids_digest(F.col("tokens")).alias("ids_sha256"),
                          F.sha2(decode_column(F.col("tokens"), ranks), 256).alias("decoded_sha256"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's number of five-word shingles and its group of near copies."""
    return similar_groups(_table(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id", "n_shingles", "component_id")


def copied_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document with the copy that is kept of its text."""
    return exact_copies(_table(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256")


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Each page's host, path, fitting rule and verdict."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(_table(spark, folder, "pages").select("page_id", "url", "html"), rules).select(
        "page_id", "host", "path", "rule", "verdict", "trust", "distrust")


def licensed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that each document names."""
    docs = _table(spark, folder, "documents").select("doc_id", licence_column(F.col("text")).alias("found"))
    return docs.select("doc_id", "found.*")


def pseudonymous_documents(spark: SparkSession, folder: str, key: str | None = None) -> DataFrame:
    """All documents with personal numbers, dates and addresses replaced.

    The key comes from the environment variable PSEUDONYM_KEY unless given.  It
    has no default: whoever knows the key can reverse the pseudonyms."""
    key = key or os.environ.get("PSEUDONYM_KEY")
    if not key:
        raise ValueError("set PSEUDONYM_KEY to a secret key")
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return pseudonymise(docs, key)


def _remainder(n: int) -> Column:
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(n))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language, learned from the rows that aren't held out."""
    docs = _table(spark, folder, "documents")
    held_out = _remainder(3) == 1
    model = train_languages(docs.where(~held_out).select("text", "lang"))
    return label_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), F.col("language.lang").alias("lang_pred"), "language.score", "language.spans")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's quality score, learned from the labels that aren't held out."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    held_out = _remainder(5) == 0
    field = train_quality(docs, _table(spark, folder, "labels").where(~held_out))
    return score_quality(docs, field).select("doc_id", held_out.alias("held_out"), F.col("quality_score").alias("score"),
                                             (F.col("quality_score") >= GOOD_ENOUGH).cast("int").alias("predicted"))


def leaked_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the share of its words found."""
    return find_leaks(_table(spark, folder, "documents").select("doc_id", "text"), _table(spark, folder, "benchmark"))


def packed_documents(spark: SparkSession, folder: str, size: int = 2048, end: int = 1) -> DataFrame:
    """Where each piece of each tokenised document lies in the packed sequences."""
    pieces = pack_documents(_table(spark, folder, "documents").select("doc_id", "text"), rank_file(), size=size, end=end)
    return pieces.select("doc_id", "piece.start", "piece.length", ids_crc32(F.col("piece.tokens")).alias("ids_crc32"),
                         F.col("piece.total").alias("doc_tokens"), "piece.sequence_id", "piece.offset")


def infilled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's form for filling in the middle, and digests of the new text and of the text restored from it."""
    docs = fill_in_middle(_table(spark, folder, "documents").select("doc_id", "text"))
    return docs.select("doc_id", F.col("fim.units").alias("n"), "fim.form", F.col("fim.prefix_units").alias("prefix_chars"),
                       F.col("fim.middle_units").alias("middle_chars"), output_digest(F.col("fim")).alias("output_sha256"),
                       restored_digest(F.col("fim")).alias("restored_sha256"))
