"""A text corpus prepared for training: `documents` filtered, deduplicated, decontaminated and encoded.

Each stage takes (spark, docs, folder), docs being what the stage before kept,
and is written to the shared checkpoint folder before the next one starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rmaledger.llm.copies import without_exact_copies
from rmaledger.llm.leaks import find_leaks
from rmaledger.llm.quality import score_quality, train_quality
from rmaledger.llm.queries import GOOD_ENOUGH, rank_file
from rmaledger.llm.similar import similar_groups
from rmaledger.llm.tokens import encode_texts
from rmaledger.plans.stages import write_stage


def _keyed(docs: DataFrame) -> DataFrame:
    """The documents with a `key`: their id, or a negative hash of id and text where the id is missing or repeats."""
    repeated = docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id", F.lit(True).alias("repeated"))
    repeated = write_stage(docs.sparkSession, repeated, "repeated_ids")
    mixed = F.xxhash64(docs["doc_id"], docs["text"])
    own = docs["doc_id"].isNotNull() & (docs["doc_id"] >= 0) & repeated["repeated"].isNull()
    return docs.join(repeated, "doc_id", "left").select(
        *(docs[c] for c in docs.columns), F.when(own, docs["doc_id"]).when(mixed < 0, mixed).otherwise(-mixed - 1).alias("key"))


def _without(keyed: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents whose key isn't among `dropped`."""
    keys = write_stage(keyed.sparkSession, dropped.select("key").distinct(), "dropped")
    return keyed.join(keys, "key", "left_anti").drop("key")


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts; null and empty texts are judged as one empty line.

    Without labels all documents stay.  Repeated rows are judged alike."""
    field = train_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return score_quality(docs, field).where(F.col("quality_score") >= GOOD_ENOUGH).select(docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each text, that with the smallest id; null and empty texts are equal.

    Of rows that repeat id and text one stays; rows that share only their id are different documents."""
    return without_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies; null and empty texts have none."""
    keyed = _keyed(docs)
    return _without(keyed, similar_groups(keyed.select("key", "text"), "key").where("key != component_id"))


def drop_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without benchmark items; null and empty texts hold none."""
    keyed = _keyed(docs)
    return _without(keyed, find_leaks(keyed.select("key", "text"), spark.read.parquet(f"{folder}/benchmark.parquet"), "key"))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' token ids, none for null and empty texts."""
    return encode_texts(docs, rank_file()).drop("text")


STAGES = [
    ("quality", keep_good),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark", drop_benchmark),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages applied to the documents of a folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = write_stage(spark, stage(spark, docs, folder), f"corpus_{name.replace(' ', '_')}")
    return docs
