"""Streaming jobs on the posting feed.

* `run_posting_stage`: every posting, staged (normalised codes, natural id,
  side and signed amount), appended to a Parquet table.  The file sink logs
  each committed batch, so a restart neither loses nor repeats rows.
* `run_daily_posting_totals`: debit and credit totals per posting day and
  source.  No watermark is set, so a row arriving months after its day still
  counts; the state is one row per day and source, which is bounded by the
  calendar, not by the feed.
* `run_inventory_links`: stock-return postings joined, as they arrive, to
  the static return lines they record, appended to a Parquet table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import amount_side, natural_id, posted_flag, side_amount
from ..operators.postings import INVENTORY, STOCK_RETURN
from ..sources import SCHEMAS, normalise_code

# Files taken per micro-batch; bounds the size of one batch when a backlog
# of files is waiting.
DEFAULT_MAX_FILES = 64


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def stream_path(spark: SparkSession, source: str) -> str:
    """A landing folder as it is; a single file as a pattern that only its own name matches,
    since streams read folders and patterns."""
    if _is_dir(spark, source):
        return source
    return f"{source[:-1]}[{source[-1]}]"


def posting_stream(spark: SparkSession, source: str,
                   max_files: int = DEFAULT_MAX_FILES) -> DataFrame:
    """The posting feed as a stream with the declared schema.

    `source` is a landing folder of Parquet files, or one Parquet file.
    """
    return (spark.readStream.schema(SCHEMAS["gl_posting"])
            .option("maxFilesPerTrigger", max_files).parquet(stream_path(spark, source)))


def staged_posting_rows(postings: DataFrame) -> DataFrame:
    """Staged posting columns; works on a stream and on a static table alike."""
    return postings.select(
        natural_id().alias("natural_id"), "subpost", "sequence", "company",
        normalise_code("source").alias("source"),
        normalise_code("document_type").alias("document_type"),
        "document_id", "account",
        amount_side("debit").alias("amount_side"),
        side_amount("debit", "credit").alias("amount"),
        posted_flag("posted").alias("posted_flag"), "posted_at")


def daily_posting_totals(postings: DataFrame) -> DataFrame:
    """Rows, debit and credit per posting day and normalised source."""
    return (postings.groupBy(F.to_date("posted_at").alias("day"),
                             normalise_code("source").alias("source"))
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.sum(F.coalesce(F.col("debit"), F.lit(0))).cast("decimal(29,4)").alias("debit_total"),
                 F.sum(F.coalesce(F.col("credit"), F.lit(0))).cast("decimal(29,4)")
                 .alias("credit_total")))


def inventory_link_rows(postings: DataFrame, return_lines: DataFrame) -> DataFrame:
    """Stock-return postings joined to the return lines they record.

    The return line key is unique, so each posting yields at most one row;
    postings without a line are left out.
    """
    posts = postings.where((normalise_code("source") == INVENTORY)
                           & (normalise_code("document_type") == STOCK_RETURN))
    posts = posts.select(
        "subpost", "sequence", F.col("origin_company").alias("company"),
        F.col("origin_entity").alias("branch"), F.col("origin_document").alias("return_id"),
        F.col("origin_line").alias("return_line_no"),
        side_amount("debit", "credit").alias("amount"))
    lines = return_lines.select("company", "branch", "return_id", "return_line_no")
    joined = posts.join(lines, ["company", "branch", "return_id", "return_line_no"])
    return joined.select(
        F.concat(natural_id(), F.lit("_"), F.col("return_line_no").cast("string")).alias("natural_id"),
        "subpost", "sequence", "company", "branch", "return_id", "return_line_no", "amount")


def _append(spark: SparkSession, rows: DataFrame, target: str, checkpoint: str) -> DataFrame:
    """Append a stream to a Parquet table until the available input is done."""
    query = (rows.writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", checkpoint).option("path", target)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.parquet(target)


def run_posting_stage(spark: SparkSession, source: str, target: str, checkpoint: str,
                      max_files: int = DEFAULT_MAX_FILES) -> DataFrame:
    """Stage all available postings into `target`; returns the staged table."""
    return _append(spark, staged_posting_rows(posting_stream(spark, source, max_files)),
                   target, checkpoint)


def run_inventory_links(spark: SparkSession, source: str, return_lines: DataFrame, target: str,
                        checkpoint: str, max_files: int = DEFAULT_MAX_FILES) -> DataFrame:
    """Link all available stock-return postings to return lines into `target`."""
    rows = inventory_link_rows(posting_stream(spark, source, max_files), return_lines)
    return _append(spark, rows, target, checkpoint)


def run_daily_posting_totals(spark: SparkSession, source: str, target: str, checkpoint: str,
                             max_files: int = DEFAULT_MAX_FILES) -> DataFrame:
    """Bring the daily totals table at `target` up to date with the feed.

    The aggregation runs in complete mode; each batch rewrites the (small,
    calendar-bounded) totals table, so rerunning a batch after a failure
    gives the same table.
    """
    totals = daily_posting_totals(posting_stream(spark, source, max_files))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(target)

    query = (totals.writeStream.outputMode("complete").foreachBatch(publish)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.parquet(target)
