"""Stored runs notice changed sources; streams of one file ignore its neighbours; long chains of links."""

from __future__ import annotations

import shutil

from rmaledger import jobs
from rmaledger.operators.components import connected_components
from rmaledger.sources import read_table
from rmaledger.streaming.postings import posting_stream


def test_changed_table_gives_a_fresh_ledger(spark, odd_dir, tmp_path):
    folder = str(tmp_path / "tables")
    shutil.copytree(odd_dir, folder)
    first = jobs.return_ledger_resumable(spark, folder).count()
    assert first == jobs.return_ledger(spark, odd_dir).count()
    half = read_table(spark, odd_dir, "gl_posting").where("subpost % 2 = 0").toArrow()
    import pyarrow.parquet as pq
    (tmp_path / "tables" / "gl_posting.parquet").chmod(0o644)
    pq.write_table(half, f"{folder}/gl_posting.parquet")
    second = jobs.return_ledger_resumable(spark, folder).count()
    assert second == jobs.return_ledger(spark, folder).count() < first


def test_stream_of_one_file_reads_that_file_only(spark, odd_dir, tmp_path):
    source = str(tmp_path / "gl_posting.parquet")
    shutil.copy(f"{odd_dir}/gl_posting.parquet", source)
    shutil.copy(source, source + ".bak")
    query = (posting_stream(spark, source).writeStream.format("memory").queryName("one_file")
             .option("checkpointLocation", str(tmp_path / "cp")).trigger(availableNow=True).start())
    query.awaitTermination()
    assert spark.table("one_file").count() == spark.read.parquet(source).count()


def test_long_chain_is_one_component(spark):
    chain = [("a", k, k) for k in range(200)] + [("a", k + 1, k) for k in range(200)] + [("b", 7, 7)]
    edges = spark.createDataFrame(chain, "g string, memo long, ret long")
    labels = {(r.g, r.memo): r.component for r in connected_components(edges, ["g"], "memo", "ret").collect()}
    assert labels == {**{("a", k): 0 for k in range(201)}, ("b", 7): 7}
