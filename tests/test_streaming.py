"""Streaming jobs: results after a stop and restart equal one run over all input."""

from __future__ import annotations

import os
from collections import Counter

from pyspark.sql import functions as F

from rmaledger.sources import load_tables, read_table
from rmaledger.streaming import (
    daily_posting_totals, inventory_link_rows, run_daily_posting_totals, run_inventory_links,
    run_posting_stage, staged_posting_rows,
)


def _landing(spark, location, root, parts=4):
    """Split the posting table into `parts` files by subpost; returns (folder, file groups)."""
    gl = read_table(spark, location, "gl_posting")
    staging = os.path.join(root, "split")
    gl.withColumn("_part", F.abs(F.hash("subpost")) % parts).write.partitionBy("_part").parquet(staging)
    landing = os.path.join(root, "landing")
    os.makedirs(landing)
    files = []
    for p in range(parts):
        folder = os.path.join(staging, f"_part={p}")
        files.append([os.path.join(folder, f) for f in sorted(os.listdir(folder)) if f.endswith(".parquet")])
    return landing, files


def _deliver(landing, files):
    for path in files:
        os.link(path, os.path.join(landing, f"{os.path.basename(os.path.dirname(path))}-{os.path.basename(path)}"))


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_posting_stage_restart(spark, odd_dir, tmp_path):
    landing, files = _landing(spark, odd_dir, str(tmp_path))
    target, checkpoint = str(tmp_path / "staged"), str(tmp_path / "cp")
    _deliver(landing, files[0] + files[1])
    first = run_posting_stage(spark, landing, target, checkpoint, max_files=1)
    assert first.count() > 0
    _deliver(landing, files[2] + files[3])
    result = run_posting_stage(spark, landing, target, checkpoint, max_files=1)
    again = run_posting_stage(spark, landing, target, checkpoint, max_files=1)
    expected = staged_posting_rows(read_table(spark, odd_dir, "gl_posting"))
    assert _bag(result) == _bag(expected.select(*result.columns))
    assert _bag(again) == _bag(result)


def test_daily_totals_restart_counts_late_rows(spark, odd_dir, tmp_path):
    landing, files = _landing(spark, odd_dir, str(tmp_path))
    target, checkpoint = str(tmp_path / "totals"), str(tmp_path / "cp")
    # Deliver the parts out of order: later files carry rows of earlier days.
    _deliver(landing, files[3])
    run_daily_posting_totals(spark, landing, target, checkpoint, max_files=1)
    _deliver(landing, files[0] + files[2] + files[1])
    result = run_daily_posting_totals(spark, landing, target, checkpoint, max_files=1)
    expected = daily_posting_totals(read_table(spark, odd_dir, "gl_posting"))
    assert _bag(result) == _bag(expected.select(*result.columns))


def test_inventory_links_restart(spark, odd_dir, tmp_path):
    landing, files = _landing(spark, odd_dir, str(tmp_path))
    target, checkpoint = str(tmp_path / "links"), str(tmp_path / "cp")
    lines = load_tables(spark, odd_dir)["return_line"]
    _deliver(landing, files[0])
    run_inventory_links(spark, landing, lines, target, checkpoint, max_files=1)
    _deliver(landing, files[1] + files[2] + files[3])
    result = run_inventory_links(spark, landing, lines, target, checkpoint, max_files=1)
    expected = inventory_link_rows(read_table(spark, odd_dir, "gl_posting"), lines)
    assert _bag(result) == _bag(expected.select(*result.columns))
    keys = Counter((r.subpost, r.sequence) for r in result.select("subpost", "sequence").collect())
    assert max(keys.values()) == 1
