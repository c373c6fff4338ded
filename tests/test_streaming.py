"""Streams: arrival in pieces and out of order, stop and restart, same table."""

import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from helpers import assert_same_rows, data_dir, spark_rows
from planflow.operators.prepare import RAW_COLUMNS, current_rows
from planflow.sources.tables import PlanTables
from planflow.streaming import ingest


def _split_into_files(spark, rows, folder, n):
    """Write plan rows as n files, newest exports first (out of order arrival)."""
    ordered = rows.withColumn(
        "_piece", F.ntile(n).over(Window.orderBy(F.col("exported_at").desc(), F.col("row_id")))
    )
    paths = []
    for i in range(1, n + 1):
        path = os.path.join(folder, f"piece-{i:03d}")
        ordered.filter(F.col("_piece") == i).drop("_piece").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _move_in(src, dst_folder, name):
    part = [f for f in os.listdir(src) if f.endswith(".parquet")][0]
    os.link(os.path.join(src, part), os.path.join(dst_folder, name))


def test_ingest_with_restart_matches_batch(spark):
    rows = PlanTables(spark, data_dir("odd")).plan_rows
    work = tempfile.mkdtemp(prefix="stream-")
    pieces = _split_into_files(spark, rows, os.path.join(work, "pieces"), 4)
    incoming = os.path.join(work, "incoming")
    os.makedirs(incoming)
    table = os.path.join(work, "current")
    checkpoint = os.path.join(work, "checkpoint")
    for i, p in enumerate(pieces[:2]):
        _move_in(p, incoming, f"rows-{i}.parquet")
    ingest.ingest_plan_rows(spark, incoming, table, checkpoint)
    # Stop, more files arrive (including re-sent copies of an earlier piece), restart.
    for i, p in enumerate(pieces[2:], start=2):
        _move_in(p, incoming, f"rows-{i}.parquet")
    _move_in(pieces[0], incoming, "rows-resent.parquet")
    got = ingest.ingest_plan_rows(spark, incoming, table, checkpoint)
    want = current_rows(rows)
    assert_same_rows(spark_rows(got.select(*RAW_COLUMNS)), spark_rows(want.select(*RAW_COLUMNS)), "ingest")


def test_wafer_totals_follow_corrections(spark):
    rows = PlanTables(spark, data_dir("odd")).plan_rows
    work = tempfile.mkdtemp(prefix="wafer-")
    pieces = _split_into_files(spark, rows, os.path.join(work, "pieces"), 3)
    incoming = os.path.join(work, "incoming")
    os.makedirs(incoming)
    args = (os.path.join(work, "current"), os.path.join(work, "totals"), os.path.join(work, "checkpoint"))
    _move_in(pieces[0], incoming, "a.parquet")
    ingest.stream_wafer_totals(spark, incoming, *args)
    for i, p in enumerate(pieces[1:]):
        _move_in(p, incoming, f"b{i}.parquet")
    got = ingest.stream_wafer_totals(spark, incoming, *args)
    want = ingest.wafer_totals(current_rows(rows))
    assert_same_rows(spark_rows(got), spark_rows(want.select("plan_id", "yearmonth", "wf_total")), "totals")
