"""Stored tables: per-plan replacement, merge order independence, reruns."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows, data_dir, spark_rows
from planflow.config import PLANNING_MEASURES
from planflow.operators.prepare import RAW_COLUMNS, current_rows, prepare_plan
from planflow.plans import jobs
from planflow.sinks import current_table
from planflow.sinks.current_table import merge_into_current, read_current
from planflow.sources.tables import PlanTables


def _same(got, want, label):
    assert_same_rows(spark_rows(got.select(*RAW_COLUMNS)), spark_rows(want.select(*RAW_COLUMNS)), label)


@pytest.mark.parametrize("order", ["forward", "backward"])
def test_merge_is_independent_of_batches(spark, order):
    t = PlanTables(spark, data_dir("odd"))
    rows = t.plan_rows
    expected = current_rows(rows)
    # Three batches by export time; corrections and re-sent rows fall in later batches.
    stamps = rows.select(F.unix_micros("exported_at").alias("t"))
    lo, hi = stamps.approxQuantile("t", [0.4, 0.8], 0.0)
    t_col = F.unix_micros("exported_at")
    batches = [rows.filter(t_col < lo), rows.filter((t_col >= lo) & (t_col < hi)), rows.filter(t_col >= hi)]
    if order == "backward":
        batches = batches[::-1]
    path = os.path.join(tempfile.mkdtemp(prefix="current-"), "plan_current")
    for b in batches:
        merge_into_current(b, path)
    _same(read_current(spark, path), expected, "merged")
    # A batch merged twice (replay after a restart) changes nothing.
    merge_into_current(batches[0], path)
    _same(read_current(spark, path), expected, "replayed")


@pytest.mark.parametrize("following", ["row_id % 2 = 1", "row_id = -1"])
def test_a_merge_stopped_half_way_is_completed_by_its_replay_or_the_next(spark, tmp_path, monkeypatch, following):
    rows = PlanTables(spark, data_dir("sf0.001")).plan_rows
    path = str(tmp_path / "plan_current")
    merge_into_current(rows.where("row_id % 2 = 0"), path)

    def stopped(*_):  # between removing the old rows and storing the new ones
        next((tmp_path / "plan_current" / "current").glob("bucket=*")).rename(tmp_path / "lost")
        raise KeyboardInterrupt

    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(current_table, "_replace_buckets", stopped)
        merge_into_current(rows.where("row_id % 2 = 1"), path)
    for _ in range(2):
        merge_into_current(rows.where(following), path)
        _same(read_current(spark, path), current_rows(rows), "completed")


def test_plan_load_and_quarantine_split(spark):
    folder = data_dir("odd")
    n_loaded = jobs.plan_load(spark, folder).count()
    t = PlanTables(spark, folder)
    prepared = prepare_plan(t.plan_rows, t.plan_map_rows)
    assert n_loaded == prepared.count()
    # The quarantine job rewrites the plan table too; read results after it.
    n_bad = jobs.load_quarantine(spark, folder).count()
    n_current_kept = current_rows(t.plan_rows).filter(F.col("measure").isin(*PLANNING_MEASURES)).count()
    assert n_loaded + n_bad == n_current_kept


def test_upsert_job_equals_latest_rows(spark):
    folder = data_dir("sf0.001")
    got = jobs.plan_upsert_corrections(spark, folder)
    want = current_rows(PlanTables(spark, folder).plan_rows)
    _same(got, want, "upsert")


def test_infinite_cells_go_to_quarantine(spark):
    import datetime as dt

    from planflow.config import MONTH_COLUMNS
    from planflow.operators.prepare import load_quarantine
    from planflow.sources.tables import PLAN_ROWS_SCHEMA

    def row(row_id, sheet_row, measure, cells, ts):
        values = dict(zip(MONTH_COLUMNS, [1.0] * len(MONTH_COLUMNS)))
        values.update(cells)
        return (row_id, "P202601_T", sheet_row, "AB01", "5.0", "A1K", "made up", measure) + tuple(
            values[c] for c in MONTH_COLUMNS
        ) + (ts,)

    t0 = dt.datetime(2026, 1, 1)
    # Made-up rows: infinities in plan months, in a prior month, NaN, and a later correction.
    rows = [
        row(1, 1, "FAB_OUT", {"y0m2": float("inf"), "y1m12": float("-inf")}, t0),
        row(2, 2, "FAB_OUT", {"pre_m9": float("inf")}, t0),
        row(3, 3, "YC", {"y0m1": float("nan")}, t0),
        row(4, 4, "OTHER", {"y0m1": float("inf")}, t0),
        row(5, 5, "CT", {"y0m3": float("inf")}, t0),
        row(6, 5, "CT", {}, t0 + dt.timedelta(days=3)),
    ]
    df = spark.createDataFrame(rows, PLAN_ROWS_SCHEMA)
    bad = {r.sheet_row: r.bad_columns for r in load_quarantine(df).collect()}
    assert bad == {1: ["y0m2", "y1m12"]}
    maps = spark.createDataFrame([], "plan_id string, src_row int, product string, product_adj string")
    kept = {r.sheet_row: r for r in prepare_plan(df, maps).collect()}
    assert sorted(kept) == [2, 3, 5]
    assert kept[2].pre_m9 == 0.0 and kept[3].y0m1 is None and kept[5].row_id == 6


def test_legacy_mapping_fans_out(spark):
    from planflow.operators.prepare import map_product_fanout

    t = PlanTables(spark, data_dir("odd"))
    dedup = prepare_plan(t.plan_rows, t.plan_map_rows)
    fanned = prepare_plan(t.plan_rows, t.plan_map_rows, dedupe_mapping=False)
    fan_rows = map_product_fanout(t.plan_rows, t.plan_map_rows)
    assert fanned.count() == fan_rows.count() >= dedup.count()
    # Every prepared sheet row appears at least once in the fanned-out plan.
    keys = ["plan_id", "sheet_row"]
    assert dedup.select(*keys).exceptAll(fanned.select(*keys).distinct()).count() == 0
