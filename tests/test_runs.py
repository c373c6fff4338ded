"""Jobs that store their results: run twice over changed input, and read after other jobs."""

import posixpath
import shutil

import pytest
from helpers import assert_same_rows, data_dir, spark_rows

from planflow.operators.horizon import horizon_calendar
from planflow.plans import jobs
from planflow.plans.flow import PlanFlow
from planflow.sources.tables import SCHEMAS, read_table


@pytest.fixture()
def tables(tmp_path):
    """A writable copy of the small tables."""
    folder = tmp_path / "tables"
    shutil.copytree(data_dir("sf0.001"), folder, copy_function=shutil.copyfile)
    folder.chmod(0o755)
    return str(folder)


def replace_rows(spark, folder, rows, files=1):
    """Store other plan rows, as a folder of files in place of the single file."""
    path = posixpath.join(folder, "plan_rows.parquet")
    rows.repartition(files).write.parquet(path + "-new")
    shutil.move(path, folder + "-old.parquet")
    shutil.move(path + "-new", path)


def test_streams_read_a_table_of_several_files(spark, tables):
    one = [spark_rows(job(spark, tables)) for job in (jobs.plan_stream_ingest, jobs.stream_wafer_totals)]
    assert all(one)
    other = tables + "-parts"
    shutil.copytree(tables, other)
    replace_rows(spark, other, read_table(spark, tables, "plan_rows"), files=3)
    several = [spark_rows(job(spark, other)) for job in (jobs.plan_stream_ingest, jobs.stream_wafer_totals)]
    for a, b in zip(one, several):
        assert_same_rows(a, b, "stream")


def test_counts_of_a_run_outlast_other_jobs_and_removed_plans_vanish(spark, tables):
    counts = jobs.plan_run(spark, tables)
    plan = jobs.largest_plan_id(spark, tables)
    kept = read_table(spark, tables, "plan_rows").where(f"plan_id = '{plan}'")
    replace_rows(spark, tables, kept)
    assert {r.plan_id for r in jobs.prepare_plan(spark, tables).select("plan_id").distinct().collect()} == {plan}
    assert {r.plan_id for r in jobs.net_receipt(spark, tables).select("plan_id").distinct().collect()} == {plan}
    jobs.upload_file(spark, tables)
    assert len(counts.collect()) > 1


def test_a_loaded_plan_without_rows_left_is_cleared(spark, tables):
    plan = jobs.largest_plan_id(spark, tables)
    before = jobs.plan_load(spark, tables).groupBy("plan_id").count().collect()
    rows = read_table(spark, tables, "plan_rows")
    replace_rows(spark, tables, rows.withColumn("measure", rows.measure).where(
        f"plan_id <> '{plan}' or measure is null"))
    after = jobs.plan_load(spark, tables).groupBy("plan_id").count().collect()
    assert {r.plan_id for r in before} - {r.plan_id for r in after} == {plan}


@pytest.mark.parametrize("kept", ["fncmonth < '202601' and fncmonth > '202510'", "false"])
def test_a_calendar_without_all_months_is_refused(spark, kept):
    days = read_table(spark, data_dir("sf0.001"), "fiscal_days").where(kept)
    with pytest.raises(ValueError, match="exactly 28 months"):
        horizon_calendar(days).count()


def test_a_missing_column_is_refused(spark, tmp_path):
    spark.createDataFrame([("5", "L5", 1)], "line string, line_label string, sort_rank int").write.parquet(
        str(tmp_path / "fab_lines.parquet"))
    assert "site_id" in SCHEMAS["fab_lines"].fieldNames()
    with pytest.raises(ValueError, match="lacks the columns site_id"):
        read_table(spark, str(tmp_path), "fab_lines")


def test_longer_lead_times_move_receipts_later(spark):
    same = jobs.lead_time_what_if(spark, data_dir("sf0.001"), days=0).collect()
    assert same and all(r.receipt_eq == pytest.approx(r.receipt_eq_late) for r in same)
    late = jobs.lead_time_what_if(spark, data_dir("sf0.001"), days=31).collect()
    assert {r[:3] for r in late} == {r[:3] for r in same}
    assert 0 < sum(r.receipt_eq_late for r in late) < sum(r.receipt_eq for r in late)


def test_a_load_counts_its_rows_while_writing(spark):
    flow = PlanFlow(spark, data_dir("odd"))
    counts = flow.load_counts
    rows = flow.sorted_out
    assert counts == {
        "stored": rows.where("storable").count(), "set_aside": rows.where("not storable").count(),
        **{f"without_{key}": rows.where(f"{key} is null").count() for key in ("product_adj", "line", "design_rule")}}
    assert counts["stored"] > 0 and counts["without_product_adj"] > 0
    flow.release()
    nothing = PlanFlow(spark, data_dir("odd"), plan_rows=read_table(spark, data_dir("odd"), "plan_rows").where("false"))
    assert not any(nothing.load_counts.values())
    nothing.release()
