"""Report and upload laws: subtotals add up, row counts, month labels."""

from pyspark.sql import functions as F

from helpers import data_dir
from planflow.config import DEFAULT_CONFIG, HORIZON_LENGTH
from planflow.plans import jobs
from planflow.plans.flow import PlanFlow


def test_unpivot_has_28_rows_per_prepared_row(spark):
    flow = PlanFlow(spark, data_dir("odd"))
    assert flow.long.count() == HORIZON_LENGTH * flow.prepared.count()
    assert flow.long.filter((F.col("ord") <= 0) & (F.col("val") != 0)).count() == 0


def test_shares_sum_to_one_without_prior_year_and_single_lead(spark):
    flow = PlanFlow(spark, data_dir("sf0.001"))
    alloc = flow.lag_allocation
    sums = alloc.groupBy("plan_id", "product", "line", "yearmonth", "tat_be").agg(F.sum("share").alias("s"))
    assert sums.filter(F.abs(F.col("s") - 1.0) > 1e-9).count() == 0


def test_line_subtotals_add_up(spark):
    df = jobs.pivot_line_process(spark, data_dir("sf0.01"))
    months = [f"m{m}" for m in DEFAULT_CONFIG.plan_months]
    detail = df.filter(F.col("proc_group") != "TOTAL").groupBy("plan_id", "fam1", "line_label").agg(
        *[F.sum(c).alias(c) for c in months]
    )
    total = df.filter(F.col("proc_group") == "TOTAL").select("plan_id", "fam1", "line_label", *[F.col(c).alias("t_" + c) for c in months])
    joined = detail.join(total, ["plan_id", "fam1", "line_label"], "full_outer")
    bad = joined.filter(
        F.exists(F.array(*[F.abs(F.col(c) - F.col("t_" + c)) for c in months]), lambda x: F.coalesce(x, F.lit(1.0)) > 1e-6)
    )
    assert bad.count() == 0
    # sort_no runs 1..n within each plan without gaps.
    gaps = df.groupBy("plan_id").agg((F.max("sort_no") - F.count(F.lit(1))).alias("g"))
    assert gaps.filter(F.col("g") != 0).count() == 0


def test_upload_body_sums_and_order(spark):
    folder = data_dir("sf0.001")
    measures = jobs.upload_measures(spark, folder)
    body = jobs.upload_body(spark, folder)
    keys = ["plan_id", "product", "site_id", "measure_name"]
    assert body.count() == measures.select(*keys).distinct().count()
    rows = body.orderBy("plan_id", "sort_no").collect()
    for a, b in zip(rows, rows[1:]):
        if a.plan_id != b.plan_id:
            continue
        ka = tuple((x is None, x or "") for x in (a.product, a.site_id, a.measure_name))
        kb = tuple((x is None, x or "") for x in (b.product, b.site_id, b.measure_name))
        assert ka <= kb
    names = {r.measure_name for r in measures.select("measure_name").distinct().collect()}
    assert names <= {
        "FABOutPlanOverride", "FABTATOverrideTwin", "FABYieldOverrideTwin", "PETransferOverride",
        "WHInPlanOverride", "EDSTATOverrideTwin", "EDSYieldOverrideTwin", "ASYYieldOverrideTwin",
        "TSTYieldOverrideTwin", "MODYieldOverrideTwin", "BETATOverrideTwin",
    }
    mod = measures.filter(F.col("measure_name") == "MODYieldOverrideTwin")
    assert mod.filter(F.col("v01") != 1.0).count() == 0


def test_layout_follows_block_sizes(spark):
    manifest = {(r.plan_id, r.block): r for r in jobs.report_layout(spark, data_dir("sf0.001")).collect()}
    for (plan, block), r in manifest.items():
        if block == "pivot_line_process":
            assert r.start_row == manifest[(plan, "pivot_hbm")].n_rows + 2
        if block == "pivot_er":
            assert r.marker == "ER" and r.marker_row == r.start_row - 1


def test_horizon_fails_without_28_months(spark):
    import datetime as dt

    import pytest
    from pyspark.errors import PySparkException

    from planflow.operators.horizon import horizon_calendar

    # Made-up calendar with one horizon month missing.
    days, d = [], dt.date(2025, 9, 1)
    while d <= dt.date(2027, 12, 31):
        if d.strftime("%Y%m") != "202611":
            days.append((d, d.strftime("%Y%m")))
        d += dt.timedelta(days=1)
    cal = spark.createDataFrame(days, "dateid date, fncmonth string")
    with pytest.raises((PySparkException, Exception)):
        horizon_calendar(cal).collect()
    full = spark.createDataFrame(
        days + [(dt.date(2026, 11, 1) + dt.timedelta(days=i), "202611") for i in range(30)], "dateid date, fncmonth string"
    )
    rows = horizon_calendar(full).orderBy("ord").collect()
    assert [r.ord for r in rows] == list(range(-3, 25))
    assert rows[0].month_col == "pre_m9" and rows[-1].month_col == "y1m12" and rows[14].n_days == 30
