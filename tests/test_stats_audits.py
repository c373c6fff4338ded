"""Approximate statistics within their error bounds; audits against plain Python."""

import math
from collections import defaultdict

import pandas as pd
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from helpers import data_dir
from planflow.config import DEFAULT_CONFIG, MONTH_COLUMNS
from planflow.plans import jobs
from planflow.plans.flow import PlanFlow
from planflow.sources.tables import PlanTables


def test_lead_time_quantiles_within_rank_error(spark):
    folder = data_dir("sf0.01")
    got = {r.line: r for r in jobs.lead_time_quantiles(spark, folder).collect()}
    long = PlanFlow(spark, folder).long
    vals = defaultdict(list)
    rows = long.filter(
        (F.col("measure") == "C_TOT") & F.col("yearmonth").isin(*DEFAULT_CONFIG.plan_months)
        & F.col("val").isNotNull() & ~F.isnan("val")
    ).select("line", "val").collect()
    for r in rows:
        vals[r.line].append(r.val)
    assert set(got) == set(vals)
    for line, vs in vals.items():
        vs.sort()
        n = len(vs)
        assert got[line].n == n
        for q, v in ((0.5, got[line].p50), (0.9, got[line].p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vs) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9


def test_approx_products_within_tolerance(spark):
    folder = data_dir("sf0.01")
    got = {(r.line, r.yearmonth): r.n_products for r in jobs.approx_products_per_line(spark, folder).collect()}
    long = PlanFlow(spark, folder).long
    exact = (
        long.filter((F.col("measure") == "FAB_OUT") & F.col("yearmonth").isin(*DEFAULT_CONFIG.plan_months) & (F.col("val") > 0))
        .groupBy("line", "yearmonth").agg(F.countDistinct("product_adj").alias("n")).collect()
    )
    assert len(exact) == len(got)
    for r in exact:
        g = got[(r.line, r.yearmonth)]
        assert abs(g - r.n) <= (1 if r.n < 20 else 0.05 * r.n)


def _current_python(folder):
    rows = pq.read_table(f"{folder}/plan_rows.parquet").to_pylist()
    best = {}
    for r in rows:
        k = (r["plan_id"], r["sheet_row"])
        if k not in best or (r["exported_at"], r["row_id"]) > (best[k]["exported_at"], best[k]["row_id"]):
            best[k] = r
    return list(best.values())


def _cell(v):
    if v is None:
        return ("null",)
    if v != v:
        return ("nan",)
    return ("v", v)


def test_plan_key_duplicates_brute_force(spark):
    folder = data_dir("odd")
    groups = defaultdict(list)
    for r in _current_python(folder):
        if r["product"] is None or r["measure"] is None:
            continue
        groups[(r["plan_id"], r["product"], r["line"], r["design_rule"], r["measure"])].append(r)
    expected = {}
    for k, g in groups.items():
        if len(g) < 2:
            continue
        differ = any(len({_cell(r[c]) for r in g}) > 1 for c in MONTH_COLUMNS)
        expected[k] = (len(g), min(r["sheet_row"] for r in g), differ)
    got = {
        (r.plan_id, r.product, r.line, r.design_rule, r.measure): (r.n_rows, r.first_sheet_row, r.values_differ)
        for r in jobs.plan_key_duplicates(spark, folder).collect()
    }
    assert got == expected


def test_late_rows_brute_force(spark):
    folder = data_dir("sf0.1")
    rows = pq.read_table(f"{folder}/plan_rows.parquet", columns=["plan_id", "row_id", "exported_at"]).to_pandas()
    reg = pq.read_table(f"{folder}/plan_registry.parquet").to_pandas()
    m = rows.merge(reg[["plan_id", "submitted_at"]], on="plan_id")
    late = m[m["exported_at"] > m["submitted_at"] + pd.Timedelta(hours=24)]
    late = late.drop_duplicates(["row_id"])
    expected = {p: len(g) for p, g in late.groupby("plan_id")}
    got = {r.plan_id: r.n_late for r in jobs.late_rows(spark, folder).collect()}
    assert got == expected


def test_latest_final_plans_brute_force(spark):
    folder = data_dir("sf0.1")
    got = {(r.scenario, r.start_month): r.plan_id for r in jobs.latest_final_plans(spark, folder).collect()}
    reg = pq.read_table(f"{folder}/plan_registry.parquet").to_pandas()
    ids = set(pq.read_table(f"{folder}/plan_rows.parquet", columns=["plan_id"]).to_pandas()["plan_id"])
    import re

    def start(pid):
        m = re.search(r"20\d{2}(0[1-9]|1[0-2])", pid)
        return m.group(0) if m else "202601"

    cands = reg[(reg["status"] == "final") & reg["plan_id"].isin(ids)].copy()
    cands["start_month"] = cands["plan_id"].map(start)
    expected = {}
    for k, g in cands.groupby(["scenario", "start_month"]):
        best = sorted(g.itertuples(), key=lambda r: (r.submitted_at, r.version, r.plan_id))[-1]
        expected[k] = best.plan_id
    assert got == expected


def test_unmapped_and_fanout_consistent(spark):
    folder = data_dir("odd")
    flow = PlanFlow(spark, folder)
    prepared = flow.prepared
    unm = jobs.unmapped_products(spark, folder)
    n_null = prepared.filter(F.col("product_adj").isNull()).count()
    n_unmapped = unm.filter(F.col("reason") == "unmapped").agg(F.sum("n_rows")).first()[0] or 0
    assert n_null == n_unmapped
    fan = jobs.fanout_audit(spark, folder)
    assert fan.filter(F.col("n_rows") < 2).count() == 0


def test_conform_types_is_idempotent(spark):
    from planflow.operators.prepare import conform_types

    rows = PlanTables(spark, data_dir("odd")).plan_rows
    once = conform_types(rows)
    twice = conform_types(once)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    assert once.count() == rows.count()
