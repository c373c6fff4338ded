"""Physical plan shape: no all-pairs joins, filters reach the scan, small
lookups are broadcast, month pivots use explicit column lists."""

import re
from dataclasses import replace

import pytest
from helpers import data_dir

from planflow.config import DEFAULT_CONFIG
from planflow.operators.receipt import RECEIPT_MEASURES
from planflow.plans import jobs
from planflow.plans.flow import PlanFlow


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_net_receipt_plan_has_no_cross_join(spark):
    flow = PlanFlow(spark, data_dir("sf0.001"))
    text = _plan(flow.net_receipt)
    assert "CartesianProduct" not in text
    assert "BroadcastNestedLoopJoin" not in text
    assert re.search(r"PushedFilters: \[(IsNotNull\(\w+\), )*In\(measure", text)


def test_net_receipt_moves_no_single_months(spark):
    """Rows are shuffled by product and line, with their months together."""
    text = _plan(PlanFlow(spark, data_dir("sf0.001")).net_receipt)
    assert "hashpartitioning(plan_id" in text
    assert not re.search(r"hashpartitioning\(plan_id[^)]*(yearmonth|arrival)", text)


def test_only_cells_of_wanted_measures_are_compared(spark):
    """Rows of other measures go without their 28 cells into the comparison of exports."""
    text = _plan(PlanFlow(spark, data_dir("sf0.001"), replace(DEFAULT_CONFIG, measures=RECEIPT_MEASURES)).prepared_lazy)
    assert re.search(r"CASE WHEN measure#\d+ IN \([^)]*\) THEN (named_)?struct\(pre_m9", text)


def test_lead_time_lookup_is_broadcast(spark):
    flow = PlanFlow(spark, data_dir("sf0.001"))
    text = _plan(flow.lag_day_distribution)
    assert "BroadcastHashJoin [yearmonth" in text
    assert "EqualTo(measure,C_TOT)" in text


@pytest.fixture(scope="module")
def flow_with_receipts(spark):
    flow = PlanFlow(spark, data_dir("sf0.001"))
    flow.write_net_receipt()
    yield flow
    flow.release()


def test_reports_pivot_without_discovery_job(flow_with_receipts):
    text = _plan(flow_with_receipts.report("pivot_line_process"))
    assert "PivotFirst" not in text
    assert "CartesianProduct" not in text


@pytest.mark.parametrize("name", [
    "pivot_line_process", "crosstab_margins", "summary_by_year", "pkg_quarter_blocks", "pkg_userfam", "pkg_flash_rollup"])
def test_subtotals_read_the_receipts_once(flow_with_receipts, name):
    plan = flow_with_receipts.report(name)._jdf.queryExecution().sparkPlan()
    text, leaves = plan.toString(), plan.collectLeaves()
    scanned = [leaves.apply(i).relation().location().rootPaths().mkString() for i in range(leaves.size())]
    assert sum("net_receipt" in folder for folder in scanned) == 1
    assert "Union" not in text and text.count("Expand ") == 1


def test_receipts_are_matched_to_months_without_lists_per_month(spark):
    """The list of a product and line is spread once; no list is searched again for every month."""
    text = _plan(PlanFlow(spark, data_dir("sf0.001")).net_receipt)
    assert "Generate inline(coalesce(received" in text and "filter(received" not in text


def test_rows_that_become_months_keep_their_partitions(spark):
    assert "REPARTITION_BY_NUM" in _plan(PlanFlow(spark, data_dir("sf0.001")).net_receipt)


def test_a_single_report_does_not_store_the_receipts(spark, monkeypatch):
    stored = []
    cut = PlanFlow.cut
    monkeypatch.setattr(PlanFlow, "cut", lambda flow, df, name, *by: stored.append(name) or cut(flow, df, name, *by))
    jobs.pivot_er(spark, data_dir("sf0.001"))
    assert stored == ["prepared", "totals"]


def test_many_reports_share_stored_labels(spark):
    """Line labels and display ranks are looked up once, not for every report."""
    flow = PlanFlow(spark, data_dir("sf0.001"))
    flow.write_net_receipt()
    flow.write_report_base()
    text = _plan(flow.report("pivot_line_process"))
    assert "report_base" in text and "fab_lines" not in text
    flow.release()


def test_labels_are_looked_up_before_rows_become_months(spark):
    """After the months are spread, only their names are joined."""
    text = _plan(PlanFlow(spark, data_dir("sf0.001")).report("pivot_line_process"))
    assert text[:text.index("Generate inline(coalesce(received")].count("HashJoin") == 1


def test_rows_of_other_measures_are_compared_without_their_texts(spark):
    text = _plan(PlanFlow(spark, data_dir("sf0.001"), replace(DEFAULT_CONFIG, measures=RECEIPT_MEASURES)).prepared_lazy)
    assert re.search(r"struct\(exported_at[^)]*row_id[^)]*, _content#\d+\)", text)
