"""Runnable jobs: each takes a session and the folder of input tables.

Every job returns a DataFrame.  Jobs whose result is a stored table (the
prepared plan, the net-receipt result, the loaded plan table...) write it
first and return the table as read back, which also cuts the lineage of
later steps.
"""

from __future__ import annotations

import logging
import posixpath
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planflow.config import DEFAULT_CONFIG, PlanConfig
from planflow.functions import expressions as X
from planflow.operators import (
    allocation, audits, bridge, dimensions, history, horizon, mapping_files, prepare, stats, transit, upload, versions,
)
from planflow.operators import reports as reports_ops
from planflow.operators.receipt import RECEIPT_MEASURES
from planflow.plans import refresh, report_book
from planflow.plans.flow import PlanFlow
from planflow.plans.query import prepared_rows_of, run_query
from planflow.sinks import current_table, plan_table
from planflow.sinks.files import write_mapping_tsv, write_upload_grid
from planflow.sinks.tables import output_table_path, run_table_path, write_plan_table
from planflow.sources.tables import PlanTables
from planflow.streaming import ingest

log = logging.getLogger(__name__)


#: For jobs that need nothing of a plan but its receipts.
RECEIPTS_ONLY = replace(DEFAULT_CONFIG, measures=RECEIPT_MEASURES)


def _flow(spark: SparkSession, tables_dir: str, config: PlanConfig = DEFAULT_CONFIG, **options) -> PlanFlow:
    return PlanFlow(spark, tables_dir, config, **options)


# -- reference SQL (DuckDB dialect) for the jobs defined only here ----------

NORMALIZE_LINE_SQL = """
SELECT line AS line_raw,
  regexp_replace(regexp_replace(line, '^\\s+|\\s+$', '', 'g'), '^([0-9]+)\\.0$', '\\1') AS line
FROM (SELECT DISTINCT line FROM plan_rows)"""

SAFE_LABEL_SQL = """
SELECT plan_id,
  regexp_replace(regexp_replace(plan_id, '^\\s+|\\s+$', '', 'g'), '[\\\\/:*?"<>|]+', '_', 'g') AS safe_id,
  regexp_replace(regexp_replace(label, '^\\s+|\\s+$', '', 'g'), '[\\\\/:*?"<>|]+', '_', 'g') AS safe_label
FROM plan_registry"""


LINE_TOTALS_SQL = """
SELECT line, yearmonth, SUM(wf_ttl) AS wf_ttl, SUM(receipt_eq) AS receipt_eq
FROM net_receipt WHERE plan_id = :plan_id GROUP BY line, yearmonth"""


# -- horizon and long form -------------------------------------------------


def horizon_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 28 planning months numbered -3..24 with plan column and day count."""
    return _flow(spark, tables_dir).calendar


def year_quarter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year, month number and quarter label of every fiscal month."""
    return horizon.year_quarter(PlanTables(spark, tables_dir).fiscal_days)


def unpivot_horizon(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prepared plan rows turned into one row per month."""
    return _flow(spark, tables_dir, materialize=False).long


def measure_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wafer-out, package-in and transfer columns of the quantity rows."""
    return horizon.measure_columns(_flow(spark, tables_dir, materialize=False).long)


# -- calculation -------------------------------------------------------------


def monthly_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly quantity totals per plan, product, line and design rule."""
    return _flow(spark, tables_dir, materialize=False).monthly_totals


def net_output(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly net wafer output (out minus transfers) per group."""
    return _flow(spark, tables_dir, materialize=False).net_output


def lag_day_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Output days per arrival month from the planned lead times."""
    return _flow(spark, tables_dir, materialize=False).lag_day_distribution


def lag_allocation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each month's output arriving in each month."""
    return _flow(spark, tables_dir).lag_allocation


def yield_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cumulative yield per plan, product, line and month."""
    return _flow(spark, tables_dir, materialize=False).yield_by_month


def net_receipt_core(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net receipt per product group in arrival months."""
    return _flow(spark, tables_dir).net_receipt_core


def net_receipt(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net receipt, production and package receipt; stored per plan."""
    flow = _flow(spark, tables_dir, RECEIPTS_ONLY)
    stored = flow.write_net_receipt(run_table_path(spark, tables_dir, "net_receipt"))
    flow.release()
    return stored


def net_receipt_refresh(spark: SparkSession, tables_dir: str, cutoff: str = "2026-11-20 00:00:00") -> DataFrame:
    """What the exports after ``cutoff`` (UTC) change: results are stored as of then and brought up to date with all rows."""
    store = run_table_path(spark, tables_dir, "net_receipt_refreshed")
    rows = PlanTables(spark, tables_dir).plan_rows
    moment = F.lit(cutoff + "+00:00").cast("timestamp")
    first = _flow(spark, tables_dir, plan_rows=rows.where(F.col("exported_at") <= moment))
    refresh.refresh_net_receipt(first, store)
    first.release()
    second = _flow(spark, tables_dir)
    return _stored(second, refresh.refresh_net_receipt(second, store), "net_receipt_changes")


def product_info(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One attribute row per product from its active master rows."""
    return dimensions.product_info(PlanTables(spark, tables_dir).product_master)


def master_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products whose active master rows disagree on an attribute."""
    return dimensions.master_conflicts(PlanTables(spark, tables_dir).product_master)


# -- preparation -------------------------------------------------------------


def prepare_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prepared rows of every plan; stored as one file set per plan."""
    prepared = _flow(spark, tables_dir, materialize=False).prepared_lazy
    return write_plan_table(prepared, run_table_path(spark, tables_dir, "prepared_plan"), ("measure", "sheet_row"))


def conform_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw plan rows with empty text and NaN cells turned into nulls."""
    return prepare.conform_types(PlanTables(spark, tables_dir).plan_rows)


def scan_plan_extent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each plan's current rows cut to the body between product rows."""
    return prepare.scan_plan_extent(PlanTables(spark, tables_dir).plan_rows)


def plan_intake_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which delivered or registered plans may run; fails if a table lacks a column."""
    t = PlanTables(spark, tables_dir)
    return prepare.intake_check(t.plan_rows, t.plan_map_rows, t.plan_registry)


def map_product_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plan rows with every matching mapping row (duplicates multiply)."""
    t = PlanTables(spark, tables_dir)
    return prepare.map_product_fanout(t.plan_rows, t.plan_map_rows)


def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null counts per column of each plan's prepared rows."""
    return prepare.null_profile(_flow(spark, tables_dir, materialize=False).prepared)


def normalize_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct raw line code with its normalised form."""
    raw = PlanTables(spark, tables_dir).plan_rows.select(F.col("line").alias("line_raw")).distinct()
    return raw.select("line_raw", X.normalize_line(F.col("line_raw")).alias("line"))


def site_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Site code of each plan line, the line itself when it has none."""
    flow = _flow(spark, tables_dir, materialize=False)
    lines = flow.prepared.select("line").distinct()
    return dimensions.site_lookup(lines, flow.tables.fab_lines)


def safe_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """File-name-safe forms of plan ids and labels."""
    reg = PlanTables(spark, tables_dir).plan_registry
    return reg.select(
        "plan_id",
        X.safe_label(F.col("plan_id")).alias("safe_id"),
        X.safe_label(F.col("label")).alias("safe_label"),
    )


def largest_plan_id(spark: SparkSession, tables_dir: str) -> str | None:
    """Plan id with the most raw rows (ties: smallest id); one value to the driver."""
    counts = PlanTables(spark, tables_dir).plan_rows.groupBy("plan_id").count()
    row = counts.orderBy(F.col("count").desc(), F.col("plan_id").asc()).select("plan_id").first()
    return row[0] if row else None


def plan_sql(
    spark: SparkSession, tables_dir: str, query: str = LINE_TOTALS_SQL, plan_id: str | None = None
) -> DataFrame:
    """A query text run on the plan results, with the plan id bound to ``:plan_id``; the largest plan unless one is given."""
    if plan_id is None:
        prepared = _flow(spark, tables_dir, materialize=False).prepared
        largest = prepared.groupBy("plan_id").count().orderBy(F.col("count").desc(), "plan_id").first()
        plan_id = largest and largest.plan_id
    return run_query(spark, tables_dir, query, plan_id)


def plan_slice(spark: SparkSession, tables_dir: str, plan_id: str | None = None) -> DataFrame:
    """One plan's prepared rows, the plan id bound as a query parameter.

    Without a plan id the plan holding the most rows is used.
    """
    if plan_id is None:
        plan_id = largest_plan_id(spark, tables_dir)
    return prepared_rows_of(spark, tables_dir, plan_id)


def _load(flow: PlanFlow) -> tuple[DataFrame, DataFrame]:
    """Store the plans' rows: the plan table and the quarantine table, as read back."""
    spark, tables_dir, suffix = flow.spark, flow.tables_dir, flow.table_suffix
    bad = plan_table.write_quarantine(flow.quarantined, plan_table.quarantine_table_path(spark, tables_dir, suffix))
    log.info("prepared rows of this load: %s", flow.load_counts)
    table = plan_table.plan_table_path(spark, tables_dir, suffix)
    return plan_table.load_plan_table(flow.prepared, table, flow.plan_rows.select("plan_id").distinct()), bad


def load_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Set aside the rows the numeric plan table cannot store and load the rest.

    The bad rows (with their infinite month columns) are written to the
    quarantine table, the good rows to the plan table; returns the quarantine
    table's rows of the plans loaded.
    """
    flow = _flow(spark, tables_dir)
    bad = _load(flow)[1]
    flow.release()
    return bad


# -- summary reports -----------------------------------------------------------


def _report(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    flow = _flow(spark, tables_dir, RECEIPTS_ONLY)
    flow.write_quantities()
    return _stored(flow, flow.report(name), name)


def _stored(flow: PlanFlow, result: DataFrame, name: str) -> DataFrame:
    """A small result, written and read back, so that what it was computed from can go."""
    path = run_table_path(flow.spark, flow.tables_dir, name)
    result.write.parquet(path)
    flow.release()
    return flow.spark.read.schema(result.schema).parquet(path)


def pivot_line_process(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wafer-out crosstab by family, line and process group with line subtotals."""
    return _report(spark, tables_dir, "pivot_line_process")


def pivot_receipt(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net-receipt crosstab by family, line and process group."""
    return _report(spark, tables_dir, "pivot_receipt")


def pivot_production(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net-production crosstab by family, line and process group."""
    return _report(spark, tables_dir, "pivot_production")


def pivot_er(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wafer-out crosstab of engineering products."""
    return _report(spark, tables_dir, "pivot_er")


def pivot_hbm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wafer-out crosstab of stacked-memory products by process group."""
    return _report(spark, tables_dir, "pivot_hbm")


def crosstab_margins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row and grand totals of the wafer crosstab."""
    return _report(spark, tables_dir, "crosstab_margins")


def summary_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly wafers, receipt, production and package by family and process group."""
    return _report(spark, tables_dir, "summary_by_year")


def pkg_quarter_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Package receipt by quarter: DRAM block and stacked-memory block."""
    return _report(spark, tables_dir, "pkg_quarter_blocks")


def pkg_userfam(spark: SparkSession, tables_dir: str) -> DataFrame:
    """DRAM package receipt by quarter per user family."""
    return _report(spark, tables_dir, "pkg_userfam")


def pkg_userfam_dr(spark: SparkSession, tables_dir: str) -> DataFrame:
    """DRAM package receipt by quarter for DDR5/LPDDR5 families by process group."""
    return _report(spark, tables_dir, "pkg_userfam_dr")


def pkg_flash_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flash package receipt by quarter with two subtotal levels."""
    return _report(spark, tables_dir, "pkg_flash_rollup")


def pkg_flash_leaf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flash package receipt by quarter, detail rows only."""
    return _report(spark, tables_dir, "pkg_flash_leaf")


def psi_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Second-year monthly PSI by family, process group and version."""
    return _report(spark, tables_dir, "psi_wide")


def receipt_by_site(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly wafers and receipts per plan, manufacturing site and family."""
    flow = _flow(spark, tables_dir, RECEIPTS_ONLY)
    return _stored(flow, reports_ops.receipt_by_site(flow.write_net_receipt(), flow.tables.fab_lines), "receipt_by_site")


def psi_by_process(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Second-year monthly wafers rolled up to family and process group."""
    return _report(spark, tables_dir, "psi_by_process")


# -- planning-system upload ----------------------------------------------------


def upload_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plan measures mapped to the eleven upload measures with site codes."""
    flow = _flow(spark, tables_dir, materialize=False)
    return upload.upload_measures(flow.prepared, flow.tables.fab_lines)


def upload_body(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upload body per plan: sums per product, site and measure, numbered."""
    flow = _flow(spark, tables_dir, materialize=False)
    return upload.upload_body(upload.upload_measures(flow.prepared, flow.tables.fab_lines))


def plan_month_axis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 24 upload month labels of each plan."""
    ids = PlanTables(spark, tables_dir).plan_rows.select("plan_id").distinct()
    return upload.plan_month_axis(ids)


def upload_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three header label rows of each plan's upload grid."""
    return upload.upload_headers(plan_month_axis(spark, tables_dir))


def upload_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write each plan's upload grid as a text file set; return the grid."""
    flow = _flow(spark, tables_dir, materialize=False)
    body = upload.upload_body(upload.upload_measures(flow.prepared, flow.tables.fab_lines))
    grid = upload.upload_grid(body, upload_headers(spark, tables_dir))
    return write_upload_grid(grid, run_table_path(spark, tables_dir, "upload"))


# -- audits --------------------------------------------------------------------


def fanout_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yield and lead-time keys held by several plan rows."""
    return audits.fanout_audit(_flow(spark, tables_dir, materialize=False).prepared)


def plan_key_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sheet keys repeated on several sheet rows of a plan."""
    return audits.plan_key_duplicates(PlanTables(spark, tables_dir).plan_rows)


def unmapped_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plan products lacking an adjusted code or master data."""
    flow = _flow(spark, tables_dir, materialize=False)
    return audits.unmapped_products(flow.prepared, flow.product_info)


def plan_row_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every export of each sheet row with its period of validity and what it changed."""
    return history.plan_row_history(PlanTables(spark, tables_dir).plan_rows)


def late_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows exported more than a day after their plan was submitted."""
    t = PlanTables(spark, tables_dir)
    return audits.late_rows(t.plan_rows, t.plan_registry)


# -- plan versions -------------------------------------------------------------


def latest_final_plans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The plan of record per scenario and start month."""
    t = PlanTables(spark, tables_dir)
    return versions.latest_final_plans(t.plan_registry, t.plan_rows)


def net_receipt_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly totals per scenario and family from the plans of record."""
    t = PlanTables(spark, tables_dir)
    latest = versions.latest_final_plans(t.plan_registry, t.plan_rows)
    flow = _flow(spark, tables_dir, RECEIPTS_ONLY, plans=latest)
    return _stored(flow, versions.net_receipt_latest(flow.write_net_receipt(), latest), "net_receipt_latest")


def forecast_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far earlier plans of record miss the latest one, by scenario, family and months ahead."""
    t = PlanTables(spark, tables_dir)
    return versions.forecast_drift(
        net_receipt_latest(spark, tables_dir), versions.latest_final_plans(t.plan_registry, t.plan_rows)
    )


def lead_time_what_if(spark: SparkSession, tables_dir: str, days: float = 7) -> DataFrame:
    """Monthly net receipt per plan and family as planned, and if all planned lead times grow by ``days``."""
    if days < 0:
        raise ValueError(f"days must not be below 0, not {days}")
    planned = _flow(spark, tables_dir, RECEIPTS_ONLY)
    return _both_receipts(
        planned, allocation.with_longer_lead(planned.prepared, days), ("plan_id", "fam1", "yearmonth"), "receipt_eq_late",
        "lead_time_what_if")


def _both_receipts(planned: PlanFlow, prepared: DataFrame, keys: tuple, name: str, stored_as: str) -> DataFrame:
    """Receipts as planned, and as column ``name`` those of other prepared rows, summed up by ``keys``."""
    other = _flow(planned.spark, planned.tables_dir, planned.config, prepared=prepared)
    nothing = F.lit(0.0)
    planned.write_quantities()
    other.write_quantities()
    rows = planned.net_receipt.select(*keys, "receipt_eq", nothing.alias(name)).union(
        other.net_receipt.select(*keys, nothing, "receipt_eq"))
    sums = rows.groupBy(*keys).agg(F.sum("receipt_eq").alias("receipt_eq"), F.sum(name).alias(name))
    found = _stored(planned, sums, stored_as)
    other.release()
    return found


def saved_mapping_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How receipts shift between products if the saved mapping list replaces the plans' own mapping sheets."""
    planned = _flow(spark, tables_dir, RECEIPTS_ONLY)
    remapped = mapping_files.with_saved_mapping(planned.prepared, mapping_list_after_edits(spark, tables_dir))
    return _both_receipts(
        planned, remapped, ("plan_id", "product", "yearmonth"), "receipt_eq_saved", "saved_mapping_impact")


def lost_output(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Planned wafer output that never shows up as net receipt, with the reason."""
    return _in_transit(spark, tables_dir, transit.lost_output)


def output_in_transit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month-end stock of each plan and product between wafer output and receipt."""
    return _in_transit(spark, tables_dir, transit.output_in_transit)


def _in_transit(spark: SparkSession, tables_dir: str, operator) -> DataFrame:
    flow = _flow(spark, tables_dir, RECEIPTS_ONLY)
    result = operator(flow.net_output, flow.lag_allocation, flow.yield_by_month, flow.config)
    return _stored(flow, result, operator.__name__)


def plan_version_delta(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change in net receipt per product and month against the previous version."""
    t = PlanTables(spark, tables_dir)
    pairs = versions.version_pairs(t.plan_registry, t.plan_rows)
    flow = _flow(spark, tables_dir, RECEIPTS_ONLY)
    return _stored(flow, versions.plan_version_delta(flow.write_net_receipt(), pairs), "plan_version_delta")


def receipt_bridge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What changed net receipt from the previous plan version: product range, wafers, lead times or yield."""
    t = PlanTables(spark, tables_dir)
    pairs = versions.version_pairs(t.plan_registry, t.plan_rows)
    plans = pairs.select("plan_id").union(pairs.select("prev_plan_id")).distinct()
    flow = _flow(spark, tables_dir, RECEIPTS_ONLY, plans=plans)
    pairs, *inputs = (  # each is read by several calculations
        flow.cut(df, name) for df, name in (
            (pairs, "version_pairs"), (flow.net_output, "net_output"), (flow.lag_allocation, "lag_allocation"),
            (flow.yield_by_month, "yields"), (bridge.calculable(flow.prepared), "calculable")))
    return _stored(flow, bridge.receipt_bridge(*inputs, pairs, flow.config), "receipt_bridge")


# -- approximate statistics ----------------------------------------------------


def lead_time_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of lead days per line."""
    return stats.lead_time_quantiles(_flow(spark, tables_dir, materialize=False).long)


def approx_products_per_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct products with wafer output per line and month."""
    return stats.approx_products_per_line(_flow(spark, tables_dir, materialize=False).long)


# -- mapping files ---------------------------------------------------------------


def decode_mapping_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded mapping file lines with each file's encoding."""
    return mapping_files.decode_mapping_files(PlanTables(spark, tables_dir).map_files)


def parse_mapping_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product to adjusted-product pairs parsed from the mapping files."""
    decoded = mapping_files.decode_mapping_files(PlanTables(spark, tables_dir).map_files)
    return mapping_files.parse_mapping_text(decoded)


def mapping_override(spark: SparkSession, tables_dir: str, file_id: int = 1) -> DataFrame:
    """Each plan's mapping: the given file when it has entries, else the plan's sheet."""
    flow = _flow(spark, tables_dir, materialize=False)
    parsed = parse_mapping_text(spark, tables_dir)
    products = flow.prepared.select("plan_id", "product").distinct()
    sheet = prepare.first_mapping(flow.tables.plan_map_rows)
    return mapping_files.mapping_override(products, sheet, mapping_files.file_mapping(parsed, file_id))


def mapping_list_after_edits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the edit requests to the list in the mapping files, save it as text and return it."""
    edits = PlanTables(spark, tables_dir).mapping_edits
    edited = mapping_files.edit_mapping(parse_mapping_text(spark, tables_dir), edits)
    return write_mapping_tsv(edited, run_table_path(spark, tables_dir, "product_mapping"))


# -- stored tables and whole runs ------------------------------------------------


def plan_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load prepared rows into the plan table (per-plan partitions) and the
    rows it cannot store into the quarantine table; return the plan table."""
    flow = _flow(spark, tables_dir)
    loaded = _load(flow)[0]
    flow.release()
    return loaded


def plan_upsert_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the exported rows into the current-rows table; return the table."""
    path = output_table_path(spark, tables_dir, "plan_current")
    current_table.merge_into_current(PlanTables(spark, tables_dir).plan_rows, path)
    return current_table.read_current(spark, path)


def _summary(spark: SparkSession, tables_dir: str) -> report_book.Summary:
    flow = _flow(spark, tables_dir, RECEIPTS_ONLY)
    flow.write_quantities()
    written = report_book.write_summary(flow, run_table_path(spark, tables_dir, "summary"))
    flow.release()
    return written


def report_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write each plan's report blocks and placement manifest; return the manifest."""
    return _summary(spark, tables_dir).layout


def summary_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write each plan's summary workbook; return the cells of its sheets."""
    return _summary(spark, tables_dir).sheets


def _stored_run(spark: SparkSession, tables_dir: str, legacy: bool) -> tuple[PlanFlow, dict[str, DataFrame]]:
    """Run everything; the flow and what was stored, by the name of its row count."""
    flow = _flow(spark, tables_dir, dedupe_mapping=not legacy)
    suffix = flow.table_suffix
    prepared, quarantine = _load(flow)
    result = flow.write_net_receipt(run_table_path(spark, tables_dir, "net_receipt" + suffix))
    name = "summary_legacy" if legacy else "summary"
    summary = report_book.write_summary(flow, run_table_path(spark, tables_dir, name), legacy)
    parts = {
        "n_prepared": prepared,
        "n_quarantined": quarantine,
        "n_result_rows": result,
        "n_report_rows": summary.rows.select("plan_id", "block").union(summary.layout.select("plan_id", F.lit("layout"))),
    }
    if not legacy:
        body = upload.upload_body(upload.upload_measures(prepared, flow.tables.fab_lines))
        ids = prepared.select("plan_id").distinct()
        grid = upload.upload_grid(body, upload.upload_headers(upload.plan_month_axis(ids)))
        grid = write_upload_grid(grid, run_table_path(spark, tables_dir, "upload"))
        parts["n_upload_rows"] = grid
    return flow, parts


def _with_counts(plans: DataFrame, parts: dict[str, DataFrame], path: str, flow: PlanFlow) -> DataFrame:
    """``plans`` with each part's number of rows per plan, stored and read back."""
    for name, part in parts.items():
        plans = plans.join(part.groupBy("plan_id").agg(F.count(F.lit(1)).alias(name)), "plan_id", "left")
    counted = plans.na.fill(0)
    counted.write.parquet(path)
    flow.release()
    return flow.spark.read.schema(counted.schema).parquet(path)


def _run(spark: SparkSession, tables_dir: str, legacy: bool) -> DataFrame:
    flow, parts = _stored_run(spark, tables_dir, legacy)
    plans = parts["n_prepared"].select("plan_id").distinct()
    return _with_counts(plans, parts, run_table_path(spark, tables_dir, "run_counts" + flow.table_suffix), flow)


def plan_run_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of both whole runs for every plan with exported rows; headings, markers and headers don't count."""
    runs = []
    for run, legacy in (("plan_run", False), ("plan_run_legacy", True)):
        flow, parts = _stored_run(spark, tables_dir, legacy)
        uncounted = ("layout", "pkg_flash_leaf") if legacy else ("layout",)
        parts = {
            "n_prepared": parts["n_prepared"], "n_quarantined": parts["n_quarantined"], "n_result": parts["n_result_rows"],
            "n_report": parts["n_report_rows"].where(~F.col("block").isin(*uncounted)),
            "n_upload": parts["n_prepared"].limit(0) if legacy else parts["n_upload_rows"].where("row_no > 3"),
        }
        plans = flow.tables.plan_rows.select("plan_id").distinct().withColumn("run", F.lit(run))
        runs.append(_with_counts(plans, parts, run_table_path(spark, tables_dir, "run_counts"), flow))
    return runs[0].unionByName(runs[1])


def _plan_run_sql() -> str:
    from planflow.operators.receipt import NET_RECEIPT_SQL
    from planflow.operators.upload import UPLOAD_BODY_SQL

    def per_plan(sql: str) -> str:
        return f"SELECT plan_id, count(*) AS n FROM ({sql}) GROUP BY plan_id"

    n_layout = len(report_book.LAYOUT_BLOCKS)
    return f"""
WITH p AS ({per_plan(prepare.PREPARE_PLAN_SQL)}),
q AS ({per_plan(prepare.LOAD_QUARANTINE_SQL)}),
r AS ({per_plan(NET_RECEIPT_SQL)}),
b AS (SELECT plan_id, sum(n) AS n FROM ({report_book.BLOCK_COUNTS_SQL}) GROUP BY plan_id),
u AS ({per_plan(UPLOAD_BODY_SQL)})
SELECT p.plan_id, p.n AS n_prepared, coalesce(q.n, 0) AS n_quarantined, coalesce(r.n, 0) AS n_result_rows,
  CAST(coalesce(b.n, 0) + CASE WHEN r.n IS NULL THEN 0 ELSE {n_layout} END AS BIGINT) AS n_report_rows,
  CAST(3 + coalesce(u.n, 0) AS BIGINT) AS n_upload_rows
FROM p LEFT JOIN q ON q.plan_id = p.plan_id LEFT JOIN r ON r.plan_id = p.plan_id
LEFT JOIN b ON b.plan_id = p.plan_id LEFT JOIN u ON u.plan_id = p.plan_id"""


# Row counts a whole run writes per plan, from the definitions of its parts.
PLAN_RUN_SQL = _plan_run_sql()


def plan_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole run per plan: load, net receipt, summary workbook, upload file.

    Returns one row per plan with the row counts of what was written.
    """
    return _run(spark, tables_dir, legacy=False)


def plan_run_legacy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Older run: mapping without de-duplication, quarantining loader, three
    extra package reports, no upload file."""
    return _run(spark, tables_dir, legacy=True)


# -- streams ---------------------------------------------------------------------


def _plan_rows_files(tables_dir: str) -> str:
    """Path pattern of the plan-rows table, be it one file or a folder of files."""
    return posixpath.join(tables_dir, "plan_rows.parquet*")


def _stream_checkpoint(table: str) -> str:
    """Stream progress is kept inside the table folder it feeds.

    The table and its checkpoint then share one lifecycle: a new or removed
    table never meets progress recorded for another.  Names starting with
    ``_`` are skipped when the table is read and untouched by per-plan writes.
    """
    return posixpath.join(table, "_stream_checkpoint")


def plan_stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream plan_rows into the current-rows table; return the table."""
    table = output_table_path(spark, tables_dir, "plan_current_stream")
    return ingest.ingest_plan_rows(spark, _plan_rows_files(tables_dir), table, _stream_checkpoint(table))


def stream_wafer_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream plan_rows and keep monthly wafer totals per plan; return the totals."""
    current = output_table_path(spark, tables_dir, "wafer_stream_current")
    totals = output_table_path(spark, tables_dir, "wafer_totals")
    return ingest.stream_wafer_totals(
        spark, _plan_rows_files(tables_dir), current, totals, _stream_checkpoint(totals)
    )
