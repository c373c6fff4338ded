"""The summary workbook of each plan: report blocks placed on sheets.

The blocks' rows are stored once; the place of each block follows from the row counts of those above it.  The sheets are
then a sparse grid: one row for every filled cell, with its address and a text or an unrounded number.
"""

from __future__ import annotations

import posixpath
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from planflow.operators.dimensions import small_side
from planflow.operators.reports import psi_columns
from planflow.plans.flow import PlanFlow
from planflow.sinks.tables import write_plan_table

# (sheet, block) in placement order; the start row of a block may depend on
# the row counts of the blocks above it on the same sheet.
LAYOUT_BLOCKS = (
    ("WF", "pivot_hbm"),
    ("WF", "pivot_line_process"),
    ("WF", "pivot_er"),
    ("receipt", "pivot_receipt"),
    ("receipt", "pivot_production"),
    ("summary", "summary_by_year"),
    ("package", "pkg_quarter_blocks"),
    ("package", "pkg_flash_leaf"),
    ("psi", "psi_wide"),
    ("psi", "psi_by_process"),
)
MARKERS = {"pivot_er": "ER", "pivot_production": "production"}
#: First column and count of the running numbers above the blocks of the PSI sheet.
COLUMN_NUMBERS = ((2, 49), (53, 13))
LEGACY_EXTRA_BLOCKS = (("package", "pkg_userfam"), ("package", "pkg_userfam_dr"), ("package", "pkg_flash_rollup"))


def block_columns(df: DataFrame) -> list[str]:
    """The columns of a block that stand on its sheet."""
    return [c for c in df.columns if c not in ("plan_id", "sort_no", "block")]


def block_rows(df: DataFrame, block: str) -> DataFrame:
    """A block's rows in ``sort_no`` order with their values as ``cells``, each a text or a number."""
    texts = {f.name for f in df.schema if isinstance(f.dataType, T.StringType)}
    cells = [F.struct(
        (F.col(c) if c in texts else F.lit(None).cast("string")).alias("text_value"),
        (F.lit(None) if c in texts else F.col(c)).cast("double").alias("number_value"),
    ) for c in block_columns(df)]
    return df.select("plan_id", F.lit(block).alias("block"), F.col("sort_no").cast("int").alias("row_no"),
                     F.array(*cells).alias("cells"))


def layout_manifest(counts: DataFrame, plans: DataFrame) -> DataFrame:
    """Start cell, size and marker cell of each block per plan, from row counts.

    ``counts`` holds (plan_id, block, n); ``plans`` the plan ids to lay out.
    """
    names = [b for _, b in LAYOUT_BLOCKS]
    wide = counts.groupBy("plan_id").pivot("block", names).agg(F.first("n"))
    wide = plans.join(wide, "plan_id", "left").na.fill(0, subset=names)

    def n(b):
        return F.col(b).cast("int")

    v = len(psi_columns())
    spec = [
        ("WF", "pivot_hbm", F.lit(0), 0),
        ("WF", "pivot_line_process", n("pivot_hbm") + 2, 0),
        ("WF", "pivot_er", n("pivot_line_process") + n("pivot_hbm") + 4, 0),
        ("receipt", "pivot_receipt", F.lit(0), 0),
        ("receipt", "pivot_production", n("pivot_receipt") + 2, 0),
        ("summary", "summary_by_year", F.lit(0), 0),
        ("package", "pkg_quarter_blocks", F.lit(0), 0),
        ("package", "pkg_flash_leaf", F.lit(0), 12),
        ("psi", "psi_wide", F.lit(1), 0),
        ("psi", "psi_by_process", F.lit(1), v + 4),
    ]
    entries = F.array(
        *[
            F.struct(
                F.lit(sheet).alias("sheet"), F.lit(block).alias("block"),
                start.cast("int").alias("start_row"), F.lit(col).cast("int").alias("start_col"),
                n(block).alias("n_rows"),
                F.lit(MARKERS.get(block)).cast("string").alias("marker"),
            )
            for sheet, block, start, col in spec
        ]
    )
    rows = wide.select("plan_id", F.inline(entries))
    marker_row = F.when(F.col("marker").isNotNull(), F.col("start_row") - 1).cast("int")
    return rows.withColumn("marker_row", marker_row)


def summary_blocks(flow: PlanFlow, legacy: bool = False) -> dict:
    names = [b for _, b in LAYOUT_BLOCKS]
    if legacy:
        names += [b for _, b in LEGACY_EXTRA_BLOCKS]
    return {name: flow.report(name) for name in names}


def _text(value) -> list:
    return [value.alias("text_value"), F.lit(None).cast("double").alias("number_value")]


def sheet_cells(rows: DataFrame, layout: DataFrame, columns: dict[str, list[str]]) -> DataFrame:
    """The filled cells of each plan's sheets, numbered from 0: headings, block values, markers and column numbers.

    ``rows`` are the blocks' rows, ``layout`` their places, ``columns`` the names that head each block.  A block without
    rows has its headings all the same, and null values leave no cell.
    """
    spark = rows.sparkSession
    names = spark.createDataFrame(
        [(block, i, name) for block, listed in columns.items() for i, name in enumerate(listed)],
        "block string, at int, name string")
    headings = layout.join(F.broadcast(names), "block").select(
        "plan_id", "sheet", F.col("start_row").alias("row_no"), (F.col("start_col") + F.col("at")).alias("col_no"),
        *_text(F.col("name")))
    places = small_side(layout.select("plan_id", "block", "sheet", "start_row", "start_col"))
    values = rows.join(places, ["plan_id", "block"]).select(
        "plan_id", "sheet", (F.col("start_row") + F.col("row_no")).alias("row_no"), "start_col",
        F.posexplode("cells").alias("at", "cell"),
    ).select("plan_id", "sheet", "row_no", (F.col("start_col") + F.col("at")).alias("col_no"), "cell.*").where(
        "text_value is not null or number_value is not null")
    markers = layout.where("marker is not null").select(
        "plan_id", "sheet", F.col("marker_row").alias("row_no"), F.lit(0).alias("col_no"), *_text(F.col("marker")))
    numbers = spark.createDataFrame(
        [(first + i, float(i + 1)) for first, count in COLUMN_NUMBERS for i in range(count)], "col_no int, number_value double")
    numbered = layout.where("block = 'psi_wide'").select("plan_id", "sheet").crossJoin(F.broadcast(numbers)).select(
        "plan_id", "sheet", F.lit(0).alias("row_no"), "col_no", F.lit(None).cast("string").alias("text_value"), "number_value")
    return headings.unionByName(values).unionByName(markers).unionByName(numbered)


class Summary(NamedTuple):
    """A written summary: the blocks' rows, the place of each block, and the cells of the sheets."""

    rows: DataFrame
    layout: DataFrame
    sheets: DataFrame


def write_summary(flow: PlanFlow, path: str, legacy: bool = False) -> Summary:
    """Write each plan's blocks, their layout and the sheets' cells; return the tables as read back."""
    flow.write_report_base()
    blocks = summary_blocks(flow, legacy)
    rows = write_plan_table(
        reduce(DataFrame.unionByName, [block_rows(df, name) for name, df in blocks.items()]),
        posixpath.join(path, "blocks"), ("block", "row_no"))
    counts = rows.groupBy("plan_id", "block").agg(F.count(F.lit(1)).alias("n"))
    layout = write_plan_table(
        layout_manifest(counts, flow.report_base.select("plan_id").distinct()), posixpath.join(path, "layout"),
        ("sheet", "start_col", "start_row"))
    placed = {name: block_columns(blocks[name]) for _, name in LAYOUT_BLOCKS}
    sheets = write_plan_table(
        sheet_cells(rows, layout, placed), posixpath.join(path, "sheets"), ("sheet", "row_no", "col_no"))
    return Summary(rows, layout, sheets)


# -- reference SQL (DuckDB dialect) used to test the layout ------------------


def _block_counts_sql() -> str:
    """Rows per plan and layout block, as (plan_id, block, n)."""
    from planflow.operators import reports

    block_sql = {
        "pivot_hbm": reports.PIVOT_HBM_SQL,
        "pivot_line_process": reports.PIVOT_LINE_PROCESS_SQL,
        "pivot_er": reports.PIVOT_ER_SQL,
        "pivot_receipt": reports.PIVOT_RECEIPT_SQL,
        "pivot_production": reports.PIVOT_PRODUCTION_SQL,
        "summary_by_year": reports.SUMMARY_BY_YEAR_SQL,
        "pkg_quarter_blocks": reports.PKG_QUARTER_BLOCKS_SQL,
        "pkg_flash_leaf": reports.PKG_FLASH_LEAF_SQL,
        "psi_wide": reports.PSI_WIDE_SQL,
        "psi_by_process": reports.PSI_BY_PROCESS_SQL,
    }
    return "\nUNION ALL\n".join(
        f"SELECT plan_id, '{name}' AS block, count(*) AS n FROM ({sql}) GROUP BY plan_id"
        for name, sql in block_sql.items()
    )


BLOCK_COUNTS_SQL = _block_counts_sql()


def _layout_sql() -> str:
    from planflow.operators import receipt, reports

    counts = BLOCK_COUNTS_SQL

    def n(block: str) -> str:
        return f"coalesce((SELECT n FROM counts c WHERE c.plan_id = p.plan_id AND c.block = '{block}'), 0)"

    v = len(reports.psi_columns())
    rows = [
        ("WF", "pivot_hbm", "0", 0),
        ("WF", "pivot_line_process", f"{n('pivot_hbm')} + 2", 0),
        ("WF", "pivot_er", f"{n('pivot_line_process')} + {n('pivot_hbm')} + 4", 0),
        ("receipt", "pivot_receipt", "0", 0),
        ("receipt", "pivot_production", f"{n('pivot_receipt')} + 2", 0),
        ("summary", "summary_by_year", "0", 0),
        ("package", "pkg_quarter_blocks", "0", 0),
        ("package", "pkg_flash_leaf", "0", 12),
        ("psi", "psi_wide", "1", 0),
        ("psi", "psi_by_process", "1", v + 4),
    ]
    selects = "\nUNION ALL\n".join(
        f"SELECT p.plan_id, '{sheet}' AS sheet, '{block}' AS block, CAST({start} AS INTEGER) AS start_row, "
        f"CAST({col} AS INTEGER) AS start_col, CAST({n(block)} AS INTEGER) AS n_rows, "
        + (f"'{MARKERS[block]}' AS marker, CAST({start} - 1 AS INTEGER) AS marker_row" if block in MARKERS
           else "CAST(NULL AS VARCHAR) AS marker, CAST(NULL AS INTEGER) AS marker_row")
        + " FROM plans p"
        for sheet, block, start, col in rows
    )
    plans = receipt.NET_RECEIPT_SQL
    return f"WITH counts AS ({counts}),\nplans AS (SELECT DISTINCT plan_id FROM ({plans}))\n{selects}"


REPORT_LAYOUT_SQL = _layout_sql()
