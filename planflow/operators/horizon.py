"""The 28-month planning horizon and the wide-to-long turn of plan rows.

The horizon comes from the fiscal calendar: the distinct months between
September of the prior year and December of the year after, numbered -3..24.
It must hold exactly 28 months; the check is part of the plan (an error
expression), so it runs with the query instead of costing a separate job.

``unpivot_horizon`` turns each prepared row into 28 rows with one narrow
``inline`` generator and a broadcast join to the 28-row horizon, so the plan
is scanned once for all months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from planflow.config import (
    DEFAULT_CONFIG,
    HORIZON_LENGTH,
    MONTH_COLUMNS,
    PACKAGE_IN,
    WAFER_OUT,
    WAFER_TRANSFER,
    PlanConfig,
)
from planflow.functions.expressions import month_number, quarter_label


def horizon_calendar(fiscal_days: DataFrame, config: PlanConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per horizon month: yearmonth, ord (-3..24), month_col, n_days."""
    months = (
        fiscal_days.filter(F.col("fncmonth").between(config.horizon_start, config.horizon_end))
        .groupBy(F.col("fncmonth").alias("yearmonth"))
        .agg(F.count(F.lit(1)).cast("int").alias("n_days"))
    )
    found = months.count()  # a job of its own over the small calendar: a lazy check could be pruned away
    if found != HORIZON_LENGTH:
        raise ValueError(f"the planning horizon must hold exactly {HORIZON_LENGTH} months, not {found}")
    # At most one row per calendar month of the horizon: a single small window.
    pos = F.row_number().over(Window.orderBy("yearmonth"))
    cols = F.array(*[F.lit(c) for c in MONTH_COLUMNS])
    return (
        months.withColumn("_pos", pos)
        .select(
            "yearmonth",
            (F.col("_pos") - 4).cast("int").alias("ord"),
            F.element_at(cols, F.col("_pos").cast("int")).alias("month_col"),
            "n_days",
        )
    )


def unpivot_horizon(
    prepared: DataFrame, fiscal_days: DataFrame, config: PlanConfig = DEFAULT_CONFIG
) -> DataFrame:
    """28 rows per prepared row: month position, year-month and the cell value.

    Null cells give null ``val`` and are kept.
    """
    cells = F.array(
        *[
            F.struct(F.lit(i - 3).alias("ord"), F.col(c).alias("val"))
            for i, c in enumerate(MONTH_COLUMNS)
        ]
    )
    long = prepared.select(
        "plan_id", "sheet_row", "product_adj", "line", "design_rule", "measure",
        F.inline(cells),
    )
    horizon = F.broadcast(
        horizon_calendar(fiscal_days, config).select(F.col("ord").alias("_h_ord"), "yearmonth")
    )
    return long.join(horizon, long["ord"] == horizon["_h_ord"], "inner").select(
        "plan_id", "sheet_row", "product_adj", "line", "design_rule", "measure",
        F.col("ord").cast("int").alias("ord"), "yearmonth", "val",
    )


def measure_columns(long: DataFrame) -> DataFrame:
    """Spread the three quantity measures into wf_out, pkg_out and wf_p_e columns.

    A null value gives null in its own column and 0 in the other two.
    """
    rows = long.filter(F.col("measure").isin(WAFER_OUT, PACKAGE_IN, WAFER_TRANSFER))

    def pick(code: str):
        return F.when(F.col("measure") == code, F.col("val")).otherwise(F.lit(0.0))

    return rows.select(
        "plan_id", "sheet_row", "ord", "yearmonth", "product_adj", "line", "design_rule",
        pick(WAFER_OUT).alias("wf_out"),
        pick(PACKAGE_IN).alias("pkg_out"),
        pick(WAFER_TRANSFER).alias("wf_p_e"),
    )


def year_quarter(fiscal_days: DataFrame) -> DataFrame:
    """Year, month number and quarter label of every fiscal month."""
    months = fiscal_days.select(F.col("fncmonth").alias("yearmonth")).distinct()
    return months.select(
        "yearmonth",
        F.substring("yearmonth", 1, 4).alias("year"),
        month_number(F.col("yearmonth")).alias("month"),
        quarter_label(F.col("yearmonth")).alias("quarter"),
    )


# -- reference SQL (DuckDB dialect) used to test the operators above --------

_SQL_COLS = ", ".join(f"'{c}'" for c in MONTH_COLUMNS)
_SQL_PICK = " ".join(f"WHEN {i - 3} THEN p.{c}" for i, c in enumerate(MONTH_COLUMNS))

HORIZON_CTE_SQL = f"""
horizon_months AS (
  SELECT fncmonth AS yearmonth, CAST(count(*) AS INTEGER) AS n_days FROM fiscal_days
  WHERE fncmonth >= '{DEFAULT_CONFIG.horizon_start}' AND fncmonth <= '{DEFAULT_CONFIG.horizon_end}'
  GROUP BY fncmonth
),
horizon AS (
  SELECT yearmonth,
    CASE WHEN (SELECT count(*) FROM horizon_months) = {HORIZON_LENGTH}
      THEN CAST(row_number() OVER (ORDER BY yearmonth) - 4 AS INTEGER)
      ELSE error('horizon must hold {HORIZON_LENGTH} months') END AS ord,
    n_days
  FROM horizon_months
)"""

HORIZON_CALENDAR_SQL = "WITH " + HORIZON_CTE_SQL + f"""
SELECT yearmonth, ord, [{_SQL_COLS}][ord + 4] AS month_col, n_days FROM horizon"""

# Long form: prepared rows x horizon months, picking the month's column.
LONG_CTE_SQL = HORIZON_CTE_SQL + f""",
long AS (
  SELECT p.plan_id, p.sheet_row, p.product_adj, p.line, p.design_rule, p.measure, h.ord, h.yearmonth,
    CASE h.ord {_SQL_PICK} END AS val
  FROM prepared p CROSS JOIN horizon h
)"""

MEASURE_COLUMNS_CTE_SQL = f"""
measure_cols AS (
  SELECT plan_id, sheet_row, ord, yearmonth, product_adj, line, design_rule,
    CASE WHEN measure = '{WAFER_OUT}' THEN val ELSE 0 END AS wf_out,
    CASE WHEN measure = '{PACKAGE_IN}' THEN val ELSE 0 END AS pkg_out,
    CASE WHEN measure = '{WAFER_TRANSFER}' THEN val ELSE 0 END AS wf_p_e
  FROM long WHERE measure IN ('{WAFER_OUT}', '{PACKAGE_IN}', '{WAFER_TRANSFER}')
)"""

YEAR_QUARTER_SQL = """
SELECT yearmonth, substr(yearmonth, 1, 4) AS year, TRY_CAST(right(yearmonth, 2) AS INTEGER) AS month,
  CASE WHEN TRY_CAST(right(yearmonth, 2) AS INTEGER) BETWEEN 1 AND 12
    THEN 'Q' || CAST(CAST(ceil(TRY_CAST(right(yearmonth, 2) AS INTEGER) / 3.0) AS INTEGER) AS VARCHAR) END AS quarter
FROM (SELECT DISTINCT fncmonth AS yearmonth FROM fiscal_days)"""


def _with_long(select: str) -> str:
    from planflow.operators.prepare import PREPARED_CTE_SQL

    return "WITH " + PREPARED_CTE_SQL + "," + LONG_CTE_SQL + "\n" + select


UNPIVOT_HORIZON_SQL = _with_long(
    "SELECT plan_id, sheet_row, product_adj, line, design_rule, measure, ord, yearmonth, val FROM long"
)
MEASURE_COLUMNS_SQL = _with_long("").replace(
    LONG_CTE_SQL + "\n", LONG_CTE_SQL + "," + MEASURE_COLUMNS_CTE_SQL + "\n"
) + "SELECT * FROM measure_cols"
