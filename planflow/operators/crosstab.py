"""Crosstab building blocks for the summary reports.

A crosstab turns long rows ``(keys, yearmonth, value)`` into one row per key
with one column per month (or quarter, or year), using conditional sums over
an explicit column list in a single aggregation -- no pivot discovery job and
map-side partial aggregation.  Subtotals are aggregated again from the
(small) detail rows, and ``sort_no`` numbers each plan's rows with a window
partitioned by plan: a plan's report holds at most one row per combination
of family, line and process group, so these partitions stay small however
many sheet rows the plan has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from planflow.config import DEFAULT_CONFIG, TOTAL_LABEL, PlanConfig
from planflow.functions.expressions import normalize_line
from planflow.operators.dimensions import rank_of, small_side

RANK_UNLISTED = (1 << 31) - 1


def report_base(
    net_receipt: DataFrame,
    fab_lines: DataFrame,
    process_rules: DataFrame,
    display_orders: DataFrame,
) -> DataFrame:
    """net_receipt rows (or any with a line and a design rule) with line label, process groups and their display ranks."""
    lines = F.broadcast(
        fab_lines.select(F.col("line").alias("_l_line"), "line_label")
        .join(F.broadcast(rank_of(display_orders, "line_label", "line_label", "line_rank")), "line_label", "left")
    )
    rules = F.broadcast(
        process_rules.select(F.col("design_rule").alias("_p_rule"), "proc_group", "proc_group2")
        .join(F.broadcast(rank_of(display_orders, "proc_group", "proc_group", "pg_rank")), "proc_group", "left")
        .join(F.broadcast(rank_of(display_orders, "proc_group", "proc_group2", "pg2_rank")), "proc_group2", "left")
    )

    base = net_receipt.withColumn("_norm_line", normalize_line(F.col("line")))
    base = base.join(lines, base["_norm_line"] == lines["_l_line"], "left")
    base = base.join(rules, base["design_rule"] == rules["_p_rule"], "left")
    return base.drop("_norm_line", "_l_line", "_p_rule")


def with_month_codes(rows: DataFrame) -> DataFrame:
    """``rows`` with ``yearmonth`` as a number: the sums below compare it once for each of their columns."""
    return rows.withColumn("_month", F.col("yearmonth").try_cast("int"))


def month_sums(value: str, months, prefix: str = "m", scale: float | None = None) -> list:
    """One ``sum(value if yearmonth = m)`` column per month of :func:`with_month_codes` rows; 0 when none."""
    cols = []
    for m in months:
        s = F.coalesce(F.sum(F.when(F.col("_month") == int(m), F.col(value))), F.lit(0.0))
        if scale is not None:
            s = s / F.lit(scale)
        cols.append(s.alias(f"{prefix}{m}"))
    return cols


def quarter_names(config: PlanConfig = DEFAULT_CONFIG) -> list:
    return [f"q{y}_{q}" for y in config.plan_years for q in range(1, 5)]


def quarter_sums(value: str, config: PlanConfig = DEFAULT_CONFIG) -> list:
    """One column per (year, quarter) of the plan years, from :func:`with_month_codes` rows; 0 when none."""
    cols = []
    for y in config.plan_years:
        for q in range(1, 5):
            first = int(y) * 100 + 3 * q - 2
            s = F.coalesce(F.sum(F.when(F.col("_month").between(first, first + 2), F.col(value))), F.lit(0.0))
            cols.append(s.alias(f"q{y}_{q}"))
    return cols


def sum_columns(names) -> list:
    """Re-aggregate already pivoted columns (for subtotals)."""
    return [F.sum(c).alias(c) for c in names]


def with_subtotals(detail: DataFrame, keys, summed_over, values) -> DataFrame:
    """The rows of ``detail``, one for each combination of ``keys``, with their subtotals, from one aggregation.

    ``summed_over`` has the keys left out of each kind of subtotal.  There, text keys read ``TOTAL``, other keys are null,
    and ``_by_<key>`` is 0 in place of 1.
    """
    left_out = [k for k in keys if any(k in names for names in summed_over)]
    sets = [[F.col(k) for k in keys if k not in names] for names in ([], *summed_over)]
    rows = detail.groupingSets(sets, *keys).agg(
        *sum_columns(values), *[(1 - F.grouping(k)).alias(f"_by_{k}") for k in left_out])
    texts = [k for k in left_out if isinstance(detail.schema[k].dataType, StringType)]
    return rows.withColumns({k: F.when(F.col(f"_by_{k}") == 0, total_label()).otherwise(F.col(k)) for k in texts})


def add_columns(names) -> Column:
    total = None
    for c in names:
        total = F.col(c) if total is None else total + F.col(c)
    return total


def year_totals(df: DataFrame, config: PlanConfig, prefix: str = "m") -> DataFrame:
    """Add ``y<year>`` columns summing the month columns of each plan year."""
    cols = {}
    for y in config.plan_years:
        cols[f"y{y}"] = add_columns([f"{prefix}{y}{m:02d}" for m in range(1, 13)])
    return df.withColumns(cols)


def quarter_year_totals(df: DataFrame, config: PlanConfig) -> DataFrame:
    cols = {}
    for y in config.plan_years:
        cols[f"y{y}"] = add_columns([f"q{y}_{q}" for q in range(1, 5)])
    return df.withColumns(cols)


def number_rows(df: DataFrame, order) -> DataFrame:
    """``sort_no`` from 1 within each plan in the given order."""
    w = Window.partitionBy("plan_id").orderBy(*order)
    return df.withColumn("sort_no", F.row_number().over(w).cast("int"))


def listed_rank(display_orders: DataFrame, list_name: str, col: str, rank_col: str, df: DataFrame) -> DataFrame:
    """Attach the display rank of ``col``; unlisted values get a rank after all listed ones."""
    ranks = small_side(rank_of(display_orders, list_name, f"_{rank_col}_item", f"_{rank_col}_raw"))
    joined = df.join(ranks, df[col] == ranks[f"_{rank_col}_item"], "left")
    return joined.withColumn(
        rank_col, F.coalesce(F.col(f"_{rank_col}_raw"), F.lit(RANK_UNLISTED))
    ).drop(f"_{rank_col}_item", f"_{rank_col}_raw")


def total_label() -> Column:
    return F.lit(TOTAL_LABEL)
