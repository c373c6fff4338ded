"""The summary report blocks of each plan.

* wafer, receipt and production crosstabs by family, line and process group
  with line subtotals (``pivot_line_process``, ``pivot_receipt``,
  ``pivot_production``), the engineering-product and stacked-memory variants
  (``pivot_er``, ``pivot_hbm``) and the margins used to drop all-zero rows;
* the yearly summary by family and coarse process group;
* package receipt by quarter (``pkg_*``) and the second-year monthly PSI.

Each report is one aggregation of the report base, a second, small one that
adds all subtotals to its rows, and a per-plan numbering window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planflow.config import DEFAULT_CONFIG, ENGINEERING_CODE, STACKED_MEMORY_CODE, PlanConfig
from planflow.functions.expressions import contains_code, sum_or_zero
from planflow.operators import crosstab as ct
from planflow.operators.dimensions import with_sites, small_side

#: The columns of the report base that the reports use.
BASE_COLUMNS = (
    "plan_id", "fam1", "product", "version", "line_label", "line_rank", "proc_group", "pg_rank", "proc_group2", "pg2_rank",
    "year", "yearmonth", "wf_ttl", "receipt_eq", "production_eq", "pkg_eq",
)

# -- line x process crosstabs ------------------------------------------------


def _ranked_line_rows(base: DataFrame) -> DataFrame:
    return base.filter(
        F.col("fam1").isNotNull()
        & F.col("line_label").isNotNull() & F.col("line_rank").isNotNull()
        & F.col("proc_group").isNotNull() & F.col("pg_rank").isNotNull()
    )


def _drop_zero_rows(detail: DataFrame, total_col: str = "_total") -> DataFrame:
    """Drop rows whose values total 0; rows whose values were all null stay."""
    return detail.filter(F.col(total_col).isNull() | (F.col(total_col) != 0)).drop(total_col)


def line_process_crosstab(
    base: DataFrame,
    value: str,
    config: PlanConfig = DEFAULT_CONFIG,
    with_year_totals: bool = True,
) -> DataFrame:
    """Crosstab of ``value`` by (fam1, line_label, proc_group) x plan months.

    Detail rows whose months total 0 are dropped before the line subtotals
    (``proc_group = 'TOTAL'``) are summed from the kept rows.
    """
    months = config.plan_months
    month_cols = [f"m{m}" for m in months]
    rows = _ranked_line_rows(base)
    keys = ("plan_id", "fam1", "line_label", "line_rank", "proc_group", "pg_rank")
    detail = ct.with_month_codes(rows).groupBy(*keys).agg(
        *ct.month_sums(value, months), F.sum(value).alias("_total")
    )
    detail = _drop_zero_rows(detail)
    both = ct.with_subtotals(detail, keys, [("proc_group", "pg_rank")], month_cols)
    numbered = ct.number_rows(both, ["fam1", "line_rank", "_by_proc_group", "pg_rank"])
    cols = ["plan_id", "sort_no", "fam1", "line_label", "proc_group", *month_cols]
    if with_year_totals:
        numbered = ct.year_totals(numbered, config)
        cols += [f"y{y}" for y in config.plan_years]
    return numbered.select(*cols)


def pivot_line_process(base: DataFrame, config: PlanConfig = DEFAULT_CONFIG) -> DataFrame:
    return line_process_crosstab(base, "wf_ttl", config)


def pivot_receipt(base: DataFrame, config: PlanConfig = DEFAULT_CONFIG) -> DataFrame:
    return line_process_crosstab(base, "receipt_eq", config)


def pivot_production(base: DataFrame, config: PlanConfig = DEFAULT_CONFIG) -> DataFrame:
    return line_process_crosstab(base, "production_eq", config)


def pivot_er(base: DataFrame, config: PlanConfig = DEFAULT_CONFIG) -> DataFrame:
    """Wafer crosstab of products whose code contains 'ER' anywhere."""
    rows = base.filter(contains_code(F.col("product"), ENGINEERING_CODE))
    return line_process_crosstab(rows, "wf_ttl", config, with_year_totals=False)


def pivot_hbm(base: DataFrame, config: PlanConfig = DEFAULT_CONFIG) -> DataFrame:
    """Stacked-memory wafer crosstab by (fam1, proc_group); fam1 then shown as 'HBM'."""
    months = config.plan_months
    month_cols = [f"m{m}" for m in months]
    rows = base.filter(
        contains_code(F.col("product"), STACKED_MEMORY_CODE)
        & F.col("fam1").isNotNull()
        & F.col("proc_group").isNotNull() & F.col("pg_rank").isNotNull()
    )
    detail = ct.with_month_codes(rows).groupBy("plan_id", "fam1", "proc_group", "pg_rank").agg(
        *ct.month_sums("wf_ttl", months), F.sum("wf_ttl").alias("_total")
    )
    detail = _drop_zero_rows(detail)
    numbered = ct.year_totals(ct.number_rows(detail, ["fam1", "pg_rank"]), config)
    return numbered.select(
        "plan_id", "sort_no", F.lit(STACKED_MEMORY_CODE).alias("fam1"), "proc_group",
        *month_cols, *[f"y{y}" for y in config.plan_years],
    )


def crosstab_margins(base: DataFrame, config: PlanConfig = DEFAULT_CONFIG) -> DataFrame:
    """Row totals of the wafer crosstab and the plan's grand total."""
    rows = _ranked_line_rows(base).filter(F.col("yearmonth").isin(*config.plan_months))
    keys = ("fam1", "line_label", "proc_group")
    totals = rows.groupingSets([["plan_id", *keys], ["plan_id"]], "plan_id", *keys).agg(
        (F.grouping("fam1") == 1).alias("is_grand"), F.sum("wf_ttl").alias("total")
    )
    return totals.select("plan_id", *keys, "is_grand", "total")


# -- yearly summary ------------------------------------------------------------

SUMMARY_MEASURES = (("wf", "wf_ttl", 1000.0), ("receipt", "receipt_eq", None),
                    ("production", "production_eq", None), ("pkg", "pkg_eq", None))


def summary_by_year(base: DataFrame, config: PlanConfig = DEFAULT_CONFIG) -> DataFrame:
    """Yearly wafers (thousands), receipt, production and package per (fam1, proc_group2)."""
    rows = base.filter(F.col("fam1").isNotNull() & F.col("pg2_rank").isNotNull())
    value_cols, aggs = [], []
    for y in config.plan_years:
        for name, col, scale in SUMMARY_MEASURES:
            s = F.coalesce(F.sum(F.when(F.col("year") == y, F.col(col))), F.lit(0.0))
            if scale is not None:
                s = s / F.lit(scale)
            aggs.append(s.alias(f"{name}_{y}"))
            value_cols.append(f"{name}_{y}")
    keys = ("plan_id", "fam1", "proc_group2", "pg2_rank")
    both = ct.with_subtotals(rows.groupBy(*keys).agg(*aggs), keys, [("proc_group2", "pg2_rank")], value_cols)
    numbered = ct.number_rows(both, ["_by_proc_group2", "fam1", "pg2_rank"])
    return numbered.select("plan_id", "sort_no", "fam1", "proc_group2", *value_cols)


# -- package receipt by quarter ----------------------------------------------------


def pkg_quarter_blocks(base: DataFrame, config: PlanConfig = DEFAULT_CONFIG) -> DataFrame:
    """DRAM block and stacked-memory block of package receipt by quarter."""
    q = ct.quarter_names(config)
    rows = base.filter((F.col("fam1") == "DRAM") & F.col("pg2_rank").isNotNull())
    blocks = F.when(
        contains_code(F.col("product"), STACKED_MEMORY_CODE), F.array(F.lit("DRAM"), F.lit("HBM"))
    ).otherwise(F.array(F.lit("DRAM")))
    rows = rows.withColumn("block", F.explode(blocks))
    keys = ("plan_id", "block", "fam1", "proc_group2", "pg2_rank")
    detail = ct.with_month_codes(rows).groupBy(*keys).agg(*ct.quarter_sums("pkg_eq", config))
    both = ct.with_subtotals(detail, keys, [("proc_group2", "pg2_rank")], q)
    block_order = F.when(F.col("block") == "DRAM", 0).otherwise(1)
    numbered = ct.quarter_year_totals(
        ct.number_rows(both.withColumn("_block_order", block_order), ["_block_order", "_by_proc_group2", "pg2_rank"]),
        config,
    )
    return numbered.select(
        "plan_id", "block", "sort_no", "fam1", "proc_group2", *q, *[f"y{y}" for y in config.plan_years]
    )


def with_user_families(base: DataFrame, info: DataFrame) -> DataFrame:
    """Attach user_fam1 and user_fam2 of each row's product from product_info."""
    fams = small_side(info.select(F.col("product").alias("_u_product"), "user_fam1", "user_fam2"))
    return base.join(fams, base["product"] == fams["_u_product"], "left").drop("_u_product")


def pkg_userfam(
    base: DataFrame, info: DataFrame, display_orders: DataFrame, config: PlanConfig = DEFAULT_CONFIG
) -> DataFrame:
    """DRAM package receipt by quarter per user family (stacked memory excluded)."""
    q = ct.quarter_names(config)
    rows = with_user_families(base, info).filter(
        (F.col("fam1") == "DRAM")
        & F.col("user_fam1").isNotNull() & (F.col("user_fam1") != STACKED_MEMORY_CODE)
        & F.col("user_fam2").isNotNull()
    )
    keys = ("plan_id", "fam1", "user_fam1", "user_fam2")
    both = ct.with_subtotals(ct.with_month_codes(rows).groupBy(*keys).agg(*ct.quarter_sums("pkg_eq", config)), keys, [("user_fam2",)], q)
    both = ct.listed_rank(display_orders, "user_fam1", "user_fam1", "uf1_rank", both)
    numbered = ct.number_rows(
        both, ["fam1", "uf1_rank", "user_fam1", "_by_user_fam2", F.col("user_fam2").desc()]
    )
    numbered = ct.quarter_year_totals(numbered, config)
    return numbered.select(
        "plan_id", "sort_no", "fam1", "user_fam1", "user_fam2", *q, *[f"y{y}" for y in config.plan_years]
    )


def pkg_userfam_dr(base: DataFrame, info: DataFrame, config: PlanConfig = DEFAULT_CONFIG) -> DataFrame:
    """DRAM package receipt by quarter for DDR5/LPDDR5 families, by process group."""
    q = ct.quarter_names(config)
    rows = with_user_families(base, info).filter(
        (F.col("fam1") == "DRAM")
        & F.col("user_fam2").isin("DDR5", "LPDDR5")
        & F.col("user_fam1").isNotNull()
        & F.col("pg2_rank").isNotNull()
    )
    detail = ct.with_month_codes(rows).groupBy("plan_id", "fam1", "user_fam1", "user_fam2", "proc_group2", "pg2_rank").agg(
        *ct.quarter_sums("pkg_eq", config)
    )
    numbered = ct.number_rows(detail, ["fam1", "user_fam1", "user_fam2", "pg2_rank"])
    numbered = ct.quarter_year_totals(numbered, config)
    return numbered.select(
        "plan_id", "sort_no", "fam1", "user_fam1", "user_fam2", "proc_group2",
        *q, *[f"y{y}" for y in config.plan_years],
    )


def _flash_rows(base: DataFrame) -> DataFrame:
    return base.filter(
        (F.col("fam1") == "FLASH")
        & F.col("version").isNotNull() & (F.col("version") != "-")
        & F.col("pg2_rank").isNotNull()
    )


def pkg_flash_rollup(
    base: DataFrame, display_orders: DataFrame, config: PlanConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Flash package receipt by quarter with process and family subtotals."""
    q = ct.quarter_names(config)
    keys = ("plan_id", "fam1", "proc_group2", "pg2_rank", "version")
    rows = ct.with_subtotals(
        ct.with_month_codes(_flash_rows(base)).groupBy(*keys).agg(*ct.quarter_sums("pkg_eq", config)), keys,
        [("version",), ("proc_group2", "pg2_rank", "version")], q)
    rows = ct.listed_rank(display_orders, "version", "version", "v_rank", rows)
    numbered = ct.number_rows(rows, ["fam1", "_by_proc_group2", "pg2_rank", "_by_version", "v_rank", "version"])
    numbered = ct.quarter_year_totals(numbered, config)
    return numbered.select(
        "plan_id", "sort_no", "fam1", "proc_group2", "version", *q, *[f"y{y}" for y in config.plan_years]
    )


def pkg_flash_leaf(base: DataFrame, config: PlanConfig = DEFAULT_CONFIG) -> DataFrame:
    """Flash package receipt by quarter, detail rows only."""
    q = ct.quarter_names(config)
    detail = ct.with_month_codes(_flash_rows(base)).groupBy("plan_id", "fam1", "proc_group2", "pg2_rank", "version").agg(
        *ct.quarter_sums("pkg_eq", config)
    )
    numbered = ct.number_rows(detail, ["fam1", "pg2_rank", "version"])
    return numbered.select("plan_id", "sort_no", "fam1", "proc_group2", "version", *q)


# -- second-year PSI ------------------------------------------------------------------

PSI_MEASURES = (("wf_", "wf_ttl", 1000.0), ("prod_", "production_eq", None),
                ("rcpt_", "receipt_eq", None), ("pkg_", "pkg_eq", None))


def psi_columns(config: PlanConfig = DEFAULT_CONFIG) -> list:
    return [f"{p}{m}" for p, _, _ in PSI_MEASURES for m in config.second_year_months]


def psi_ranked(base: DataFrame, config: PlanConfig = DEFAULT_CONFIG) -> DataFrame:
    """The PSI table with the process group's display rank kept for roll-ups."""
    year = config.plan_years[1]
    rows = base.filter(
        (F.col("year") == year) & F.col("fam1").isNotNull() & F.col("version").isNotNull()
        & F.col("pg_rank").isNotNull()
    )
    aggs = []
    for prefix, col, scale in PSI_MEASURES:
        aggs += ct.month_sums(col, config.second_year_months, prefix=prefix, scale=scale)
    detail = ct.with_month_codes(rows).groupBy("plan_id", "fam1", "proc_group", "pg_rank", "version").agg(*aggs)
    numbered = ct.number_rows(detail, ["fam1", "pg_rank", "version"])
    return numbered.select("plan_id", "sort_no", "fam1", "proc_group", "version", "pg_rank", *psi_columns(config))


def psi_wide(base: DataFrame, config: PlanConfig = DEFAULT_CONFIG) -> DataFrame:
    """Second-year monthly wafers (thousands), production, receipt and package."""
    return psi_ranked(base, config).drop("pg_rank")


def psi_by_process(psi: DataFrame, config: PlanConfig = DEFAULT_CONFIG) -> DataFrame:
    """Second-year monthly wafers rolled up from the PSI table to (fam1, proc_group).

    ``psi`` is the table of :func:`psi_ranked`.
    """
    wf = [f"wf_{m}" for m in config.second_year_months]
    rolled = psi.groupBy("plan_id", "fam1", "proc_group", "pg_rank").agg(*ct.sum_columns(wf))
    numbered = ct.number_rows(rolled, ["fam1", "pg_rank"])
    return numbered.select("plan_id", "sort_no", "fam1", "proc_group", *wf)


# -- reference SQL (DuckDB dialect) used to test the reports above ----------

_CFG = DEFAULT_CONFIG
_YEARS = _CFG.plan_years


def _rank_sql(list_name: str) -> str:
    return f"(SELECT item, min(sort_rank) AS rk FROM display_orders WHERE list_name = '{list_name}' GROUP BY item)"


REPORT_BASE_CTE_SQL = f"""
report_base AS (
  SELECT n.*, l.line_label, p.proc_group, p.proc_group2, lr.rk AS line_rank, pr.rk AS pg_rank, p2.rk AS pg2_rank
  FROM net_rcpt n
  LEFT JOIN fab_lines l ON l.line = regexp_replace(regexp_replace(n.line, '^\\s+|\\s+$', '', 'g'), '^([0-9]+)\\.0$', '\\1')
  LEFT JOIN process_rules p ON p.design_rule = n.design_rule
  LEFT JOIN {_rank_sql('line_label')} lr ON lr.item = l.line_label
  LEFT JOIN {_rank_sql('proc_group')} pr ON pr.item = p.proc_group
  LEFT JOIN {_rank_sql('proc_group')} p2 ON p2.item = p.proc_group2
)"""


def _msum(value: str, months, prefix: str = "m", scale: str = "") -> str:
    return ", ".join(
        f"coalesce(sum(CASE WHEN yearmonth = '{m}' THEN {value} END), 0){scale} AS {prefix}{m}" for m in months
    )


def _qsum(value: str) -> str:
    parts = []
    for y in _YEARS:
        for q in range(1, 5):
            ms = ", ".join(f"'{y}{m:02d}'" for m in range(3 * q - 2, 3 * q + 1))
            parts.append(f"coalesce(sum(CASE WHEN yearmonth IN ({ms}) THEN {value} END), 0) AS q{y}_{q}")
    return ", ".join(parts)


_MCOLS = [f"m{m}" for m in _CFG.plan_months]
_QCOLS = [f"q{y}_{q}" for y in _YEARS for q in range(1, 5)]
_YM = ", ".join(f"({' + '.join(f'm{y}{m:02d}' for m in range(1, 13))}) AS y{y}" for y in _YEARS)
_YQ = ", ".join(f"({' + '.join(f'q{y}_{q}' for q in range(1, 5))}) AS y{y}" for y in _YEARS)


def _with_reports(body: str) -> str:
    from planflow.operators.receipt import _with_receipt

    return _with_receipt("").rstrip() + "," + REPORT_BASE_CTE_SQL + ",\n" + body


def _line_process_sql(value: str, where: str = "", year_totals: bool = True) -> str:
    msum = ", ".join(f"sum({c}) AS {c}" for c in _MCOLS)
    body = f"""
detail AS (
  SELECT plan_id, fam1, line_label, line_rank, proc_group, pg_rank, {_msum(value, _CFG.plan_months)}, sum({value}) AS _total
  FROM report_base
  WHERE fam1 IS NOT NULL AND line_label IS NOT NULL AND line_rank IS NOT NULL
    AND proc_group IS NOT NULL AND pg_rank IS NOT NULL {where}
  GROUP BY plan_id, fam1, line_label, line_rank, proc_group, pg_rank
),
kept AS (SELECT * EXCLUDE (_total), 1 AS d FROM detail WHERE _total IS NULL OR _total <> 0),
sub AS (
  SELECT plan_id, fam1, line_label, line_rank, 'TOTAL' AS proc_group, CAST(NULL AS INTEGER) AS pg_rank, {msum}, 0 AS d
  FROM kept GROUP BY plan_id, fam1, line_label, line_rank
),
both_rows AS (SELECT * FROM kept UNION ALL BY NAME SELECT * FROM sub)
SELECT plan_id, CAST(row_number() OVER (PARTITION BY plan_id ORDER BY fam1, line_rank, d, pg_rank) AS INTEGER) AS sort_no,
  fam1, line_label, proc_group, {', '.join(_MCOLS)}{(', ' + _YM) if year_totals else ''}
FROM both_rows"""
    return _with_reports(body)


PIVOT_LINE_PROCESS_SQL = _line_process_sql("wf_ttl")
PIVOT_RECEIPT_SQL = _line_process_sql("receipt_eq")
PIVOT_PRODUCTION_SQL = _line_process_sql("production_eq")
PIVOT_ER_SQL = _line_process_sql("wf_ttl", "AND contains(product, 'ER')", year_totals=False)

PIVOT_HBM_SQL = _with_reports(f"""
detail AS (
  SELECT plan_id, fam1, proc_group, pg_rank, {_msum('wf_ttl', _CFG.plan_months)}, sum(wf_ttl) AS _total
  FROM report_base
  WHERE contains(product, 'HBM') AND fam1 IS NOT NULL AND proc_group IS NOT NULL AND pg_rank IS NOT NULL
  GROUP BY plan_id, fam1, proc_group, pg_rank
)
SELECT plan_id, CAST(row_number() OVER (PARTITION BY plan_id ORDER BY fam1, pg_rank) AS INTEGER) AS sort_no,
  'HBM' AS fam1, proc_group, {', '.join(_MCOLS)}, {_YM}
FROM detail WHERE _total IS NULL OR _total <> 0""")

CROSSTAB_MARGINS_SQL = _with_reports("""
detail AS (
  SELECT plan_id, fam1, line_label, proc_group, sum(wf_ttl) AS total
  FROM report_base
  WHERE fam1 IS NOT NULL AND line_label IS NOT NULL AND line_rank IS NOT NULL
    AND proc_group IS NOT NULL AND pg_rank IS NOT NULL
  GROUP BY plan_id, fam1, line_label, proc_group
)
SELECT plan_id, fam1, line_label, proc_group, false AS is_grand, total FROM detail
UNION ALL
SELECT plan_id, NULL, NULL, NULL, true, sum(total) FROM detail GROUP BY plan_id""")

_SUMMARY_VALS = [(f"{n}_{y}", c, s) for y in _YEARS for n, c, s in SUMMARY_MEASURES]
SUMMARY_BY_YEAR_SQL = _with_reports(f"""
detail AS (
  SELECT plan_id, fam1, proc_group2, pg2_rank,
    {', '.join(f"coalesce(sum(CASE WHEN year = '{n.split('_')[1]}' THEN {c} END), 0){' / ' + str(s) if s else ''} AS {n}" for n, c, s in _SUMMARY_VALS)}
  FROM report_base WHERE fam1 IS NOT NULL AND pg2_rank IS NOT NULL
  GROUP BY plan_id, fam1, proc_group2, pg2_rank
),
both_rows AS (
  SELECT *, 1 AS d FROM detail
  UNION ALL BY NAME
  SELECT plan_id, fam1, 'TOTAL' AS proc_group2, CAST(NULL AS INTEGER) AS pg2_rank,
    {', '.join(f'sum({n}) AS {n}' for n, _, _ in _SUMMARY_VALS)}, 0 AS d
  FROM detail GROUP BY plan_id, fam1
)
SELECT plan_id, CAST(row_number() OVER (PARTITION BY plan_id ORDER BY d, fam1, pg2_rank) AS INTEGER) AS sort_no,
  fam1, proc_group2, {', '.join(n for n, _, _ in _SUMMARY_VALS)}
FROM both_rows""")

_QSUMS = ", ".join(f"sum({c}) AS {c}" for c in _QCOLS)

PKG_QUARTER_BLOCKS_SQL = _with_reports(f"""
block_rows AS (
  SELECT *, 'DRAM' AS block FROM report_base WHERE fam1 = 'DRAM' AND pg2_rank IS NOT NULL
  UNION ALL
  SELECT *, 'HBM' AS block FROM report_base WHERE fam1 = 'DRAM' AND pg2_rank IS NOT NULL AND contains(product, 'HBM')
),
detail AS (
  SELECT plan_id, block, fam1, proc_group2, pg2_rank, {_qsum('pkg_eq')}, 1 AS d
  FROM block_rows GROUP BY plan_id, block, fam1, proc_group2, pg2_rank
),
both_rows AS (
  SELECT * FROM detail
  UNION ALL BY NAME
  SELECT plan_id, block, fam1, 'TOTAL' AS proc_group2, CAST(NULL AS INTEGER) AS pg2_rank, {_QSUMS}, 0 AS d
  FROM detail GROUP BY plan_id, block, fam1
)
SELECT plan_id, block,
  CAST(row_number() OVER (PARTITION BY plan_id ORDER BY CASE WHEN block = 'DRAM' THEN 0 ELSE 1 END, d, pg2_rank) AS INTEGER) AS sort_no,
  fam1, proc_group2, {', '.join(_QCOLS)}, {_YQ}
FROM both_rows""")

_USERFAM_CTE = """
uf AS (
  SELECT b.*, i.user_fam1, i.user_fam2 FROM report_base b LEFT JOIN info i ON i.product = b.product
)"""

PKG_USERFAM_SQL = _with_reports(_USERFAM_CTE + f""",
detail AS (
  SELECT plan_id, fam1, user_fam1, user_fam2, {_qsum('pkg_eq')}, 1 AS d
  FROM uf WHERE fam1 = 'DRAM' AND user_fam1 IS NOT NULL AND user_fam1 <> 'HBM' AND user_fam2 IS NOT NULL
  GROUP BY plan_id, fam1, user_fam1, user_fam2
),
both_rows AS (
  SELECT * FROM detail
  UNION ALL BY NAME
  SELECT plan_id, fam1, user_fam1, 'TOTAL' AS user_fam2, {_QSUMS}, 0 AS d FROM detail GROUP BY plan_id, fam1, user_fam1
),
ranked AS (
  SELECT r.*, coalesce(k.rk, 1000000) AS uf1_rank FROM both_rows r LEFT JOIN {_rank_sql('user_fam1')} k ON k.item = r.user_fam1
)
SELECT plan_id,
  CAST(row_number() OVER (PARTITION BY plan_id ORDER BY fam1, uf1_rank, user_fam1, d, user_fam2 DESC) AS INTEGER) AS sort_no,
  fam1, user_fam1, user_fam2, {', '.join(_QCOLS)}, {_YQ}
FROM ranked""")

PKG_USERFAM_DR_SQL = _with_reports(_USERFAM_CTE + f""",
detail AS (
  SELECT plan_id, fam1, user_fam1, user_fam2, proc_group2, pg2_rank, {_qsum('pkg_eq')}
  FROM uf WHERE fam1 = 'DRAM' AND user_fam2 IN ('DDR5', 'LPDDR5') AND user_fam1 IS NOT NULL AND pg2_rank IS NOT NULL
  GROUP BY plan_id, fam1, user_fam1, user_fam2, proc_group2, pg2_rank
)
SELECT plan_id,
  CAST(row_number() OVER (PARTITION BY plan_id ORDER BY fam1, user_fam1, user_fam2, pg2_rank) AS INTEGER) AS sort_no,
  fam1, user_fam1, user_fam2, proc_group2, {', '.join(_QCOLS)}, {_YQ}
FROM detail""")

_FLASH_DETAIL = f"""
detail AS (
  SELECT plan_id, fam1, proc_group2, pg2_rank, version, {_qsum('pkg_eq')}
  FROM report_base WHERE fam1 = 'FLASH' AND version IS NOT NULL AND version <> '-' AND pg2_rank IS NOT NULL
  GROUP BY plan_id, fam1, proc_group2, pg2_rank, version
)"""

PKG_FLASH_ROLLUP_SQL = _with_reports(_FLASH_DETAIL + f""",
both_rows AS (
  SELECT *, 1 AS pt, 1 AS vt FROM detail
  UNION ALL BY NAME
  SELECT plan_id, fam1, proc_group2, pg2_rank, 'TOTAL' AS version, {_QSUMS}, 1 AS pt, 0 AS vt
  FROM detail GROUP BY plan_id, fam1, proc_group2, pg2_rank
  UNION ALL BY NAME
  SELECT plan_id, fam1, 'TOTAL' AS proc_group2, CAST(NULL AS INTEGER) AS pg2_rank, 'TOTAL' AS version, {_QSUMS}, 0 AS pt, 0 AS vt
  FROM detail GROUP BY plan_id, fam1
),
ranked AS (
  SELECT r.*, coalesce(k.rk, 1000000) AS v_rank FROM both_rows r LEFT JOIN {_rank_sql('version')} k ON k.item = r.version
)
SELECT plan_id,
  CAST(row_number() OVER (PARTITION BY plan_id ORDER BY fam1, pt, pg2_rank, vt, v_rank, version) AS INTEGER) AS sort_no,
  fam1, proc_group2, version, {', '.join(_QCOLS)}, {_YQ}
FROM ranked""")

PKG_FLASH_LEAF_SQL = _with_reports(_FLASH_DETAIL + f"""
SELECT plan_id, CAST(row_number() OVER (PARTITION BY plan_id ORDER BY fam1, pg2_rank, version) AS INTEGER) AS sort_no,
  fam1, proc_group2, version, {', '.join(_QCOLS)}
FROM detail""")

_Y2 = _CFG.second_year_months
_PSI_SUMS = ", ".join(
    _msum(c, _Y2, prefix=p, scale=(f" / {s}" if s else "")) for p, c, s in PSI_MEASURES
)
_PSI_COLS = [f"{p}{m}" for p, _, _ in PSI_MEASURES for m in _Y2]
_PSI_CTE = f"""
psi AS (
  SELECT plan_id, fam1, proc_group, pg_rank, version, {_PSI_SUMS}
  FROM report_base WHERE year = '{_YEARS[1]}' AND fam1 IS NOT NULL AND version IS NOT NULL AND pg_rank IS NOT NULL
  GROUP BY plan_id, fam1, proc_group, pg_rank, version
)"""

PSI_WIDE_SQL = _with_reports(_PSI_CTE + f"""
SELECT plan_id, CAST(row_number() OVER (PARTITION BY plan_id ORDER BY fam1, pg_rank, version) AS INTEGER) AS sort_no,
  fam1, proc_group, version, {', '.join(_PSI_COLS)}
FROM psi""")

_WF = [f"wf_{m}" for m in _Y2]
PSI_BY_PROCESS_SQL = _with_reports(_PSI_CTE + f""",
rolled AS (
  SELECT plan_id, fam1, proc_group, pg_rank, {', '.join(f'sum({c}) AS {c}' for c in _WF)}
  FROM psi GROUP BY plan_id, fam1, proc_group, pg_rank
)
SELECT plan_id, CAST(row_number() OVER (PARTITION BY plan_id ORDER BY fam1, pg_rank) AS INTEGER) AS sort_no,
  fam1, proc_group, {', '.join(_WF)}
FROM rolled""")


# -- receipt by manufacturing site --------------------------------------------


def receipt_by_site(net_receipt: DataFrame, fab_lines: DataFrame) -> DataFrame:
    """Monthly wafers, net receipt, net production and package receipt per plan,
    site and family.

    The site of a line comes from the line table, falling back to the line
    itself, as in the upload.  One aggregation with map-side combining.
    """
    return with_sites(net_receipt, fab_lines).groupBy("plan_id", "site_id", "fam1", "yearmonth").agg(
        sum_or_zero(F.col("wf_ttl")).alias("wf_ttl"),
        sum_or_zero(F.col("receipt_eq")).alias("receipt_eq"),
        sum_or_zero(F.col("production_eq")).alias("production_eq"),
        sum_or_zero(F.col("pkg_eq")).alias("pkg_eq"),
        F.countDistinct("product").alias("n_products"),
    )


RECEIPT_BY_SITE_SQL = _with_reports("""
sites AS (
  SELECT l.line, coalesce(f.site_id, l.line) AS site_id
  FROM (SELECT DISTINCT line FROM net_rcpt) l LEFT JOIN fab_lines f ON f.line = l.line
)
SELECT n.plan_id, s.site_id, n.fam1, n.yearmonth,
  coalesce(sum(n.wf_ttl), 0) AS wf_ttl, coalesce(sum(n.receipt_eq), 0) AS receipt_eq,
  coalesce(sum(n.production_eq), 0) AS production_eq, coalesce(sum(n.pkg_eq), 0) AS pkg_eq,
  count(DISTINCT n.product) AS n_products
FROM net_rcpt n LEFT JOIN sites s ON s.line IS NOT DISTINCT FROM n.line
GROUP BY n.plan_id, s.site_id, n.fam1, n.yearmonth""")
