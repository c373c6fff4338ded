"""Net receipt, net production and package receipt per plan and month.

The calculation reads the plan three ways -- quantity measures, lead times
and yields -- and combines them:

* X: monthly wafer-out, package-in and transfer totals with master data;
* A: the same groups' net wafers (out minus transfers);
* B: arrival shares from the lead times;
* C/Z: cumulative yield per product, line and month;
* Y: net receipt in the arrival month, from A x B x C.

X and A share one aggregation (same groups), so the quantity rows are
aggregated once.  Master data is broadcast after a bounded size check.
Aggregations combine map-side before the shuffle, so a product that holds a
large part of the rows does not overload one task.

``net_receipt`` keeps the months of a product and line together in arrays
until the end: what is shuffled, sorted and joined is then one row per
product and line, not one per month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planflow.config import (
    CUMULATIVE_YIELD, DEFAULT_CONFIG, ENGINEERING_CODE, LEAD_DAYS, MONTH_COLUMNS, PACKAGE_IN, WAFER_OUT, WAFER_TRANSFER, PlanConfig,
)
from planflow.functions.expressions import round_half_up
from planflow.operators.dimensions import small_side
from planflow.operators.horizon import measure_columns

GROUP_KEYS = ("plan_id", "fam1", "fam5", "line", "design_rule", "product", "version", "dr", "yearmonth", "netdie", "eq")


def _with_master(rows: DataFrame, info: DataFrame) -> DataFrame:
    """Attach product_info attributes by ``product_adj`` (left; null never matches)."""
    m = small_side(
        info.select(
            F.col("product").alias("_i_product"), "version", "dr", "fam1", "fam5", "eq", "netdie"
        )
    )
    return rows.join(m, rows["product_adj"] == m["_i_product"], "left").drop("_i_product")


def quantity_totals(long: DataFrame, info: DataFrame) -> DataFrame:
    """One aggregation for both X and A: all quantity sums per 11 group keys."""
    rows = _with_master(measure_columns(long), info).withColumnRenamed("product_adj", "product")
    return rows.groupBy(*GROUP_KEYS).agg(
        F.sum("wf_out").alias("wf_ttl"),
        F.sum("pkg_out").alias("pkg_out"),
        F.sum(F.col("pkg_out") * F.col("eq")).alias("pkg_out_eq"),
        F.sum("wf_p_e").alias("wf_p_e"),
        F.sum(F.col("wf_out") - F.col("wf_p_e")).alias("wf_net"),
    )


def monthly_totals(totals: DataFrame) -> DataFrame:
    return totals.select(*GROUP_KEYS, "wf_ttl", "pkg_out", "pkg_out_eq", "wf_p_e")


def net_output(totals: DataFrame) -> DataFrame:
    return totals.select(*GROUP_KEYS, "wf_ttl", "wf_net", "pkg_out")


def yield_by_month(long: DataFrame) -> DataFrame:
    """Cumulative yield rows, one per yield sheet row and month (not de-duplicated)."""
    return long.filter(F.col("measure") == CUMULATIVE_YIELD).select(
        "plan_id", F.col("product_adj").alias("product"), "line", "yearmonth", F.col("val").alias("tg")
    )


CORE_KEYS = ("plan_id", "fam1", "fam5", "line", "design_rule", "product", "version", "arrival", "eq")


def receipt_items(net_out: DataFrame, allocation: DataFrame, yields: DataFrame) -> DataFrame:
    """Every matching set of net output, arrival share and yield with an arrival month; ``term`` is what it adds to the receipt."""
    a = net_out.filter(~F.col("product").startswith(ENGINEERING_CODE))
    b = allocation.select(
        F.col("plan_id").alias("_b_plan"), F.col("product").alias("_b_product"),
        F.col("line").alias("_b_line"), F.col("yearmonth").alias("_b_month"),
        "arrival", "avail_share", F.col("tat_be"),
    )
    c = yields.select(
        F.col("plan_id").alias("_c_plan"), F.col("product").alias("_c_product"),
        F.col("line").alias("_c_line"), F.col("yearmonth").alias("_c_month"), "tg",
    )
    ab = a.join(
        b,
        (a["plan_id"] == b["_b_plan"]) & (a["product"] == b["_b_product"])
        & (a["line"] == b["_b_line"]) & (a["yearmonth"] == b["_b_month"]),
        "inner",
    )
    abc = ab.join(
        c,
        (ab["plan_id"] == c["_c_plan"]) & (ab["product"] == c["_c_product"])
        & (ab["line"] == c["_c_line"]) & (ab["yearmonth"] == c["_c_month"]),
        "inner",
    ).filter(F.col("arrival").isNotNull())
    return abc.withColumn("term", _term(F.col("wf_net"), F.col("tg")))


def _term(wf_net: Column, tg: Column) -> Column:
    """What the net wafers of one month add to the receipt (million units) of one arrival month."""
    units = wf_net * F.col("avail_share") * F.col("netdie") * tg * F.col("eq")
    return F.coalesce(round_half_up(units, 8) / F.lit(1e6), F.lit(0.0))


def net_receipt_core(
    net_out: DataFrame, allocation: DataFrame, yields: DataFrame, config: PlanConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Net receipt (million units) per product group and arrival month."""
    items = receipt_items(net_out, allocation, yields).filter(~F.col("arrival").startswith(config.prior_year))
    return items.groupBy(*CORE_KEYS).agg(
        round_half_up(F.sum("term"), 5).alias("receipt_meq"),
        F.max("tat_be").alias("tat_be"),
    )


# -- the whole calculation, with the months of a row in arrays ---------------

#: The measures that the calculation reads.
RECEIPT_MEASURES = (WAFER_OUT, PACKAGE_IN, WAFER_TRANSFER, LEAD_DAYS, CUMULATIVE_YIELD)
PRODUCT_LINE = ["plan_id", "product", "line"]
#: The numbers of the months in the arrays.
HORIZON = range(-3, len(MONTH_COLUMNS) - 3)


def quantity_series(prepared: DataFrame, info: DataFrame) -> DataFrame:
    """The sums of :func:`quantity_totals`, one row per plan, product, line and design rule, with an array over the horizon each."""

    def per_month(value) -> Column:
        return F.array(*[F.sum(value(F.col(c))) for c in MONTH_COLUMNS])

    def of(code: str):
        return lambda cell: F.when(F.col("measure") == code, cell).otherwise(F.lit(0.0))

    rows = prepared.filter(F.col("measure").isin(WAFER_OUT, PACKAGE_IN, WAFER_TRANSFER))
    sums = rows.groupBy("plan_id", "product_adj", "line", "design_rule").agg(
        per_month(of(WAFER_OUT)).alias("wf_ttl"), per_month(of(PACKAGE_IN)).alias("pkg_out"),
        per_month(of(WAFER_TRANSFER)).alias("wf_p_e"),
        per_month(lambda cell: of(WAFER_OUT)(cell) - of(WAFER_TRANSFER)(cell)).alias("wf_net"),
    )
    return _with_master(sums, info).withColumnRenamed("product_adj", "product")


def yield_series(prepared: DataFrame) -> DataFrame:
    """The yields of :func:`yield_by_month`, one row per yield sheet row with an array over the horizon."""
    return prepared.filter(F.col("measure") == CUMULATIVE_YIELD).select(
        "plan_id", F.col("product_adj").alias("product"), "line", F.array(*MONTH_COLUMNS).alias("tg"))


def received_by_month(
    series: DataFrame, allocation: DataFrame, yields: DataFrame, months: DataFrame, config: PlanConfig = DEFAULT_CONFIG
) -> DataFrame:
    """The receipts of :func:`net_receipt_core` in ``months``, as one list per plan, product and line.

    A list holds one entry per design rule and arrival month, and an entry without values for every month that has none.
    """
    shares = allocation.join(
        F.broadcast(months.select("yearmonth", F.col("ord").alias("_made"))), "yearmonth"
    ).drop("yearmonth").join(F.broadcast(_plan_months(months, config).select(F.col("yearmonth").alias("arrival"), "ord")), "arrival")
    made = series.filter(~F.col("product").startswith(ENGINEERING_CODE)).select(
        *PRODUCT_LINE, "design_rule", "wf_net", "netdie", "eq")
    items = made.join(yields, PRODUCT_LINE).join(
        shares.select(*PRODUCT_LINE, "_made", "ord", "avail_share", "tat_be"), PRODUCT_LINE)
    at = F.col("_made") + 3
    core = items.groupBy(*PRODUCT_LINE, "design_rule", "ord").agg(
        round_half_up(F.sum(_term(F.get("wf_net", at), F.get("tg", at))), 5).alias("receipt_meq"),
        F.max("tat_be").alias("tat_be"))
    lists = core.groupBy(*PRODUCT_LINE).agg(F.collect_list(F.struct("ord", "receipt_meq", "tat_be")).alias("received"))
    missing = F.array_except(F.array(*[F.lit(ord_) for ord_ in HORIZON]), F.col("received.ord"))
    return lists.withColumn("received", F.concat("received", F.transform(missing, _nothing_received)))


def _nothing_received(ord_: Column) -> Column:
    return F.struct(ord_.alias("ord"), F.lit(None).cast("double").alias("receipt_meq"), F.lit(None).cast("double").alias("tat_be"))


def _plan_months(months: DataFrame, config: PlanConfig) -> DataFrame:
    return months.filter(~F.col("yearmonth").startswith(config.prior_year))


def net_receipt(
    series: DataFrame, allocation: DataFrame, yields: DataFrame, months: DataFrame, config: PlanConfig = DEFAULT_CONFIG,
    labelled: DataFrame | None = None,
) -> DataFrame:
    """Per plan, product, line, design rule and plan month: wafers and receipts.

    X rows (monthly totals) are matched to Y (net receipt by arrival month)
    and Z (yield) on plan, product, line and month only, so rows repeat when
    matches repeat -- e.g. two yield rows of one product and line.

    ``labelled`` is ``series`` with further columns, which the result then has too: what depends on no month is looked up
    before rows become months.
    """
    labelled = series if labelled is None else labelled
    labels = [c for c in labelled.columns if c not in series.columns]
    y = received_by_month(series, allocation, yields, months, config)
    z = yields.filter((F.col("product") == ENGINEERING_CODE) | ~F.col("product").startswith(ENGINEERING_CODE))
    attributes = ("plan_id", "fam1", "fam5", "line", "design_rule", "product", "version", "dr", "netdie", "eq")
    values = ("tg", "wf_ttl", "pkg_out", "wf_p_e")
    received = F.coalesce("received", F.array(*[_nothing_received(F.lit(ord_)) for ord_ in HORIZON]))
    long = labelled.join(y, PRODUCT_LINE, "left").join(z, PRODUCT_LINE, "left").select(
        *attributes, *labels, *values, F.inline(received))
    rows = long.join(F.broadcast(_plan_months(months, config).select("ord", "yearmonth")), "ord").select(
        *attributes, *labels, "yearmonth", "receipt_meq", "tat_be", *[F.get(name, F.col("ord") + 3).alias(name) for name in values])
    production = (
        (F.col("wf_ttl") - F.col("wf_p_e")) * F.col("netdie") * F.col("tg") * F.col("eq") / F.lit(1e8)
    )
    return rows.select(
        *attributes,
        F.substring("yearmonth", 1, 4).alias("year"),
        "yearmonth",
        "tg",
        "wf_ttl",
        F.coalesce(F.col("pkg_out") * F.col("eq") / F.lit(1e5), F.lit(0.0)).alias("pkg_eq"),
        F.coalesce(F.col("receipt_meq") / F.lit(100.0), F.lit(0.0)).alias("receipt_eq"),
        "wf_p_e",
        F.coalesce(round_half_up(production, 7), F.lit(0.0)).alias("production_eq"),
        "tat_be",
        *labels,
    )


# -- reference SQL (DuckDB dialect) used to test the operators above --------
# Follows the definitions directly: separate X, A, B, C/Z, Y sub-queries.

_PRIOR = DEFAULT_CONFIG.prior_year

RECEIPT_CTE_SQL = f"""
info AS (
  SELECT product, max(version) AS version, max(dr) AS dr, max(fam1) AS fam1, max(user_fam1) AS user_fam1,
    max(user_fam2) AS user_fam2, max(eq) AS eq, max(fam5) AS fam5, max(netdie) AS netdie
  FROM product_master WHERE work_flag = 'Y' GROUP BY product
),
mc_info AS (
  SELECT m.plan_id, i.fam1, i.fam5, m.line, m.design_rule, m.product_adj AS product, i.version, i.dr,
    m.yearmonth, i.netdie, i.eq, m.wf_out, m.pkg_out, m.wf_p_e
  FROM measure_cols m LEFT JOIN info i ON i.product = m.product_adj
),
x_totals AS (
  SELECT plan_id, fam1, fam5, line, design_rule, product, version, dr, yearmonth, netdie, eq,
    sum(wf_out) AS wf_ttl, sum(pkg_out) AS pkg_out, sum(pkg_out * eq) AS pkg_out_eq, sum(wf_p_e) AS wf_p_e
  FROM mc_info GROUP BY ALL
),
a_net AS (
  SELECT plan_id, fam1, fam5, line, design_rule, product, version, dr, yearmonth, netdie, eq,
    sum(wf_out) AS wf_ttl, sum(wf_out - wf_p_e) AS wf_net, sum(pkg_out) AS pkg_out
  FROM mc_info GROUP BY ALL
),
c_yield AS (
  SELECT plan_id, product_adj AS product, line, yearmonth, val AS tg FROM long WHERE measure = '{CUMULATIVE_YIELD}'
),
y_core AS (
  SELECT a.plan_id, a.fam1, a.fam5, a.line, a.design_rule, a.product, a.version, b.arrival, a.eq,
    round(CAST(sum(coalesce(
      CAST(round(CAST(a.wf_net * b.avail_share * a.netdie * c.tg * a.eq AS DECIMAL(38,12)), 8) AS DOUBLE) / 1e6,
      0)) AS DECIMAL(38,12)), 5)::DOUBLE AS receipt_meq,
    max(b.tat_be) AS tat_be
  FROM a_net a
  JOIN lag_alloc b ON a.plan_id = b.plan_id AND a.product = b.product AND a.line = b.line AND a.yearmonth = b.yearmonth
  JOIN c_yield c ON a.plan_id = c.plan_id AND a.product = c.product AND a.line = c.line AND a.yearmonth = c.yearmonth
  WHERE a.product NOT LIKE '{ENGINEERING_CODE}%'
  GROUP BY a.plan_id, a.fam1, a.fam5, a.line, a.design_rule, a.product, a.version, b.arrival, a.eq
  HAVING b.arrival IS NOT NULL AND b.arrival NOT LIKE '{_PRIOR}%'
),
z_yield AS (
  SELECT * FROM c_yield WHERE product = '{ENGINEERING_CODE}' OR product NOT LIKE '{ENGINEERING_CODE}%'
),
net_rcpt AS (
  SELECT x.plan_id, x.fam1, x.fam5, x.line, x.design_rule, x.product, x.version, x.dr, x.netdie, x.eq,
    substr(x.yearmonth, 1, 4) AS year, x.yearmonth, z.tg, x.wf_ttl,
    coalesce(x.pkg_out_eq / 1e5, 0) AS pkg_eq,
    coalesce(y.receipt_meq / 100, 0) AS receipt_eq,
    x.wf_p_e,
    coalesce(CAST(round(CAST((x.wf_ttl - x.wf_p_e) * x.netdie * z.tg * x.eq / 1e8 AS DECIMAL(38,12)), 7) AS DOUBLE), 0)
      AS production_eq,
    y.tat_be
  FROM x_totals x
  LEFT JOIN y_core y ON x.plan_id = y.plan_id AND x.product = y.product AND x.line = y.line AND x.yearmonth = y.arrival
  LEFT JOIN z_yield z ON x.plan_id = z.plan_id AND x.product = z.product AND x.line = z.line AND x.yearmonth = z.yearmonth
  WHERE x.yearmonth NOT LIKE '{_PRIOR}%'
)"""


def _with_receipt(select: str) -> str:
    from planflow.operators.allocation import LAG_CTE_SQL
    from planflow.operators.horizon import LONG_CTE_SQL, MEASURE_COLUMNS_CTE_SQL
    from planflow.operators.prepare import PREPARED_CTE_SQL

    return (
        "WITH " + PREPARED_CTE_SQL + "," + LONG_CTE_SQL + "," + MEASURE_COLUMNS_CTE_SQL + ","
        + LAG_CTE_SQL + "," + RECEIPT_CTE_SQL + "\n" + select
    )


MONTHLY_TOTALS_SQL = _with_receipt("SELECT * FROM x_totals")
NET_OUTPUT_SQL = _with_receipt("SELECT * FROM a_net")
YIELD_BY_MONTH_SQL = _with_receipt("SELECT * FROM c_yield")
NET_RECEIPT_CORE_SQL = _with_receipt("SELECT * FROM y_core")
NET_RECEIPT_SQL = _with_receipt("SELECT * FROM net_rcpt")
