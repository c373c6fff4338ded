"""Plan versions: the plan of record per scenario and start month, and the
change in net receipt from one version to the next.

The registry has one row per plan version, so the windows here run over
registry rows (a handful per scenario and month), never over plan rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from planflow.config import DEFAULT_AXIS_START, DEFAULT_CONFIG, PlanConfig
from planflow.functions.expressions import plan_axis_start, sum_or_zero
from planflow.operators.dimensions import small_side


def _loaded_plans(plan_registry: DataFrame, plan_rows: DataFrame) -> DataFrame:
    """Registry rows whose plan has rows, with the start month of its month axis."""
    ids = plan_rows.select(F.col("plan_id").alias("_p_plan")).distinct()
    reg = plan_registry.join(ids, plan_registry["plan_id"] == ids["_p_plan"], "left_semi")
    return reg.withColumn("start_month", plan_axis_start(F.col("plan_id"), DEFAULT_AXIS_START))


def latest_final_plans(plan_registry: DataFrame, plan_rows: DataFrame) -> DataFrame:
    """The latest final version per (scenario, start month)."""
    reg = _loaded_plans(plan_registry, plan_rows).filter(F.col("status") == "final")
    w = Window.partitionBy("scenario", "start_month").orderBy(
        F.col("submitted_at").desc(), F.col("version").desc(), F.col("plan_id").desc()
    )
    return (
        reg.withColumn("_rn", F.row_number().over(w))
        .filter(F.col("_rn") == 1)
        .select("scenario", "start_month", "plan_id", "version", "submitted_at")
    )


def net_receipt_latest(net_receipt: DataFrame, latest: DataFrame) -> DataFrame:
    """Monthly totals per scenario and family from the plans of record only."""
    plans = small_side(latest.select(F.col("plan_id").alias("_l_plan"), "scenario", "start_month"))
    rows = net_receipt.join(plans, net_receipt["plan_id"] == plans["_l_plan"], "inner")
    return rows.groupBy("scenario", "start_month", "fam1", "yearmonth").agg(
        sum_or_zero(F.col("wf_ttl")).alias("wf_ttl"),
        sum_or_zero(F.col("receipt_eq")).alias("receipt_eq"),
        sum_or_zero(F.col("production_eq")).alias("production_eq"),
        sum_or_zero(F.col("pkg_eq")).alias("pkg_eq"),
        F.countDistinct("product").alias("n_products"),
    )


def version_pairs(plan_registry: DataFrame, plan_rows: DataFrame) -> DataFrame:
    """Each non-void loaded plan paired with the version before it in its group."""
    reg = _loaded_plans(plan_registry, plan_rows).filter(
        F.col("status").isNull() | (F.col("status") != "void")
    )
    w = Window.partitionBy("scenario", "start_month").orderBy("version", "submitted_at", "plan_id")
    return (
        reg.withColumn("prev_plan_id", F.lag("plan_id").over(w))
        .filter(F.col("prev_plan_id").isNotNull())
        .select("plan_id", "prev_plan_id")
    )


def plan_version_delta(net_receipt: DataFrame, pairs: DataFrame) -> DataFrame:
    """Net receipt per product and month of each plan against the version before it."""
    receipt = (
        net_receipt.filter(F.col("product").isNotNull())
        .groupBy("plan_id", "product", "yearmonth")
        .agg(F.sum("receipt_eq").alias("receipt"))
    )
    p = small_side(pairs)
    cur = receipt.join(p, "plan_id").select("plan_id", "prev_plan_id", "product", "yearmonth", "receipt")
    prev = receipt.withColumnRenamed("plan_id", "prev_plan_id").withColumnRenamed("receipt", "prev_receipt")
    prev = prev.join(p, "prev_plan_id").select("plan_id", "prev_plan_id", "product", "yearmonth", "prev_receipt")
    both = cur.join(prev, ["plan_id", "prev_plan_id", "product", "yearmonth"], "full_outer")
    return both.select(
        "plan_id", "prev_plan_id", "product", "yearmonth",
        F.coalesce(F.col("receipt"), F.lit(0.0)).alias("receipt_eq"),
        F.coalesce(F.col("prev_receipt"), F.lit(0.0)).alias("prev_receipt_eq"),
        (F.coalesce(F.col("receipt"), F.lit(0.0)) - F.coalesce(F.col("prev_receipt"), F.lit(0.0))).alias("delta"),
    )


def forecast_drift(monthly: DataFrame, latest: DataFrame, config: PlanConfig = DEFAULT_CONFIG) -> DataFrame:
    """How far earlier plans of record miss the latest one for the same month.

    ``monthly`` holds the totals of the plans of record (``latest``).  Of a scenario's plans that start no later than a
    month, the last one to start gives the final view of it; the others are compared with that by how many months ahead
    they start.  A plan without a row for a family and month forecasts zero.
    """
    months = F.explode(F.array(*[F.lit(m) for m in config.plan_months])).alias("month")
    views = latest.select("scenario", "start_month", months).where("start_month <= month").withColumn(
        "final_start", F.max("start_month").over(Window.partitionBy("scenario", "month"))
    ).where("start_month < final_start")
    families = monthly.groupBy(F.col("scenario").alias("_scenario"), "fam1").agg(  # at most plans x months entries each
        F.map_from_entries(F.collect_list(F.struct(F.concat("start_month", "yearmonth"), "receipt_eq"))).alias("forecasts")
    )
    forecast, final = (
        F.coalesce(F.try_element_at("forecasts", F.concat(start, "month")), F.lit(0.0)) for start in ("start_month", "final_start")
    )
    ahead = F.months_between(F.to_date("month", "yyyyMM"), F.to_date("start_month", "yyyyMM")).cast("int")
    compared = families.join(small_side(views), F.col("_scenario").eqNullSafe(F.col("scenario"))).select(
        "scenario", "fam1", ahead.alias("months_ahead"), forecast.alias("forecast"), final.alias("final")
    )
    return compared.groupBy("scenario", "fam1", "months_ahead").agg(
        F.count("*").alias("n_views"), F.sum("forecast").alias("forecast_eq"), F.sum("final").alias("final_eq"),
        F.sum(F.abs(F.col("forecast") - F.col("final"))).alias("abs_error_eq"),
    )


# -- reference SQL (DuckDB dialect) used to test the queries above ----------

_START = (
    f"CASE WHEN regexp_extract(plan_id, '(20[0-9]{{2}}(0[1-9]|1[0-2]))', 1) = '' THEN '{DEFAULT_AXIS_START}' "
    "ELSE regexp_extract(plan_id, '(20[0-9]{2}(0[1-9]|1[0-2]))', 1) END"
)

LOADED_PLANS_CTE_SQL = f"""
loaded AS (
  SELECT g.*, {_START} AS start_month FROM plan_registry g
  WHERE g.plan_id IN (SELECT DISTINCT plan_id FROM plan_rows)
),
record AS (
  SELECT scenario, start_month, plan_id, version, submitted_at FROM (
    SELECT *, row_number() OVER (PARTITION BY scenario, start_month
      ORDER BY submitted_at DESC, version DESC, plan_id DESC) AS rn
    FROM loaded WHERE status = 'final') WHERE rn = 1
)"""

_PAIRS_CTE_SQL = """
pairs AS (
  SELECT plan_id, prev_plan_id FROM (
    SELECT plan_id, lag(plan_id) OVER (PARTITION BY scenario, start_month ORDER BY version, submitted_at, plan_id) AS prev_plan_id
    FROM loaded WHERE status IS NULL OR status <> 'void') WHERE prev_plan_id IS NOT NULL
)"""

VERSION_PAIRS_CTE_SQL = LOADED_PLANS_CTE_SQL + "," + _PAIRS_CTE_SQL

LATEST_FINAL_PLANS_SQL = "WITH " + LOADED_PLANS_CTE_SQL + "\nSELECT * FROM record"


def _with_versions(select: str) -> str:
    from planflow.operators.receipt import _with_receipt

    return _with_receipt("").rstrip() + "," + LOADED_PLANS_CTE_SQL + "\n" + select


NET_RECEIPT_LATEST_SQL = _with_versions("""
SELECT r.scenario, r.start_month, n.fam1, n.yearmonth,
  coalesce(sum(n.wf_ttl), 0) AS wf_ttl, coalesce(sum(n.receipt_eq), 0) AS receipt_eq,
  coalesce(sum(n.production_eq), 0) AS production_eq, coalesce(sum(n.pkg_eq), 0) AS pkg_eq,
  count(DISTINCT n.product) AS n_products
FROM net_rcpt n JOIN record r ON r.plan_id = n.plan_id
GROUP BY r.scenario, r.start_month, n.fam1, n.yearmonth""")

PLAN_VERSION_DELTA_SQL = _with_versions(f"""
SELECT * FROM (WITH {_PAIRS_CTE_SQL},
rcpt AS (
  SELECT plan_id, product, yearmonth, sum(receipt_eq) AS receipt FROM net_rcpt WHERE product IS NOT NULL
  GROUP BY plan_id, product, yearmonth
),
keys AS (
  SELECT p.plan_id, p.prev_plan_id, r.product, r.yearmonth FROM pairs p JOIN rcpt r ON r.plan_id = p.plan_id
  UNION
  SELECT p.plan_id, p.prev_plan_id, r.product, r.yearmonth FROM pairs p JOIN rcpt r ON r.plan_id = p.prev_plan_id
)
SELECT k.plan_id, k.prev_plan_id, k.product, k.yearmonth,
  coalesce(c.receipt, 0) AS receipt_eq, coalesce(v.receipt, 0) AS prev_receipt_eq,
  coalesce(c.receipt, 0) - coalesce(v.receipt, 0) AS delta
FROM keys k
LEFT JOIN rcpt c ON c.plan_id = k.plan_id AND c.product = k.product AND c.yearmonth = k.yearmonth
LEFT JOIN rcpt v ON v.plan_id = k.prev_plan_id AND v.product = k.product AND v.yearmonth = k.yearmonth)""")

FORECAST_DRIFT_SQL = f"""
WITH latest AS ({LATEST_FINAL_PLANS_SQL}), monthly AS ({NET_RECEIPT_LATEST_SQL}),
months AS (SELECT unnest([{', '.join(f"'{m}'" for m in DEFAULT_CONFIG.plan_months)}]) AS m),
views AS (SELECT scenario, start_month, m FROM latest, months WHERE start_month <= m),
finals AS (SELECT scenario, m, max(start_month) AS final_start FROM views GROUP BY scenario, m),
families AS (SELECT DISTINCT scenario, fam1 FROM monthly),
compared AS (
  SELECT v.scenario, f.fam1, coalesce(a.receipt_eq, 0) AS forecast, coalesce(b.receipt_eq, 0) AS final,
    (CAST(v.m[:4] AS INT) - CAST(v.start_month[:4] AS INT)) * 12
      + CAST(v.m[5:] AS INT) - CAST(v.start_month[5:] AS INT) AS months_ahead
  FROM views v
  JOIN finals n ON n.scenario IS NOT DISTINCT FROM v.scenario AND n.m = v.m AND v.start_month < n.final_start
  JOIN families f ON f.scenario IS NOT DISTINCT FROM v.scenario
  LEFT JOIN monthly a ON a.scenario IS NOT DISTINCT FROM v.scenario AND a.fam1 IS NOT DISTINCT FROM f.fam1
    AND a.start_month = v.start_month AND a.yearmonth = v.m
  LEFT JOIN monthly b ON b.scenario IS NOT DISTINCT FROM v.scenario AND b.fam1 IS NOT DISTINCT FROM f.fam1
    AND b.start_month = n.final_start AND b.yearmonth = v.m
)
SELECT scenario, fam1, months_ahead, count(*) AS n_views, sum(forecast) AS forecast_eq, sum(final) AS final_eq,
  sum(abs(forecast - final)) AS abs_error_eq
FROM compared GROUP BY scenario, fam1, months_ahead"""
