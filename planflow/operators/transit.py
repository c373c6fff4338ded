"""Between wafer output and receipt: output that is never received, and stock that is still under way."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planflow.config import DEFAULT_CONFIG, ENGINEERING_CODE, PlanConfig
from planflow.functions.expressions import round_half_up
from planflow.operators.receipt import _with_receipt, receipt_items

MONTH_KEYS = ("plan_id", "product", "line", "yearmonth")


def lost_output(
    net_out: DataFrame, allocation: DataFrame, yields: DataFrame, config: PlanConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Planned net wafers that add nothing to any receipt, per plan, product and line, with the first reason that applies.

    Lead times and yields are reduced to one row per month first, so repeated rows do not repeat the wafers.
    """
    first, last = config.plan_months[0], config.plan_months[-1]
    arrivals = allocation.groupBy(*MONTH_KEYS).agg(
        F.bool_or(F.col("arrival").isNotNull()).alias("arrives"),
        F.bool_or(F.coalesce(F.col("arrival").between(first, last), F.lit(False))).alias("in_time"))
    yielded = yields.groupBy(*MONTH_KEYS).agg(F.bool_or(F.col("tg").isNotNull()).alias("yields"))
    rows = net_out.where((F.col("yearmonth") >= first) & (round_half_up(F.col("wf_net"), 4) != 0))
    no = {name: ~F.coalesce(name, F.lit(False)) for name in ("arrives", "in_time", "yields")}
    reason = (
        F.when(F.col("product").isNull(), "no_product").when(F.col("product").startswith(ENGINEERING_CODE), "engineering")
        .when(F.col("line").isNull(), "no_line").when(no["arrives"], "no_lead_time").when(no["in_time"], "outside_horizon")
        .when(no["yields"], "no_yield").when(F.col("netdie").isNull() | F.col("eq").isNull(), "no_master")
    )
    found = rows.join(arrivals, list(MONTH_KEYS), "left").join(yielded, list(MONTH_KEYS), "left").withColumn("reason", reason)
    return found.where("reason is not null").groupBy("plan_id", "product", "line", "reason").agg(
        F.count_distinct("yearmonth").alias("n_months"), F.sum("wf_net").alias("wf_lost"))


def output_in_transit(
    net_out: DataFrame, allocation: DataFrame, yields: DataFrame, config: PlanConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Receipts made, received and still open at the end of every plan month, per plan and product.

    Items are summed up by the months in which they are made and received before they are spread over the months between.
    """
    value = F.sum(F.col("term") / 100).alias("value")
    items = receipt_items(net_out, allocation, yields).groupBy("plan_id", "product", "yearmonth", "arrival").agg(value)
    months = F.filter(F.array(*map(F.lit, config.plan_months)), lambda m: m.between(
        F.least("yearmonth", "arrival"), F.greatest("yearmonth", "arrival")))
    by_month = items.withColumn("month", F.explode(months))
    cases = {"made_eq": "yearmonth = month", "received_eq": "arrival = month", "open_eq": "yearmonth <= month and arrival > month"}
    sums = by_month.groupBy("plan_id", "product", F.col("month").alias("yearmonth")).agg(*[
        round_half_up(F.sum(F.when(F.expr(case), F.col("value")).otherwise(0.0)), 7).alias(name) for name, case in cases.items()])
    return sums.where(" or ".join(f"{name} <> 0" for name in cases))


# -- reference SQL (DuckDB dialect) used to test the operators above --------

_FIRST, _LAST = DEFAULT_CONFIG.plan_months[0], DEFAULT_CONFIG.plan_months[-1]
_SAME = "t.plan_id = o.plan_id AND t.product = o.product AND t.line = o.line AND t.yearmonth = o.yearmonth"

LOST_OUTPUT_SQL = _with_receipt(f"""
SELECT plan_id, product, line, reason, count(DISTINCT yearmonth) AS n_months, sum(wf_net) AS wf_lost FROM (
  SELECT o.*, CASE WHEN product IS NULL THEN 'no_product' WHEN product LIKE '{ENGINEERING_CODE}%' THEN 'engineering'
    WHEN line IS NULL THEN 'no_line'
    WHEN NOT EXISTS (SELECT 1 FROM lag_alloc t WHERE {_SAME} AND arrival IS NOT NULL) THEN 'no_lead_time'
    WHEN NOT EXISTS (SELECT 1 FROM lag_alloc t WHERE {_SAME} AND arrival BETWEEN '{_FIRST}' AND '{_LAST}') THEN 'outside_horizon'
    WHEN NOT EXISTS (SELECT 1 FROM c_yield t WHERE {_SAME} AND tg IS NOT NULL) THEN 'no_yield'
    WHEN netdie IS NULL OR eq IS NULL THEN 'no_master' END AS reason
  FROM a_net o WHERE yearmonth >= '{_FIRST}' AND round(wf_net, 4) <> 0)
WHERE reason IS NOT NULL GROUP BY ALL""")

OUTPUT_IN_TRANSIT_SQL = _with_receipt(f"""
SELECT * FROM (
  SELECT i.plan_id, i.product, m.fncmonth AS yearmonth,
    round(sum(CASE WHEN made = m.fncmonth THEN val ELSE 0 END), 7) AS made_eq,
    round(sum(CASE WHEN arrival = m.fncmonth THEN val ELSE 0 END), 7) AS received_eq,
    round(sum(CASE WHEN made <= m.fncmonth AND arrival > m.fncmonth THEN val ELSE 0 END), 7) AS open_eq
  FROM (
    SELECT a.plan_id, a.product, a.yearmonth AS made, b.arrival, coalesce(
      CAST(round(CAST(a.wf_net * b.avail_share * a.netdie * c.tg * a.eq AS DECIMAL(38,12)), 8) AS DOUBLE) / 1e6, 0) / 100 AS val
    FROM a_net a JOIN lag_alloc b USING (plan_id, product, line, yearmonth) JOIN c_yield c USING (plan_id, product, line, yearmonth)
    WHERE a.product NOT LIKE '{ENGINEERING_CODE}%' AND b.arrival IS NOT NULL) i,
    (SELECT DISTINCT fncmonth FROM fiscal_days WHERE fncmonth BETWEEN '{_FIRST}' AND '{_LAST}') m
  GROUP BY ALL)
WHERE made_eq <> 0 OR received_eq <> 0 OR open_eq <> 0""")
