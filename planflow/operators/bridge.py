"""Why net receipt changed from one plan version to the next: product range, wafers, lead times or yield.

The previous version is turned into the new one in four steps, and every step's change in the receipt is its effect.
Products and lines do not affect one another, so no step needs a run over all rows: those that only one version can
calculate change over in the first step with their own receipts, and for the others the receipt is calculated from the
wafers, lead times and yields of the version that holds at each step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planflow.config import CUMULATIVE_YIELD, DEFAULT_CONFIG, LEAD_DAYS, WAFER_OUT, WAFER_TRANSFER, PlanConfig
from planflow.functions.expressions import round_half_up
from planflow.operators.dimensions import small_side
from planflow.operators.receipt import net_receipt_core

EFFECTS = ("range_effect", "wafer_effect", "lead_effect", "yield_effect")


def calculable(prepared: DataFrame) -> DataFrame:
    """``plan_id``, ``product``, ``line`` with both a lead-time row and a yield row."""
    has = {name: F.bool_or(F.col("measure") == code) for name, code in (("_lead", LEAD_DAYS), ("_yield", CUMULATIVE_YIELD))}
    rows = prepared.where(F.col("measure").isin(LEAD_DAYS, CUMULATIVE_YIELD))
    return rows.groupBy("plan_id", F.col("product_adj").alias("product"), "line").agg(
        *[found.alias(name) for name, found in has.items()]
    ).where("_lead and _yield").select("plan_id", "product", "line")


def receipt_bridge(
    net_out: DataFrame, allocation: DataFrame, yields: DataFrame, keys: DataFrame, pairs: DataFrame,
    config: PlanConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Receipts of both versions of each pair per product and arrival month, and the four effects between them.

    ``keys`` are the ``calculable`` products and lines, ``pairs`` has ``plan_id`` and ``prev_plan_id``.  The previous
    receipt plus the effects is the new receipt; months in which nothing is received or changed are left out.
    """
    pairs = small_side(pairs)

    def of_previous(rows: DataFrame) -> DataFrame:
        """Rows of previous versions under the plan id of the version that follows."""
        return rows.withColumnRenamed("plan_id", "prev_plan_id").join(pairs, "prev_plan_id").drop("prev_plan_id")

    on = ["plan_id", "product", "line"]
    both = keys.join(of_previous(keys), on, "left_semi").withColumn("in_both", F.lit(True))
    wafers = net_out.join(both, on, "left_semi")
    own = net_receipt_core(net_out, allocation, yields, config)
    new_wafers = net_receipt_core(wafers, of_previous(allocation), of_previous(yields), config)
    new_leads = net_receipt_core(wafers, allocation, of_previous(yields), config)

    def received(core: DataFrame, *points: Column | bool) -> DataFrame:
        """The receipts of ``core``, which hold at the given ones of the five points from the old to the new version."""
        value = F.col("receipt_meq") / 100
        return core.select("plan_id", "product", "arrival", *[
            F.when(F.lit(holds) if isinstance(holds, bool) else holds, value).otherwise(0.0).alias(f"at_{i}")
            for i, holds in enumerate(points)])

    in_both = F.col("in_both").isNotNull()
    parts = (
        received(of_previous(own).join(both, on, "left"), True, in_both, False, False, False),
        received(new_wafers, False, False, True, False, False),
        received(new_leads, False, False, False, True, False),
        received(own.join(both, on, "left"), False, ~in_both, ~in_both, ~in_both, True),
    )
    rows = parts[0].union(parts[1]).union(parts[2]).union(parts[3])
    sums = rows.groupBy("plan_id", "product", "arrival").agg(*[F.sum(f"at_{i}").alias(f"at_{i}") for i in range(5)])
    values = {
        "prev_receipt_eq": F.col("at_0"),
        **{effect: F.col(f"at_{i + 1}") - F.col(f"at_{i}") for i, effect in enumerate(EFFECTS)},
        "receipt_eq": F.col("at_4"),
    }
    return sums.join(pairs, "plan_id").select(
        "plan_id", "prev_plan_id", "product", "arrival", *[round_half_up(v, 7).alias(name) for name, v in values.items()]
    ).where(" or ".join(f"{name} <> 0" for name in values))


# -- reference SQL (DuckDB dialect) used to test the operator above ---------


def _bridge_sql() -> str:
    """Follows the definition: five whole plans per pair, each with some of its rows replaced, are calculated."""
    from planflow.operators.allocation import LAG_CTE_SQL
    from planflow.operators.horizon import LONG_CTE_SQL, MEASURE_COLUMNS_CTE_SQL
    from planflow.operators.prepare import PREPARED_CTE_SQL
    from planflow.operators.receipt import RECEIPT_CTE_SQL
    from planflow.operators.versions import VERSION_PAIRS_CTE_SQL

    effects = ",\n  ".join(f"round(p{i + 1} - p{i}, 7) AS {effect}" for i, effect in enumerate(EFFECTS))
    points = ", ".join(f"coalesce(sum(receipt_meq / 100) FILTER (point = {i}), 0) AS p{i}" for i in range(5))
    return f"""
WITH {VERSION_PAIRS_CTE_SQL},
stored AS (WITH {PREPARED_CTE_SQL} SELECT * FROM prepared),
usable AS (
  SELECT plan_id, product_adj, line FROM stored GROUP BY ALL
  HAVING count(*) FILTER (measure = '{LEAD_DAYS}') > 0 AND count(*) FILTER (measure = '{CUMULATIVE_YIELD}') > 0
),
sides AS (
  SELECT plan_id AS pair, plan_id AS side, prev_plan_id AS other, true AS is_new FROM pairs
  UNION ALL SELECT plan_id, prev_plan_id, plan_id, false FROM pairs
),
stepped AS (
  SELECT s.pair, s.is_new, r.*, CASE
      WHEN NOT EXISTS (FROM usable u WHERE u.plan_id = s.side AND u.product_adj = r.product_adj AND u.line = r.line)
        OR NOT EXISTS (FROM usable u WHERE u.plan_id = s.other AND u.product_adj = r.product_adj AND u.line = r.line) THEN 1
      WHEN r.measure IN ('{WAFER_OUT}', '{WAFER_TRANSFER}') THEN 2 WHEN r.measure = '{LEAD_DAYS}' THEN 3 ELSE 4 END AS step
  FROM sides s JOIN stored r ON r.plan_id = s.side
),
prepared AS (
  SELECT pair || '#' || point AS plan_id, s.* EXCLUDE (plan_id, pair, is_new, step)
  FROM stepped s, range(5) AS t(point) WHERE is_new = (point >= step)
),
{LONG_CTE_SQL},{MEASURE_COLUMNS_CTE_SQL},{LAG_CTE_SQL},{RECEIPT_CTE_SQL},
summed AS (
  SELECT plan_id[:-3] AS plan_id, product, arrival, {points}
  FROM (SELECT *, CAST(plan_id[-1:] AS INTEGER) AS point FROM y_core) GROUP BY ALL
)
SELECT s.plan_id, p.prev_plan_id, product, arrival, round(p0, 7) AS prev_receipt_eq,
  {effects}, round(p4, 7) AS receipt_eq
FROM summed s JOIN pairs p ON p.plan_id = s.plan_id
WHERE greatest(abs(p0), abs(p1), abs(p2), abs(p3), abs(p4)) > 1e-8"""


RECEIPT_BRIDGE_SQL = _bridge_sql()
