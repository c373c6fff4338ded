"""Data-quality audits of the plan tables.

Each audit is one grouped aggregation with map-side partial aggregation, so
a product or plan that holds a large share of the rows is combined before
the shuffle instead of landing whole on one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planflow.config import CUMULATIVE_YIELD, LEAD_DAYS, MONTH_COLUMNS
from planflow.operators.dimensions import small_side
from planflow.operators.prepare import current_rows


def fanout_audit(prepared: DataFrame) -> DataFrame:
    """Yield and lead-time keys held by several rows (they multiply result rows)."""
    rows = prepared.filter(F.col("measure").isin(CUMULATIVE_YIELD, LEAD_DAYS))
    return (
        rows.groupBy("plan_id", "product_adj", "line", "measure")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.countDistinct("design_rule").alias("n_design_rules"),
            F.countDistinct("product").alias("n_products"),
        )
        .filter(F.col("n_rows") > 1)
    )


def _column_differs(c: str):
    """Within a group: two values differ (null equals only null; NaN equals NaN)."""
    non_null = F.count(c)
    return (F.min(c) != F.max(c)) | ((non_null > 0) & (non_null < F.count(F.lit(1))))


def plan_key_duplicates(plan_rows: DataFrame) -> DataFrame:
    """Sheet keys a plan repeats on several sheet rows, and whether values disagree."""
    rows = current_rows(plan_rows).filter(F.col("product").isNotNull() & F.col("measure").isNotNull())
    differs = None
    aggs = []
    for c in MONTH_COLUMNS:
        aggs.append(F.coalesce(_column_differs(c), F.lit(False)).alias(f"_d_{c}"))
    grouped = rows.groupBy("plan_id", "product", "line", "design_rule", "measure").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("sheet_row").alias("first_sheet_row"),
        *aggs,
    )
    for c in MONTH_COLUMNS:
        differs = F.col(f"_d_{c}") if differs is None else differs | F.col(f"_d_{c}")
    return grouped.filter(F.col("n_rows") > 1).select(
        "plan_id", "product", "line", "design_rule", "measure", "n_rows", "first_sheet_row",
        differs.alias("values_differ"),
    )


def unmapped_products(prepared: DataFrame, info: DataFrame) -> DataFrame:
    """Plan products without an adjusted code ('unmapped') or master data ('no_master')."""
    known = small_side(info.select(F.col("product").alias("_k_product")).distinct())
    joined = prepared.join(known, prepared["product_adj"] == known["_k_product"], "left")
    reason = F.when(F.col("product_adj").isNull(), F.lit("unmapped")).when(
        F.col("_k_product").isNull(), F.lit("no_master")
    )
    return (
        joined.withColumn("_reason", reason)
        .groupBy("plan_id", "product")
        .agg(F.max("_reason").alias("reason"), F.count(F.lit(1)).alias("n_rows"))
        .filter(F.col("reason").isNotNull())
    )


def late_rows(plan_rows: DataFrame, plan_registry: DataFrame) -> DataFrame:
    """Rows exported more than 24 hours after their plan was submitted."""
    reg = small_side(plan_registry.select(F.col("plan_id").alias("_r_plan"), "submitted_at"))
    joined = plan_rows.select("plan_id", "row_id", "exported_at").join(
        reg, F.col("plan_id") == F.col("_r_plan"), "inner"
    )
    late = joined.filter(F.col("exported_at") > F.col("submitted_at") + F.expr("INTERVAL 24 HOURS"))
    grouped = late.groupBy("plan_id", "submitted_at").agg(
        F.countDistinct("row_id").alias("n_late"),
        F.min("exported_at").alias("first_late"),
        F.max("exported_at").alias("last_late"),
    )
    delay = (F.unix_micros("last_late") - F.unix_micros("submitted_at")) / F.lit(3_600_000_000.0)
    return grouped.select("plan_id", "n_late", "first_late", "last_late", delay.alias("max_delay_hours"))


# -- reference SQL (DuckDB dialect) used to test the audits above -----------


def _with_prepared(select: str) -> str:
    from planflow.operators.prepare import PREPARED_CTE_SQL

    return "WITH " + PREPARED_CTE_SQL + "\n" + select


FANOUT_AUDIT_SQL = _with_prepared(f"""
SELECT plan_id, product_adj, line, measure, count(*) AS n_rows,
  count(DISTINCT design_rule) AS n_design_rules, count(DISTINCT product) AS n_products
FROM prepared WHERE measure IN ('{CUMULATIVE_YIELD}', '{LEAD_DAYS}')
GROUP BY plan_id, product_adj, line, measure HAVING count(*) > 1""")


def _key_duplicates_sql() -> str:
    from planflow.operators.prepare import CURRENT_ROWS_CTE_SQL

    differs = " OR ".join(
        f"count(DISTINCT {c}) > 1 OR (count({c}) > 0 AND count({c}) < count(*))" for c in MONTH_COLUMNS
    )
    return "WITH " + CURRENT_ROWS_CTE_SQL + f"""
SELECT plan_id, product, line, design_rule, measure, count(*) AS n_rows, min(sheet_row) AS first_sheet_row,
  ({differs}) AS values_differ
FROM current_rows WHERE product IS NOT NULL AND measure IS NOT NULL
GROUP BY plan_id, product, line, design_rule, measure HAVING count(*) > 1"""


PLAN_KEY_DUPLICATES_SQL = _key_duplicates_sql()

UNMAPPED_PRODUCTS_SQL = _with_prepared("""
SELECT p.plan_id, p.product,
  max(CASE WHEN p.product_adj IS NULL THEN 'unmapped' WHEN i.product IS NULL THEN 'no_master' END) AS reason,
  count(*) AS n_rows
FROM prepared p
LEFT JOIN (SELECT DISTINCT product FROM product_master WHERE work_flag = 'Y') i ON i.product = p.product_adj
GROUP BY p.plan_id, p.product
HAVING reason IS NOT NULL""")

LATE_ROWS_SQL = """
WITH late AS (
  SELECT DISTINCT r.plan_id, r.row_id, r.exported_at, g.submitted_at
  FROM plan_rows r JOIN plan_registry g ON g.plan_id = r.plan_id
  WHERE r.exported_at > g.submitted_at + INTERVAL 24 HOUR
)
SELECT plan_id, count(DISTINCT row_id) AS n_late, min(exported_at) AS first_late, max(exported_at) AS last_late,
  (epoch_us(max(exported_at)) - epoch_us(any_value(submitted_at))) / 3600000000.0 AS max_delay_hours
FROM late GROUP BY plan_id"""
