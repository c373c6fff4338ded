"""Lead-time allocation: which later month receives each month's output.

A month's output is produced evenly over its calendar days; output of day
``d`` arrives at ``d + lead`` days.  The share of a month's output arriving
in month ``a`` is therefore the number of its days that land in ``a``.

Instead of pairing every lead-time cell with ~30 days (a 30x blow-up of the
largest table), the day counts are computed once per distinct
``(yearmonth, lead)`` pair -- a table whose size depends on the calendar and
the set of lead times, not on the number of plans -- and joined back.  Counts
add over repeated rows and the greatest lead is taken over the same set, so
the result equals the row-by-day pairing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from planflow.config import DEFAULT_CONFIG, LEAD_DAYS, PLAN_MONTH_COLUMNS, PlanConfig
from planflow.operators.dimensions import counted_small_side


def arrival_days(leads: DataFrame, fiscal_days: DataFrame) -> DataFrame:
    """Per distinct ``(yearmonth, lead)``: days of the month by arrival month.

    Adding a fractional lead to midnight never leaves the day reached by its
    whole days, so the arrival date is ``dateid + floor(lead)``.
    """
    days = fiscal_days.select(F.col("fncmonth").alias("_d_month"), "dateid")
    paired = leads.join(F.broadcast(days), leads["yearmonth"] == days["_d_month"], "inner")
    arrival = F.date_format(F.date_add(F.col("dateid"), F.floor(F.col("lead")).cast("int")), "yyyyMM")
    return (
        paired.withColumn("arrival", F.when(F.col("lead").isNotNull(), arrival))
        .groupBy("yearmonth", "lead", "arrival")
        .agg(F.count(F.lit(1)).alias("cnt"))
    )


def with_longer_lead(prepared: DataFrame, days: float) -> DataFrame:
    """Prepared plan rows with every planned lead time raised by some days."""
    raised = {c: F.when(F.col("measure") == LEAD_DAYS, F.col(c) + days).otherwise(F.col(c)) for c in PLAN_MONTH_COLUMNS}
    return prepared.withColumns(raised)


def lag_day_distribution(long: DataFrame, fiscal_days: DataFrame) -> DataFrame:
    """Days of each month's output per arrival month, from the lead-time rows.

    One row per plan_id, product, line, yearmonth and arrival: ``n_days`` is
    the number of (row, day) pairs, ``tat_be`` the greatest lead among them.
    """
    rows = long.filter(F.col("measure") == LEAD_DAYS).select(
        "plan_id", F.col("product_adj").alias("product"), "line", "yearmonth", F.col("val").alias("lead")
    )
    leads = rows.select("yearmonth", "lead").distinct()
    table = counted_small_side(arrival_days(leads, fiscal_days)).select(
        F.col("yearmonth").alias("_t_month"), F.col("lead").alias("_t_lead"), "arrival", "cnt"
    )
    cond = (rows["yearmonth"] == table["_t_month"]) & rows["lead"].eqNullSafe(table["_t_lead"])
    paired = rows.join(table, cond, "inner")
    return paired.groupBy("plan_id", "product", "line", "yearmonth", "arrival").agg(
        F.sum("cnt").cast("bigint").alias("n_days"),
        F.max("lead").alias("tat_be"),
    )


def lag_allocation(distribution: DataFrame, config: PlanConfig = DEFAULT_CONFIG) -> DataFrame:
    """Share of a month's output per arrival month; prior-year arrivals get 0.

    The share is taken within ``(plan_id, product, line, yearmonth, tat_be)``,
    so when one month has rows with different lead times its shares may sum
    to more than 1.
    """
    w = Window.partitionBy("plan_id", "product", "line", "yearmonth", "tat_be")
    share = F.col("n_days") / F.sum("n_days").over(w)
    avail = F.when(
        F.col("arrival").isNull() | F.col("arrival").startswith(config.prior_year), F.lit(0.0)
    ).otherwise(F.col("share"))
    return (
        distribution.withColumn("share", share.cast("double"))
        .withColumn("avail_share", avail)
        .select("plan_id", "product", "line", "yearmonth", "arrival", "tat_be", "share", "avail_share")
    )


# -- reference SQL (DuckDB dialect) used to test the operators above --------
# Written from the definition: every lead-time cell is paired with every day
# of its month and the arrival month is read off the shifted timestamp.

LAG_CTE_SQL = f"""
lead_rows AS (
  SELECT plan_id, product_adj AS product, line, yearmonth, val AS lead FROM long WHERE measure = '{LEAD_DAYS}'
),
lead_days AS (
  SELECT r.*, CASE WHEN r.lead IS NULL THEN NULL ELSE
      strftime(CAST(d.dateid AS TIMESTAMP) + to_microseconds(CAST(round(r.lead * 86400000000) AS BIGINT)), '%Y%m')
    END AS arrival
  FROM lead_rows r JOIN fiscal_days d ON d.fncmonth = r.yearmonth
),
lag_dist AS (
  SELECT plan_id, product, line, yearmonth, arrival, CAST(count(*) AS BIGINT) AS n_days, max(lead) AS tat_be
  FROM lead_days GROUP BY plan_id, product, line, yearmonth, arrival
),
lag_alloc AS (
  SELECT plan_id, product, line, yearmonth, arrival, tat_be,
    n_days / sum(n_days) OVER (PARTITION BY plan_id, product, line, yearmonth, tat_be) AS share,
    CASE WHEN arrival IS NULL OR arrival LIKE '{DEFAULT_CONFIG.prior_year}%' THEN 0.0
      ELSE n_days / sum(n_days) OVER (PARTITION BY plan_id, product, line, yearmonth, tat_be) END AS avail_share
  FROM lag_dist
)"""


def _with_lag(select: str) -> str:
    from planflow.operators.horizon import LONG_CTE_SQL
    from planflow.operators.prepare import PREPARED_CTE_SQL

    return "WITH " + PREPARED_CTE_SQL + "," + LONG_CTE_SQL + "," + LAG_CTE_SQL + "\n" + select


LAG_DAY_DISTRIBUTION_SQL = _with_lag("SELECT * FROM lag_dist")
LAG_ALLOCATION_SQL = _with_lag("SELECT * FROM lag_alloc")
