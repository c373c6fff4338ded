"""Approximate statistics over all plans: lead-time quantiles per line and
distinct planned products per line and month.

Both use Spark's mergeable sketches (percentile summaries and HyperLogLog++)
inside an ordinary aggregation, so each task keeps a small fixed-size state
per group however many rows the group holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planflow.config import DEFAULT_CONFIG, LEAD_DAYS, WAFER_OUT, PlanConfig

# Percentile summary accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def lead_time_quantiles(long: DataFrame, config: PlanConfig = DEFAULT_CONFIG) -> DataFrame:
    """Approximate median and 90th percentile of planned lead days per line."""
    rows = long.filter(
        (F.col("measure") == LEAD_DAYS)
        & F.col("yearmonth").isin(*config.plan_months)
        & F.col("val").isNotNull() & ~F.isnan("val")
    )
    return rows.groupBy("line").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("val", 0.5, QUANTILE_ACCURACY).alias("p50"),
        F.percentile_approx("val", 0.9, QUANTILE_ACCURACY).alias("p90"),
    )


def approx_products_per_line(long: DataFrame, config: PlanConfig = DEFAULT_CONFIG) -> DataFrame:
    """Approximate distinct products with planned wafer output per line and month."""
    rows = long.filter(
        (F.col("measure") == WAFER_OUT) & F.col("yearmonth").isin(*config.plan_months) & (F.col("val") > 0)
    )
    return rows.groupBy("line", "yearmonth").agg(
        F.approx_count_distinct("product_adj", DISTINCT_RSD).alias("n_products")
    )
