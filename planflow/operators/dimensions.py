"""Dimension joins with a checked broadcast, and the product master reduction.

A side is broadcast only when the optimizer's size estimate proves it small.
The estimate is derived from the files under the plan (an upper bound for
scans, filters and aggregates) and costs no Spark job.  A side that is not
proven small is joined by shuffle; adaptive execution can still switch that
join to a broadcast at run time from the measured shuffle size, and splits
skewed partitions of the fact side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Estimated bytes a side may hold to be broadcast to every task.
BROADCAST_BYTE_LIMIT = 64 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int | None:
    """The optimizer's size estimate of ``df`` in bytes, or None if unknown."""
    try:
        size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        return int(size) if isinstance(size, int) else int(size.toString())
    except Exception:
        return None


def fits_broadcast(df: DataFrame, max_bytes: int = BROADCAST_BYTE_LIMIT) -> bool:
    """True when the size estimate of ``df`` is known and at most ``max_bytes``."""
    size = estimated_bytes(df)
    return size is not None and size <= max_bytes


def small_side(df: DataFrame, max_bytes: int = BROADCAST_BYTE_LIMIT) -> DataFrame:
    """``broadcast(df)`` when its size is proven small, else ``df`` unchanged."""
    return F.broadcast(df) if fits_broadcast(df, max_bytes) else df


# Rows a derived lookup table may hold to be broadcast after a bounded count.
BROADCAST_ROW_LIMIT = 2_000_000


def counted_small_side(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast a derived table whose estimate is unknown once a count proves it small.

    The count reads at most ``max_rows + 1`` rows of ``df``.  Used for lookup
    tables computed from the data (e.g. distinct lead times per month) whose
    size depends on value variety, not on the number of rows, so that the
    large side of the join is not shuffled.  Larger tables are joined by
    shuffle.
    """
    if fits_broadcast(df):
        return F.broadcast(df)
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def product_info(product_master: DataFrame) -> DataFrame:
    """One attribute row per product from its active master rows.

    Active rows have ``work_flag`` exactly ``'Y'``.  Each attribute is the
    greatest non-null value among the product's active rows, column by
    column, so one result row may combine values of several master rows.
    """
    active = product_master.filter(F.col("work_flag") == "Y")
    return active.groupBy("product").agg(
        F.max("version").alias("version"),
        F.max("dr").alias("dr"),
        F.max("fam1").alias("fam1"),
        F.max("user_fam1").alias("user_fam1"),
        F.max("user_fam2").alias("user_fam2"),
        F.max("eq").alias("eq"),
        F.max("fam5").alias("fam5"),
        F.max("netdie").alias("netdie"),
    )


MASTER_ATTRIBUTES = ("version", "dr", "fam1", "fam5", "user_fam1", "user_fam2", "eq", "netdie")


def master_conflicts(product_master: DataFrame) -> DataFrame:
    """Products whose active master rows disagree on an attribute.

    ``attributes`` lists, in a fixed order, the attributes holding more than
    one distinct non-null value; those are the ones where taking the greatest
    value per column mixes rows.
    """
    active = product_master.filter(F.col("work_flag") == "Y")
    counts = active.groupBy("product").agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[(F.min(a) != F.max(a)).alias(f"_{a}") for a in MASTER_ATTRIBUTES],
    )
    flags = [F.when(F.coalesce(F.col(f"_{a}"), F.lit(False)), F.lit(a)) for a in MASTER_ATTRIBUTES]
    attributes = F.filter(F.array(*flags), lambda x: x.isNotNull())
    return (
        counts.select("product", "n_rows", attributes.alias("attributes"))
        .filter(F.size("attributes") > 0)
    )


def with_sites(rows: DataFrame, fab_lines: DataFrame) -> DataFrame:
    """``rows`` with the ``site_id`` of their line; the line itself when it has no site row or a null site."""
    sites = small_side(fab_lines.select(F.col("line").alias("_fl_line"), "site_id"))
    joined = rows.join(sites, rows["line"] == sites["_fl_line"], "left")
    return joined.withColumn("site_id", F.coalesce("site_id", "line")).drop("_fl_line")


def site_lookup(lines: DataFrame, fab_lines: DataFrame) -> DataFrame:
    """``line`` and its site for every row of ``lines``."""
    return with_sites(lines, fab_lines).select("line", "site_id")


def rank_of(display_orders: DataFrame, list_name: str, item_col: str, rank_col: str) -> DataFrame:
    """``(item, rank)`` pairs of one display order list, one row per item."""
    return (
        display_orders.filter(F.col("list_name") == list_name)
        .groupBy(F.col("item").alias(item_col))
        .agg(F.min("sort_rank").alias(rank_col))
    )


# -- reference SQL (DuckDB dialect) used to test the operators above --------

PRODUCT_INFO_SQL = """
SELECT product, max(version) AS version, max(dr) AS dr, max(fam1) AS fam1, max(user_fam1) AS user_fam1,
  max(user_fam2) AS user_fam2, max(eq) AS eq, max(fam5) AS fam5, max(netdie) AS netdie
FROM product_master WHERE work_flag = 'Y' GROUP BY product"""

MASTER_CONFLICTS_SQL = """
SELECT product, count(*) AS n_rows, list_filter([""" + ", ".join(
    f"CASE WHEN count(DISTINCT {a}) > 1 THEN '{a}' END" for a in MASTER_ATTRIBUTES
) + """], lambda x: x IS NOT NULL) AS attributes
FROM product_master WHERE work_flag = 'Y' GROUP BY product
HAVING len(attributes) > 0"""
