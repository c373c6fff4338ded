"""Every export of a sheet row with its period of validity, so that a plan can be read as it stood at any moment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from planflow.config import MONTH_COLUMNS
from planflow.operators.prepare import RAW_COLUMNS

COMPARED = ("product", "line", "design_rule", "prod_desc", "measure", *MONTH_COLUMNS)


def plan_row_history(plan_rows: DataFrame) -> DataFrame:
    """All different exports with ``valid_to`` (null for the current one) and ``changed_columns`` against the one before.

    Re-sent rows count once; of exports with the same time the greatest ``row_id`` counts.  Both are settled by an
    aggregation that combines rows before the shuffle, so the window sees each export time of a sheet row once.
    """
    keys = ("plan_id", "sheet_row", "exported_at")
    best = F.max(F.struct("row_id", *COMPARED)).alias("best")
    exports = plan_rows.groupBy(*keys).agg(best).select(*keys, "best.*")
    exports = exports.withColumn("compared", F.struct(*COMPARED))
    in_time = Window.partitionBy("plan_id", "sheet_row").orderBy("exported_at")
    dated = exports.withColumn("valid_to", F.lead("exported_at").over(in_time)).withColumn(
        "before", F.lag("compared").over(in_time))
    changed = F.filter(
        F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"before.{c}")), F.lit(c)) for c in COMPARED]), lambda c: c.isNotNull())
    none = F.array().cast("array<string>")
    return dated.select(
        *RAW_COLUMNS, "valid_to", F.when(F.col("before").isNull(), none).otherwise(changed).alias("changed_columns"))


def plan_rows_at(history: DataFrame, moment) -> DataFrame:
    """The sheet rows of all plans as they stood at a moment (a timestamp or a column)."""
    at = F.lit(moment)
    return history.where((F.col("exported_at") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))).select(
        *RAW_COLUMNS)


# -- reference SQL (DuckDB dialect) used to test the history ----------------

_CHANGED = ", ".join(f"CASE WHEN n > 1 AND {c} IS DISTINCT FROM lag({c}) OVER w THEN '{c}' END" for c in COMPARED)

PLAN_ROW_HISTORY_SQL = f"""
WITH exports AS (
  SELECT * EXCLUDE (k), row_number() OVER (PARTITION BY plan_id, sheet_row ORDER BY exported_at) AS n FROM (
    SELECT *, row_number() OVER (PARTITION BY plan_id, sheet_row, exported_at ORDER BY row_id DESC) AS k FROM plan_rows)
  WHERE k = 1)
SELECT {', '.join(RAW_COLUMNS)}, lead(exported_at) OVER w AS valid_to,
  list_filter([{_CHANGED}], lambda x: x IS NOT NULL) AS changed_columns
FROM exports WINDOW w AS (PARTITION BY plan_id, sheet_row ORDER BY exported_at)"""
