"""Streaming ingest of exported plan rows.

``plan_rows`` files are read as a stream (Structured Streaming file source,
progress kept in a checkpoint).  Each micro-batch is merged into the
current-rows table with :func:`merge_into_current`: re-sent rows are
dropped, and per ``(plan_id, sheet_row)`` the greatest
``(exported_at, row_id)`` wins.  That rule does not depend on arrival order
or batch split, so there is no lateness limit.  A batch that is replayed after a
restart changes nothing, or completes a merge that was stopped.
No streaming state grows with the data: the table itself is the state.

``stream_wafer_totals`` keeps monthly wafer totals per plan on top of the
same merge: after each batch the totals of the plans it touched are
recomputed from their current rows, so a correction replaces (retracts) the
contribution of the row it supersedes instead of adding to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from planflow.config import DEFAULT_CONFIG, PLAN_MONTH_COLUMNS, WAFER_OUT, PlanConfig
from planflow.sinks.current_table import merge_into_current, read_current
from planflow.sinks.tables import clear_plans, path_exists, read_plan_table, write_plan_partitions
from planflow.sources.tables import PLAN_ROWS_SCHEMA

WAFER_TOTALS_SCHEMA = T.StructType(
    [
        T.StructField("plan_id", T.StringType()),
        T.StructField("yearmonth", T.StringType()),
        T.StructField("wf_total", T.DoubleType()),
    ]
)


def plan_row_stream(
    spark: SparkSession, folder: str, name_glob: str = "*.parquet", batch_bytes: int = 1 << 32
) -> DataFrame:
    """Plan-row Parquet files in ``folder`` (names matching ``name_glob``) as a stream of batches of about ``batch_bytes``."""
    return (
        spark.readStream.schema(PLAN_ROWS_SCHEMA)
        .option("pathGlobFilter", name_glob)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(folder)
    )


def run_to_end(stream: DataFrame, on_batch, checkpoint: str) -> None:
    """Process everything available now, then stop; progress kept in ``checkpoint``."""
    query = (
        stream.writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def ingest_plan_rows(
    spark: SparkSession, folder: str, table: str, checkpoint: str, name_glob: str = "*.parquet"
) -> DataFrame:
    """Stream the plan-row files of ``folder`` into the current-rows table; return it."""

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        merge_into_current(batch, table)

    run_to_end(plan_row_stream(spark, folder, name_glob), on_batch, checkpoint)
    return read_current(spark, table)


def wafer_totals(current: DataFrame, config: PlanConfig = DEFAULT_CONFIG) -> DataFrame:
    """Monthly wafer-out totals per plan from current rows (null and NaN cells skipped)."""
    cells = F.array(
        *[F.struct(F.lit(m).alias("yearmonth"), F.col(c).alias("val")) for m, c in zip(config.plan_months, PLAN_MONTH_COLUMNS)]
    )
    rows = current.filter(F.col("measure") == WAFER_OUT).select("plan_id", F.inline(cells))
    return rows.groupBy("plan_id", "yearmonth").agg(
        F.sum(F.when(~F.isnan("val"), F.col("val"))).alias("wf_total")
    )


def stream_wafer_totals(
    spark: SparkSession, folder: str, current_path: str, totals_path: str, checkpoint: str,
    name_glob: str = "*.parquet", config: PlanConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Keep per-plan monthly wafer totals current while plan rows stream in."""

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        merge_into_current(batch, current_path)
        plans = batch.select(F.col("plan_id").alias("_b_plan")).distinct()
        current = read_current(spark, current_path)
        touched = current.join(plans, current["plan_id"] == plans["_b_plan"], "left_semi")
        totals = wafer_totals(touched, config)
        write_plan_partitions(totals, totals_path, ("yearmonth",))
        without = plans.withColumnRenamed("_b_plan", "plan_id").join(totals, "plan_id", "left_anti")
        clear_plans(totals, without, totals_path)

    run_to_end(plan_row_stream(spark, folder, name_glob), on_batch, checkpoint)
    if not path_exists(spark, totals_path):
        return spark.createDataFrame([], WAFER_TOTALS_SCHEMA)
    return read_plan_table(spark, totals_path, WAFER_TOTALS_SCHEMA)


# -- reference SQL (DuckDB dialect): the final tables once all rows arrived --


def _final_sql() -> tuple:
    from planflow.operators.prepare import CURRENT_ROWS_CTE_SQL, RAW_COLUMNS

    current = "WITH " + CURRENT_ROWS_CTE_SQL + "\nSELECT " + ", ".join(RAW_COLUMNS) + " FROM current_rows"
    totals = "WITH " + CURRENT_ROWS_CTE_SQL + f"""
SELECT plan_id, cell.yearmonth, sum(CASE WHEN isnan(cell.val) THEN NULL ELSE cell.val END) AS wf_total
FROM (
  SELECT plan_id, unnest([{', '.join(f"{{'yearmonth': '{m}', 'val': {c}}}" for m, c in zip(DEFAULT_CONFIG.plan_months, PLAN_MONTH_COLUMNS))}]) AS cell
  FROM current_rows WHERE measure = '{WAFER_OUT}'
) GROUP BY plan_id, cell.yearmonth"""
    return current, totals


CURRENT_ROWS_SQL, WAFER_TOTALS_SQL = _final_sql()
