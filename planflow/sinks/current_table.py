"""The current-rows table: one row per plan sheet row, its latest export.

A batch of exported rows is merged with the current rows of its plans: the latest export per ``(plan_id, sheet_row)`` stays,
ties go to the larger ``row_id``.  That choice depends neither on how rows are split into batches nor on their order, and
merging a batch twice changes nothing.

The table is split into buckets by a hash of the plan id, and a merge reads and replaces only the buckets of its batch.  Their
new content is written beside the table first.  A merge that stops while it replaces buckets is completed from there by the
next one, so no row of other plans is lost.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from planflow.operators.prepare import RAW_COLUMNS, latest_per_sheet_row
from planflow.sinks.tables import child_folders, path_exists, remove_own_folder
from planflow.sources.tables import PLAN_ROWS_SCHEMA

BUCKETS = 64
BUCKET_SCHEMA = T.StructType([*PLAN_ROWS_SCHEMA.fields, T.StructField("bucket", T.IntegerType())])
REPLACED = "_REPLACED"  # names a folder in a finished merge, which needs no completing


def _current_folder(path: str) -> str:
    return posixpath.join(path, "current")


def _merges_folder(path: str) -> str:
    return posixpath.join(path, "merges")


def _read(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(BUCKET_SCHEMA).parquet(folder) if path_exists(spark, folder) else spark.createDataFrame(
        [], BUCKET_SCHEMA)


def _replace_buckets(spark: SparkSession, merged: str, path: str) -> None:
    """Put the buckets of a written merge in the place of the table's."""
    _read(spark, merged).hint("rebalance", "bucket").sortWithinPartitions("bucket", "plan_id", "sheet_row").write.mode(
        "overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(_current_folder(path))


def _complete_stopped_merge(spark: SparkSession, path: str) -> None:
    """Merges run one after the other, so at most one is written but not in place."""
    for merged in child_folders(spark, _merges_folder(path)):
        written = path_exists(spark, posixpath.join(merged, "_SUCCESS"))
        if written and not path_exists(spark, posixpath.join(merged, REPLACED)):
            _replace_buckets(spark, merged, path)
            spark.createDataFrame([], "done int").write.parquet(posixpath.join(merged, REPLACED))


def merge_into_current(batch: DataFrame, path: str, buckets: int = BUCKETS) -> None:
    """Merge a batch of plan_rows rows into the current-rows table at ``path``.

    A table keeps the number of ``buckets`` of its first merge; large tables need more.
    """
    spark = batch.sparkSession
    _complete_stopped_merge(spark, path)
    rows = batch.select(*RAW_COLUMNS, F.pmod(F.xxhash64("plan_id"), F.lit(buckets)).cast("int").alias("bucket"))
    touched = [row.bucket for row in rows.select("bucket").distinct().collect()]  # at most as many numbers as buckets
    if not touched:
        return
    stored = _read(spark, _current_folder(path)).where(F.col("bucket").isin(touched))
    merged = posixpath.join(_merges_folder(path), uuid.uuid4().hex)
    latest_per_sheet_row(stored.unionByName(rows)).write.parquet(merged)
    _replace_buckets(spark, merged, path)
    remove_own_folder(spark, merged)


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """The table's rows; none before the first merge."""
    return _read(spark, _current_folder(path)).select(*RAW_COLUMNS)
