"""Output tables: Parquet folders partitioned by plan, replaced per plan.

A write replaces only the partitions of the plans it holds (dynamic
partition overwrite).  Spark stages the new files and swaps partitions at
commit, so a job that stops half way leaves the previous partitions, and
running it again gives the same table: no plan is loaded twice.

Outputs of one input folder live together under a dataset folder named after
that input, so runs over different inputs never mix their partitions.
"""

from __future__ import annotations

import hashlib
import posixpath
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from planflow.session import checkpoint_root, output_root


def dataset_root(spark: SparkSession, tables_dir: str) -> str:
    """Output folder for the results computed from one input folder."""
    base = posixpath.basename(tables_dir.rstrip("/")) or "tables"
    tag = re.sub(r"[^A-Za-z0-9._-]+", "_", base)
    digest = hashlib.sha1(tables_dir.encode("utf-8")).hexdigest()[:10]
    return posixpath.join(output_root(spark), f"{tag}-{digest}")


def output_table_path(spark: SparkSession, tables_dir: str, name: str) -> str:
    return posixpath.join(dataset_root(spark, tables_dir), name)


def run_table_path(spark: SparkSession, tables_dir: str, name: str) -> str:
    """A fresh folder for one run's result, so results read earlier stay valid and old rows never mix in."""
    return posixpath.join(dataset_root(spark, tables_dir), name, f"run-{uuid.uuid4().hex}")


def write_plan_partitions(df: DataFrame, path: str, cluster=(), partition_col: str = "plan_id") -> None:
    """Replace the partitions of the plans in ``df``; other plans stay untouched.

    Rows are rebalanced by plan first (the ``rebalance`` hint: a hash
    shuffle on the plan id whose partitions adaptive execution coalesces when
    small and splits when skewed), so a plan is written by one task -- one
    file -- unless it holds many rows, in which case it is split across tasks.
    Inside each task rows are sorted by plan and ``cluster`` so row groups
    cluster on those columns.
    """
    cluster = tuple(cluster)
    ordered = df.hint("rebalance", partition_col).sortWithinPartitions(partition_col, *cluster)
    (
        ordered.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(path)
    )


def clear_plans(like: DataFrame, plans: DataFrame, path: str, partition_col: str = "plan_id") -> None:
    """Empty the partitions that some plans (column ``plan_id``) have in the table at ``path``.

    ``like`` has the table's columns.  Only plans with stored rows are looked at, one small write each; as a rule a reload
    empties hardly any.
    """
    spark = like.sparkSession
    if not path_exists(spark, path):
        return
    stored = read_plan_table(spark, path, like.schema).select(partition_col)
    named = spark._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils
    for row in stored.join(plans.select(partition_col), partition_col, "left_semi").distinct().toLocalIterator():
        folder = posixpath.join(path, named.getPartitionPathString(partition_col, row[0]))
        like.where("false").drop(partition_col).write.mode("overwrite").parquet(folder)


def read_plan_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a plan-partitioned table back with a declared schema and column order.

    The schema keeps the partition column a string even when a plan id looks
    like a number.
    """
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def write_plan_table(df: DataFrame, path: str, cluster=(), partition_col: str = "plan_id") -> DataFrame:
    """Write ``df`` per plan and return the table as read back."""
    write_plan_partitions(df, path, cluster, partition_col)
    return read_plan_table(df.sparkSession, path, df.schema)


def lineage_cut_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint folder for one lineage cut.

    Cuts are never overwritten, so DataFrames read from an earlier cut stay
    valid while later runs write their own.
    """
    return posixpath.join(checkpoint_root(spark), "planflow-cuts", f"{name}-{uuid.uuid4().hex}")


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def child_folders(spark: SparkSession, path: str) -> list[str]:
    """What lies directly in a folder; nothing if there is no such folder."""
    if not path_exists(spark, path):
        return []
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(folder)
    return [posixpath.join(path, f.getPath().getName()) for f in files]


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a staging folder this process created (best effort)."""
    try:
        jvm = spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)
    except Exception:
        pass
