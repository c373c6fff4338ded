"""Readers for the plan tables, with explicit schemas (no inference).

Every reader takes the folder that holds the tables as Parquet files named
``<table>.parquet``.  Reads are lazy: Catalyst prunes the columns a query
uses and pushes its filters into the Parquet scan.
"""

from __future__ import annotations

import posixpath
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from planflow.config import MONTH_COLUMNS

PLAN_ROWS_SCHEMA = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("plan_id", T.StringType()),
        T.StructField("sheet_row", T.IntegerType()),
        T.StructField("product", T.StringType()),
        T.StructField("line", T.StringType()),
        T.StructField("design_rule", T.StringType()),
        T.StructField("prod_desc", T.StringType()),
        T.StructField("measure", T.StringType()),
    ]
    + [T.StructField(c, T.DoubleType()) for c in MONTH_COLUMNS]
    + [T.StructField("exported_at", T.TimestampType())]
)

PLAN_REGISTRY_SCHEMA = T.StructType(
    [
        T.StructField("plan_id", T.StringType()),
        T.StructField("scenario", T.StringType()),
        T.StructField("version", T.IntegerType()),
        T.StructField("status", T.StringType()),
        T.StructField("submitted_at", T.TimestampType()),
        T.StructField("submitted_by", T.StringType()),
        T.StructField("label", T.StringType()),
    ]
)

PLAN_MAP_ROWS_SCHEMA = T.StructType(
    [
        T.StructField("plan_id", T.StringType()),
        T.StructField("src_row", T.IntegerType()),
        T.StructField("product", T.StringType()),
        T.StructField("product_adj", T.StringType()),
    ]
)

MAP_FILES_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("raw", T.BinaryType()),
    ]
)

PRODUCT_MASTER_SCHEMA = T.StructType(
    [
        T.StructField("product", T.StringType()),
        T.StructField("version", T.StringType()),
        T.StructField("dr", T.StringType()),
        T.StructField("fam1", T.StringType()),
        T.StructField("fam5", T.StringType()),
        T.StructField("user_fam1", T.StringType()),
        T.StructField("user_fam2", T.StringType()),
        T.StructField("work_flag", T.StringType()),
        T.StructField("eq", T.DoubleType()),
        T.StructField("netdie", T.DoubleType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

FISCAL_DAYS_SCHEMA = T.StructType(
    [T.StructField("dateid", T.DateType()), T.StructField("fncmonth", T.StringType())]
)

FAB_LINES_SCHEMA = T.StructType(
    [
        T.StructField("line", T.StringType()),
        T.StructField("line_label", T.StringType()),
        T.StructField("sort_rank", T.IntegerType()),
        T.StructField("site_id", T.StringType()),
    ]
)

PROCESS_RULES_SCHEMA = T.StructType(
    [
        T.StructField("design_rule", T.StringType()),
        T.StructField("proc_group", T.StringType()),
        T.StructField("proc_group2", T.StringType()),
    ]
)

DISPLAY_ORDERS_SCHEMA = T.StructType(
    [
        T.StructField("list_name", T.StringType()),
        T.StructField("item", T.StringType()),
        T.StructField("sort_rank", T.IntegerType()),
    ]
)

MAPPING_EDITS_SCHEMA = T.StructType(
    [
        T.StructField("position", T.LongType()),
        T.StructField("action", T.StringType()),
        T.StructField("product", T.StringType()),
        T.StructField("product_adj", T.StringType()),
    ]
)

SCHEMAS = {
    "plan_rows": PLAN_ROWS_SCHEMA,
    "plan_registry": PLAN_REGISTRY_SCHEMA,
    "plan_map_rows": PLAN_MAP_ROWS_SCHEMA,
    "map_files": MAP_FILES_SCHEMA,
    "mapping_edits": MAPPING_EDITS_SCHEMA,
    "product_master": PRODUCT_MASTER_SCHEMA,
    "fiscal_days": FISCAL_DAYS_SCHEMA,
    "fab_lines": FAB_LINES_SCHEMA,
    "process_rules": PROCESS_RULES_SCHEMA,
    "display_orders": DISPLAY_ORDERS_SCHEMA,
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table ``<folder>/<name>.parquet`` with its declared schema.

    A declared column that the files lack would be read as nulls, so it is an error.
    """
    path = posixpath.join(folder, f"{name}.parquet")
    missing = sorted(set(SCHEMAS[name].fieldNames()) - set(spark.read.parquet(path).columns))
    if missing:
        raise ValueError(f"table {name} lacks the columns {', '.join(missing)}")
    return spark.read.schema(SCHEMAS[name]).parquet(path)


@dataclass
class PlanTables:
    """The input tables of one run, read lazily from a folder."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @property
    def plan_rows(self) -> DataFrame:
        return self.table("plan_rows")

    @property
    def plan_registry(self) -> DataFrame:
        return self.table("plan_registry")

    @property
    def plan_map_rows(self) -> DataFrame:
        return self.table("plan_map_rows")

    @property
    def map_files(self) -> DataFrame:
        return self.table("map_files")

    @property
    def mapping_edits(self) -> DataFrame:
        return self.table("mapping_edits")

    @property
    def product_master(self) -> DataFrame:
        return self.table("product_master")

    @property
    def fiscal_days(self) -> DataFrame:
        return self.table("fiscal_days")

    @property
    def fab_lines(self) -> DataFrame:
        return self.table("fab_lines")

    @property
    def process_rules(self) -> DataFrame:
        return self.table("process_rules")

    @property
    def display_orders(self) -> DataFrame:
        return self.table("display_orders")
