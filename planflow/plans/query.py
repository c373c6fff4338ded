"""A user's own SQL on the plan results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from planflow.config import DEFAULT_CONFIG, PlanConfig
from planflow.operators.prepare import prepare_plan
from planflow.plans.flow import PlanFlow
from planflow.sources.tables import PlanTables


def _own_session(spark: SparkSession) -> SparkSession:
    """A session with the same settings and temporary views of its own."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if key.startswith("spark.sql.") and spark.conf.isModifiable(key):
            session.conf.set(key, value)
    return session


def _require(plan_id: str | None) -> None:
    if not (plan_id or "").strip():
        raise ValueError("a query needs a plan id")


def prepared_rows_of(spark: SparkSession, tables_dir: str, plan_id: str | None) -> DataFrame:
    """One plan's prepared rows; the id is bound as a value and filters the exports before anything else."""
    _require(plan_id)
    tables = PlanTables(spark, tables_dir)
    rows, mapping = (
        spark.sql("SELECT * FROM {table} WHERE plan_id = :plan_id", args={"plan_id": plan_id}, table=table)
        for table in (tables.plan_rows, tables.plan_map_rows)
    )
    return prepare_plan(rows, mapping)


def run_query(
    spark: SparkSession, tables_dir: str, query: str, plan_id: str | None, config: PlanConfig = DEFAULT_CONFIG, **values
) -> DataFrame:
    """The rows of one SELECT statement over the tables ``prepare_plan``, ``net_receipt`` and ``product_info``.

    The statement refers to the plan by ``:plan_id`` and to further ``values`` by their names; they are bound as values, so
    nothing in them is read as SQL.  ``IDENTIFIER(:name)`` takes a table or column name from a value.  The tables hold all
    plans and are computed by need: with a filter on the plan id, only that plan's rows are read.
    """
    _require(plan_id)
    session = _own_session(spark)
    flow = PlanFlow(session, tables_dir, config, materialize=False)
    for name, table in (
        ("prepare_plan", flow.prepared), ("net_receipt", flow.net_receipt), ("product_info", flow.product_info)
    ):
        table.createOrReplaceTempView(name)
    return session.sql(query, args={"plan_id": plan_id, **values})
