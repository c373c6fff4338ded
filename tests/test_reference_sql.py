"""Each query against its reference SQL run by DuckDB over the same tables."""

import pytest

from helpers import assert_same_rows, data_dir, duck_rows, spark_rows
from planflow.plans import jobs
from planflow.reference_sql import reference_sql

SQL = reference_sql()
CORE = (
    "prepare_plan", "unpivot_horizon", "lag_allocation", "net_receipt_core", "net_receipt", "pivot_line_process",
    "plan_key_duplicates", "unmapped_products", "upload_body", "plan_intake_check", "forecast_drift", "conform_types", "master_conflicts",
    "receipt_bridge", "crosstab_margins", "pkg_flash_rollup",
)
MANY_PLANS = ("latest_final_plans", "plan_version_delta", "forecast_drift", "receipt_bridge")


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql_small(spark, name):
    folder = data_dir("sf0.001")
    df = getattr(jobs, name)(spark, folder)
    assert_same_rows(spark_rows(df), duck_rows(folder, SQL[name], df.columns), name)


@pytest.mark.parametrize("name", CORE)
def test_matches_reference_sql_odd_rows(spark, name):
    folder = data_dir("odd")
    df = getattr(jobs, name)(spark, folder)
    assert_same_rows(spark_rows(df), duck_rows(folder, SQL[name], df.columns), name)


@pytest.mark.parametrize("name", MANY_PLANS)
def test_matches_reference_sql_many_plans(spark, name):
    folder = data_dir("sf0.1")
    df = getattr(jobs, name)(spark, folder)
    assert_same_rows(spark_rows(df), duck_rows(folder, SQL[name], df.columns), name)
