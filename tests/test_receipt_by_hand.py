"""Net receipt of a small made-up plan, against numbers worked out by hand."""

import datetime as dt
import shutil

import pytest
from helpers import data_dir

from planflow.plans.flow import PlanFlow
from planflow.sources.tables import SCHEMAS

PLAN = "P202601_X00001_v1"


@pytest.fixture(scope="module")
def flow(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("by-hand")
    shutil.copyfile(f"{data_dir('sf0.001')}/fiscal_days.parquet", folder / "fiscal_days.parquet")
    sheet = [  # product, measure, value in January 2026
        ("A", "FAB_OUT", 1000.0), ("A", "FAB_P_E", 100.0), ("A", "C_TOT", 30.5), ("A", "YC", 0.9), ("A", "YC", 0.8),
        ("ER1", "FAB_OUT", 700.0), ("ER1", "C_TOT", 10.0), ("ER1", "YC", 0.5),
        ("B", "FAB_OUT", 500.0), ("B", "C_TOT", 10.0), ("B", "YC", 0.5),
    ]
    months = [f.name for f in SCHEMAS["plan_rows"] if f.dataType.typeName() == "double"]
    rows = [
        {"row_id": i, "plan_id": PLAN, "sheet_row": i, "product": product, "line": " 5.0", "design_rule": "D1X", "prod_desc": None,
         "measure": measure, **dict.fromkeys(months), "y0m1": value, "exported_at": dt.datetime(2026, 1, 1)}
        for i, (product, measure, value) in enumerate(sheet)
    ]
    tables = {
        "plan_rows": rows,
        "plan_map_rows": [{"plan_id": PLAN, "src_row": i, "product": p, "product_adj": p} for i, p in enumerate(("A", "ER1", "B"))],
        "product_master": [  # B has no dies per wafer
            {"product": p, "version": "-", "dr": "D", "fam1": "DRAM", "fam5": "X", "user_fam1": "-", "user_fam2": None,
             "work_flag": "Y", "eq": 2.0, "netdie": dies, "updated_at": dt.datetime(2026, 1, 1)}
            for p, dies in (("A", 500.0), ("ER1", 500.0), ("B", None))],
    }
    for name, content in tables.items():
        fields = SCHEMAS[name].fieldNames()
        spark.createDataFrame([tuple(row[f] for f in fields) for row in content], SCHEMAS[name]).write.parquet(
            str(folder / f"{name}.parquet"))
    return PlanFlow(spark, str(folder))


def test_core(flow):
    # 900 net wafers x 500 dies x 2.0 density x (0.9 + 0.8) yield = 1.53 million units.  Made on the 31 days of January and
    # received 30.5 days later: 1 day's output in January, 28 days' in February, 2 days' in March.
    got = {(r.product, r.arrival): (r.receipt_meq, r.tat_be) for r in flow.net_receipt_core.collect()}
    assert {k: v for k, v in got.items() if k[0] == "A"} == {
        ("A", "202601"): (0.04935, 30.5), ("A", "202602"): (1.38194, 30.5), ("A", "202603"): (0.09871, 30.5)}
    assert {k: v[0] for k, v in got.items() if k[0] != "A"} == {("B", "202601"): 0.0, ("B", "202602"): 0.0}


def test_result_rows(flow):
    rows = [r for r in flow.net_receipt.where("yearmonth <= '202602'").collect() if r.product == "A"]
    got = sorted((r.yearmonth, r.line, r.tg, r.wf_ttl, r.receipt_eq, r.production_eq) for r in rows if r.yearmonth == "202601")
    # one row for each of the two yield rows; production is 900 x 500 x 2.0 x yield / 1e8
    assert got == [("202601", "5", 0.8, 1000.0, pytest.approx(0.0004935), pytest.approx(0.0072)),
                   ("202601", "5", 0.9, 1000.0, pytest.approx(0.0004935), pytest.approx(0.0081))]
    assert [r.receipt_eq for r in rows if r.yearmonth == "202602"] == [pytest.approx(0.0138194)] * 2
