"""Refresh of stored results, cells of the summary sheets, queries with a bound plan id, mapping files, row history."""

import pytest
from helpers import assert_same_rows, data_dir, duck_rows, spark_rows
from pyspark.sql import functions as F

from planflow.operators.history import plan_row_history, plan_rows_at
from planflow.operators.mapping_files import import_mapping_files, with_saved_mapping
from planflow.operators.prepare import current_rows
from planflow.plans import jobs
from planflow.plans.flow import PlanFlow
from planflow.plans.refresh import _row_hash, refresh_net_receipt, stored_net_receipt
from planflow.reference_sql import reference_sql
from planflow.sources.tables import PlanTables

SMALL = "sf0.001"


def test_refresh_recomputes_only_what_changed(spark, tmp_path):
    folder, store = data_dir(SMALL), str(tmp_path / "store")
    rows = PlanTables(spark, folder).plan_rows
    one, other = sorted(r[0] for r in rows.select("plan_id").distinct().collect())

    def refresh(plan_rows):
        flow = PlanFlow(spark, folder, plan_rows=plan_rows)
        return {r.plan_id: r for r in refresh_net_receipt(flow, store).collect()}

    assert {p: r.action for p, r in refresh(rows.where(F.col("plan_id") == one)).items()} == {one: "new"}
    both = refresh(rows)
    assert {p: r.action for p, r in both.items()} == {one: "unchanged", other: "new"}
    assert both[one].n_rows == both[one].n_rows_before > 0 and both[other].n_rows_before == 0 < both[other].n_rows
    sql = reference_sql()["net_receipt"]
    stored = stored_net_receipt(PlanFlow(spark, folder), store)
    assert_same_rows(spark_rows(stored), duck_rows(folder, sql, stored.columns), "stored")

    snapshots = len(list((tmp_path / "store").iterdir()))
    resent = rows.union(rows.where("row_id % 7 = 0"))
    assert {r.action for r in refresh(resent).values()} == {"unchanged"}
    assert len(list((tmp_path / "store").iterdir())) == snapshots

    emptied = rows.withColumn("measure", F.when(F.col("plan_id") != one, F.col("measure")))
    assert refresh(emptied)[one].action == "changed"
    left = stored_net_receipt(PlanFlow(spark, folder), store)
    assert {r[0] for r in left.select("plan_id").distinct().collect()} == {other}


def test_a_value_that_moves_to_an_empty_column_changes_the_hash(spark):
    rows = spark.createDataFrame([(1.0, None), (None, 1.0), (1.0, None)], "a double, b double")
    first, moved, same = (r[0] for r in rows.select(_row_hash(("a", "b"), 1)).collect())
    assert first == same != moved


def test_summary_sheets_hold_every_block_once(spark):
    folder = data_dir(SMALL)
    cells = jobs.summary_report(spark, folder).collect()
    grid = {(r.plan_id, r.sheet, r.row_no, r.col_no): r.text_value if r.number_value is None else r.number_value for r in cells}
    assert len(grid) == len(cells)
    assert all((r.text_value is None) != (r.number_value is None) for r in cells)
    sql = reference_sql()
    for place in duck_rows(folder, sql["report_layout"], ("plan_id", "sheet", "block", "start_row", "start_col", "marker", "marker_row")):
        plan, sheet, block, top, left, marker, marker_row = place
        if marker:
            assert grid[plan, sheet, marker_row, 0] == marker
        names = [c for c in getattr(jobs, block)(spark, folder).columns if c not in ("plan_id", "sort_no", "block")] if (
            block in ("summary_by_year", "pkg_flash_leaf")) else []
        if names:
            assert [grid[plan, sheet, top, left + i] for i in range(len(names))] == names
            for row in duck_rows(folder, sql[block], ("plan_id", "sort_no", *names)):
                if row[0] == plan:
                    got = [grid.get((plan, sheet, top + row[1], left + i)) for i in range(len(names))]
                    assert got == [v if isinstance(v, str) or v is None else pytest.approx(v) for v in row[2:]]
    plan = cells[0].plan_id
    assert [grid[plan, "psi", 0, c] for c in (2, 50, 53, 65)] == [1, 49, 1, 13]


def test_queries_take_the_plan_id_as_a_value(spark):
    folder = data_dir(SMALL)
    plan = jobs.largest_plan_id(spark, folder)
    text = "SELECT :plan_id AS id, count(*) AS n FROM IDENTIFIER('prepare_plan') WHERE plan_id = :plan_id"
    assert jobs.plan_sql(spark, folder, text, plan).first().n > 0
    quoted = "x' OR '1' = '1"
    assert tuple(jobs.plan_sql(spark, folder, text, quoted).first()) == (quoted, 0)
    with pytest.raises(ValueError, match="plan id"):
        jobs.plan_sql(spark, folder, text, "  ")
    assert not spark.catalog.tableExists("prepare_plan")


def test_mapping_files_of_a_folder(spark, tmp_path):
    (tmp_path / "a b.txt").write_bytes("﻿FAM6\tADJ\r\nP1\tQ1\r\nP1\tQ2\rP2\t\t-\nP3\tQé\n".encode())
    (tmp_path / "korean.txt").write_bytes("메모|한글\nP1|Q9".encode("cp949"))
    (tmp_path / "latin.txt").write_bytes(b"P\xe9 |Q\xff\x81 \n---,x")
    (tmp_path / "empty.txt").write_bytes(b"")
    (tmp_path / "other.csv").write_bytes(b"P1,Q1")
    got = {tuple(r) for r in import_mapping_files(spark, str(tmp_path)).collect()}
    assert {r for r in got if r[0] != "latin.txt"} == {
        ("a b.txt", "utf-8", "P1", "Q1"), ("a b.txt", "utf-8", "P2", ""), ("a b.txt", "utf-8", "P3", "Qé"),
        ("korean.txt", "cp949", "메모", "한글"), ("korean.txt", "cp949", "P1", "Q9")}
    assert [r[1:3] for r in got if r[0] == "latin.txt"] == [("latin-1", "Pé")]


def test_a_saved_mapping_replaces_that_of_the_plans(spark):
    rows = spark.createDataFrame([("p", "A", "X"), ("p", "B", "Y"), ("p", None, "Z")], "plan_id string, product string, product_adj string")
    saved = spark.createDataFrame([("A", "new"), ("B", "")], "product string, product_adj string")
    assert {tuple(r) for r in with_saved_mapping(rows, saved).collect()} == {("p", "A", "new"), ("p", "B", None), ("p", None, None)}
    assert with_saved_mapping(rows, saved.limit(0)).collect() == rows.collect()


@pytest.mark.parametrize("name", ["lost_output", "output_in_transit", "plan_row_history"])
def test_matches_reference_sql_odd_rows(spark, name):
    df = getattr(jobs, name)(spark, data_dir("odd"))
    assert_same_rows(spark_rows(df), duck_rows(data_dir("odd"), reference_sql()[name], df.columns), name)


def test_history_gives_the_plan_at_any_moment(spark):
    rows = PlanTables(spark, data_dir(SMALL)).plan_rows
    history = plan_row_history(rows)
    middle = rows.agg(F.timestamp_micros(F.avg(F.unix_micros("exported_at")).cast("long"))).first()[0]
    for moment in (middle, rows.agg(F.max("exported_at")).first()[0]):
        then = current_rows(rows.where(F.col("exported_at") <= moment))
        assert_same_rows(spark_rows(plan_rows_at(history, moment)), spark_rows(then), str(moment))
