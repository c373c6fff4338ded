"""Scalar rules on small hand-made rows, including odd values."""

from pyspark.sql import functions as F

from planflow.functions import expressions as X


def _one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_normalize_line(spark):
    raw = [None, "5.0", " 5.0", "5.0 ", "12.0", "5.00", ".0", "K.0", " K ", "9", "\t7.0\n", "0.0"]
    want = [None, "5", "5", "5", "12", "5.00", ".0", "K.0", "K", "9", "7", "0"]
    df = _one_col(spark, raw).select(X.normalize_line(F.col("v")).alias("n"))
    got = [r.n for r in df.collect()]
    assert got == want
    twice = df.select(X.normalize_line(F.col("n")).alias("n2")).collect()
    assert [r.n2 for r in twice] == want


def test_safe_label(spark):
    # Made-up labels with characters that are not allowed in file names.
    raw = [None, ' "Jan/26 base: rev 2" | 검토* ', "a//b", "plain", "x\\y?z<>"]
    want = [None, '_Jan_26 base_ rev 2_ _ 검토_', "a_b", "plain", "x_y_z_"]
    df = _one_col(spark, raw).select(X.safe_label(F.col("v")).alias("s"))
    got = [r.s for r in df.collect()]
    assert got == want
    again = df.select(X.safe_label(F.col("s")).alias("t")).collect()
    assert [r.t for r in again] == want


def test_round_half_up_ties(spark):
    df = spark.createDataFrame([(0.125,), (-0.125,), (2.5,), (-2.5,), (1.0000000049,)], "v double")
    got = [r.r for r in df.select(X.round_half_up(F.col("v"), 2).alias("r")).collect()]
    assert got == [0.13, -0.13, 2.5, -2.5, 1.0]
    got0 = [r.r for r in df.select(X.round_half_up(F.col("v"), 0).alias("r")).collect()]
    assert got0 == [0.0, -0.0, 3.0, -3.0, 1.0]


def test_quarters_and_axis_start(spark):
    months = ["202601", "202603", "202604", "202612", "202613", "2026xx"]
    df = _one_col(spark, months).select(X.quarter_label(F.col("v")).alias("q"))
    assert [r.q for r in df.collect()] == ["Q1", "Q1", "Q2", "Q4", None, None]
    ids = ["P202604_B03017_v2", "base-03017-r2", "P202613_B03017_v2", "2020120", "x2027011"]
    got = _one_col(spark, ids).select(X.plan_axis_start(F.col("v"), "202601").alias("s")).collect()
    assert [r.s for r in got] == ["202604", "202601", "202601", "202012", "202701"]


def test_round_half_up_equals_decimal_rounding(spark):
    values = [0.0, -0.3e-8, 0.5e-8, 1.5e-8, 2.675, -2.5e-8, 1.000000005, 123456.123456785, 1e11 + 0.125, None] + [
        i * 0.37e-8 - 3.3e-7 for i in range(200)]
    rows = spark.createDataFrame([(v,) for v in values], "x double")
    decimal = F.round(F.col("x").cast("decimal(38,12)"), 8).cast("double")
    assert rows.where(~X.round_half_up(F.col("x"), 8).eqNullSafe(decimal)).count() == 0
