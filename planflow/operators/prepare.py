"""From exported sheet rows to the prepared plan.

A plan is exported as sheet rows; a row may be re-sent (same ``row_id``) and
a later export of the same ``(plan_id, sheet_row)`` corrects the earlier one.
``current_rows`` keeps the latest export of every sheet row; ``prepare_plan``
then keeps the planning measures, cleans the line code, zeroes the prior-year
months and attaches the adjusted product code from the plan's mapping sheet.

All steps are narrow except the latest-export aggregation keyed by
``(plan_id, sheet_row)`` (combined map-side, so re-sent copies collapse
before the shuffle) and the mapping join, which broadcasts the mapping when
its size estimate proves it small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from planflow.config import (
    DEFAULT_CONFIG,
    MONTH_COLUMNS,
    PLAN_MONTH_COLUMNS,
    PLAN_TEXT_COLUMNS,
    PRIOR_MONTH_COLUMNS,
    PlanConfig,
)
from planflow.functions.expressions import (
    empty_to_null,
    is_infinite,
    nan_to_null,
    normalize_line,
    trim_ws,
)
from planflow.operators.dimensions import small_side

PREPARED_COLUMNS = (
    ("plan_id", "sheet_row", "row_id", "product", "product_adj", "line", "design_rule", "prod_desc", "measure")
    + MONTH_COLUMNS
    + ("exported_at",)
)

RAW_COLUMNS = (
    ("row_id", "plan_id", "sheet_row", "product", "line", "design_rule", "prod_desc", "measure")
    + MONTH_COLUMNS
    + ("exported_at",)
)


def latest_per_sheet_row(rows: DataFrame) -> DataFrame:
    """Keep, per ``(plan_id, sheet_row)``, the row with the latest ``exported_at``.

    Ties go to the larger ``row_id``; exact re-sent copies count once.  This is
    the greatest ``(exported_at, row_id, ...)`` struct per key: an aggregation
    that is combined map-side before the shuffle, so re-sent copies and
    corrections of one sheet row collapse in each task first -- a sheet row
    re-sent a huge number of times never lands whole on one task.  A hash leads
    the keys, so that sorting them compares numbers, hardly ever texts.
    """
    keys = ("plan_id", "sheet_row")
    others = [c for c in rows.columns if c not in keys + ("exported_at", "row_id")]
    best = F.max(F.struct("exported_at", "row_id", *others)).alias("_best")
    return rows.groupBy(F.xxhash64(*keys).alias("_hash"), *keys).agg(best).select(*keys, "_best.*")


def current_rows(plan_rows: DataFrame, columns: tuple = RAW_COLUMNS) -> DataFrame:
    """The current export of every plan sheet row; only ``columns`` and what orders the exports are read."""
    needed = dict.fromkeys(("plan_id", "sheet_row", "exported_at", "row_id", *columns))
    return latest_per_sheet_row(plan_rows.select(*needed)).select(*columns)


def conform_types(plan_rows: DataFrame) -> DataFrame:
    """Coerce raw rows to the plan table's types: '' -> null, NaN -> null.

    Every row is kept; applying it twice gives the same rows as once.
    """
    cols = []
    for name in RAW_COLUMNS:
        if name in PLAN_TEXT_COLUMNS:
            cols.append(empty_to_null(F.col(name)).alias(name))
        elif name in MONTH_COLUMNS:
            cols.append(nan_to_null(F.col(name)).alias(name))
        else:
            cols.append(F.col(name))
    return plan_rows.select(*cols)


def _any_infinite(columns) -> Column:
    """One array predicate instead of a long OR chain (keeps plans small)."""
    cells = F.array(*[F.col(c) for c in columns])
    return F.exists(cells, lambda x: F.coalesce(is_infinite(x), F.lit(False)))


def _planning_rows(plan_rows: DataFrame, config: PlanConfig) -> DataFrame:
    """Current rows of the planning measures with cleaned cells.

    ``_infinite`` flags rows with +/-Infinity in a plan month.  It is computed
    in the same projection as the cleaned cells, so later filters refer to one
    boolean column rather than to 24 rewritten cells (which would make the
    optimizer's constraint inference grow with every aliased column).
    """
    planning = F.col("measure").isin(*config.measures)
    others = [c for c in RAW_COLUMNS if c not in MONTH_COLUMNS]
    ordering = ("plan_id", "sheet_row", "exported_at", "row_id")
    content = [*MONTH_COLUMNS, *[c for c in others if c not in ordering]]
    # A later export may change a row's measure, so all rows are compared, but only those of the measures take their content along.
    compared = plan_rows.select(*ordering, F.when(planning, F.struct(*content)).alias("_content"))
    rows = latest_per_sheet_row(compared).filter(F.col("_content").isNotNull()).select(*ordering, "_content.*")
    zero_cols = () if config.keep_pre else PRIOR_MONTH_COLUMNS
    cells = [
        (F.lit(0.0) if c in zero_cols else nan_to_null(F.col(c))).alias(c) for c in MONTH_COLUMNS
    ]
    return rows.select(*others, *cells, _any_infinite(PLAN_MONTH_COLUMNS).alias("_infinite"))


def _infinite_columns() -> Column:
    """Names of the plan months that hold +/-Infinity."""
    return F.filter(
        F.array(*[F.when(F.coalesce(is_infinite(F.col(c)), F.lit(False)), F.lit(c)) for c in PLAN_MONTH_COLUMNS]),
        lambda x: x.isNotNull(),
    )


def first_mapping(plan_map_rows: DataFrame) -> DataFrame:
    """One mapping per ``(plan_id, product)``: the row with the smallest ``src_row``.

    The target is trimmed and an empty target becomes null.  A null product is
    a key value like any other.
    """
    w = Window.partitionBy("plan_id", "product").orderBy(F.col("src_row").asc())
    return (
        plan_map_rows.withColumn("_rn", F.row_number().over(w))
        .filter(F.col("_rn") == 1)
        .select(
            "plan_id",
            "product",
            empty_to_null(trim_ws(F.col("product_adj"))).alias("product_adj"),
        )
    )


def attach_mapping(rows: DataFrame, mapping: DataFrame) -> DataFrame:
    """Left join rows to a per-``(plan_id, product)`` mapping; null matches null."""
    m = small_side(
        mapping.select(
            F.col("plan_id").alias("_m_plan_id"),
            F.col("product").alias("_m_product"),
            F.col("product_adj"),
        )
    )
    cond = (rows["plan_id"] == m["_m_plan_id"]) & rows["product"].eqNullSafe(m["_m_product"])
    return rows.join(m, cond, "left").drop("_m_plan_id", "_m_product")


def all_mappings(plan_map_rows: DataFrame) -> DataFrame:
    """Every mapping row, target trimmed and empty targets null (no de-dup)."""
    return plan_map_rows.select(
        "plan_id", "product", empty_to_null(trim_ws(F.col("product_adj"))).alias("product_adj")
    )


def prepare_plan(
    plan_rows: DataFrame,
    plan_map_rows: DataFrame,
    config: PlanConfig = DEFAULT_CONFIG,
    dedupe_mapping: bool = True,
) -> DataFrame:
    """Prepared rows of every plan, one per kept current sheet row.

    Rows holding an infinite value in a plan month cannot be stored in the
    numeric plan table; they are left out here and reported by
    :func:`load_quarantine`.  With ``dedupe_mapping=False`` (the older
    command-line behaviour) every mapping row of a product applies, so
    duplicate mappings multiply plan rows.
    """
    rows = _planning_rows(plan_rows, config).filter(~F.col("_infinite"))
    return _with_product(rows, plan_map_rows, dedupe_mapping).select(*PREPARED_COLUMNS)


def _with_product(rows: DataFrame, plan_map_rows: DataFrame, dedupe_mapping: bool) -> DataFrame:
    """Rows with a clean line code and the adjusted product code of their plan's mapping sheet."""
    mapping = first_mapping(plan_map_rows) if dedupe_mapping else all_mappings(plan_map_rows)
    return attach_mapping(rows.withColumn("line", normalize_line(F.col("line"))), mapping)


def sorted_out(
    plan_rows: DataFrame, plan_map_rows: DataFrame, config: PlanConfig = DEFAULT_CONFIG, dedupe_mapping: bool = True
) -> DataFrame:
    """The rows of :func:`prepare_plan` and those it leaves out, from one pass over the exports.

    ``storable`` tells them apart; ``bad_columns`` names the infinite months of the others.
    """
    rows = _with_product(_planning_rows(plan_rows, config), plan_map_rows, dedupe_mapping)
    return rows.select(
        *PREPARED_COLUMNS, F.when(F.col("_infinite"), _infinite_columns()).alias("bad_columns"),
        (~F.col("_infinite")).alias("storable"),
    )


def load_quarantine(plan_rows: DataFrame, config: PlanConfig = DEFAULT_CONFIG) -> DataFrame:
    """Planning rows that hold +/-Infinity in a plan month, naming those columns."""
    rows = _planning_rows(plan_rows, config).filter(F.col("_infinite"))
    return rows.select("plan_id", "sheet_row", "row_id", _infinite_columns().alias("bad_columns"))


def scan_plan_extent(plan_rows: DataFrame) -> DataFrame:
    """Cut each plan to its body: rows from the first to the last with a product.

    Blank rows inside the body stay and are flagged ``is_blank``.
    """
    rows = current_rows(plan_rows, ("plan_id", "sheet_row", "row_id", "product", "measure"))
    blank = F.coalesce(trim_ws(F.col("product")) == "", F.lit(True))
    rows = rows.withColumn("is_blank", blank)
    bounds = (
        rows.filter(~F.col("is_blank"))
        .groupBy(F.col("plan_id").alias("_b_plan_id"))
        .agg(F.min("sheet_row").alias("_first"), F.max("sheet_row").alias("_last"))
    )
    joined = rows.join(small_side(bounds), rows["plan_id"] == bounds["_b_plan_id"], "inner")
    return joined.filter(F.col("sheet_row").between(F.col("_first"), F.col("_last"))).select(
        "plan_id", "sheet_row", "row_id", "product", "measure", "is_blank"
    )


def intake_check(plan_rows: DataFrame, plan_map_rows: DataFrame, plan_registry: DataFrame) -> DataFrame:
    """Whether each plan named in any of the three tables may run, and the first reason why not."""
    found = scan_plan_extent(plan_rows).select("plan_id", F.lit(1).alias("body"), F.lit(False).alias("mapped"))
    for table, mapped in ((plan_rows, False), (plan_registry, False), (plan_map_rows, True)):
        found = found.union(table.select("plan_id", F.lit(0), F.lit(mapped)))
    plans = found.groupBy("plan_id").agg(F.sum("body").alias("n_body_rows"), F.max("mapped").alias("has_mapping"))
    return plans.withColumn(
        "outcome",
        F.when(F.coalesce(trim_ws(F.col("plan_id")), F.lit("")) == "", "no_plan_id")
        .when(F.col("n_body_rows") == 0, "no_body").when(~F.col("has_mapping"), "no_mapping").otherwise("ok"),
    )


def map_product_fanout(
    plan_rows: DataFrame, plan_map_rows: DataFrame, config: PlanConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Attach every mapping row of the plan with an equal product (no de-dup).

    Duplicate mappings multiply plan rows; a row without a match appears once
    with null ``src_row`` and ``product_adj``.
    """
    rows = (
        _planning_rows(plan_rows, config)
        .filter(~F.col("_infinite"))
        .select("plan_id", "sheet_row", "product")
    )
    m = small_side(
        plan_map_rows.select(
            F.col("plan_id").alias("_m_plan_id"),
            F.col("product").alias("_m_product"),
            "src_row",
            "product_adj",
        )
    )
    cond = (rows["plan_id"] == m["_m_plan_id"]) & rows["product"].eqNullSafe(m["_m_product"])
    return rows.join(m, cond, "left").select("plan_id", "sheet_row", "product", "src_row", "product_adj")


PROFILE_COLUMNS = (
    ("product", "product_adj", "line", "design_rule", "prod_desc", "measure")
    + MONTH_COLUMNS
    + ("row_id", "sheet_row", "exported_at")
)


def null_profile(prepared: DataFrame) -> DataFrame:
    """Null count per column of each plan's prepared rows (one pass, one shuffle)."""
    counts = prepared.groupBy("plan_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"_n_{c}") for c in PROFILE_COLUMNS],
    )
    stack = F.explode(
        F.array(
            *[
                F.struct(F.lit(c).alias("column_name"), F.col(f"_n_{c}").alias("n_null"))
                for c in PROFILE_COLUMNS
            ]
        )
    ).alias("_c")
    return counts.select("plan_id", "n_rows", stack).select(
        "plan_id", "_c.column_name", "n_rows", "_c.n_null"
    )


# -- reference SQL (DuckDB dialect) used to test the operators above --------


def _sql_trim(expr: str) -> str:
    return f"regexp_replace({expr}, '^\\s+|\\s+$', '', 'g')"


def _sql_month_cells(zero_prior: bool = True) -> str:
    cells = []
    for c in MONTH_COLUMNS:
        if zero_prior and c in PRIOR_MONTH_COLUMNS:
            cells.append(f"CAST(0.0 AS DOUBLE) AS {c}")
        else:
            cells.append(f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}")
    return ", ".join(cells)


_SQL_MEASURES = ", ".join(f"'{m}'" for m in DEFAULT_CONFIG.measures)
_SQL_ANY_INFINITE = " OR ".join(f"coalesce(isinf({c}), false)" for c in PLAN_MONTH_COLUMNS)

# Current export of every sheet row.
CURRENT_ROWS_CTE_SQL = """
current_rows AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY plan_id, sheet_row ORDER BY exported_at DESC, row_id DESC) AS _rn
    FROM plan_rows) WHERE _rn = 1
)"""

# Prepared plan rows: planning measures, clean line, zero prior months, mapping.
PREPARED_CTE_SQL = CURRENT_ROWS_CTE_SQL + f""",
kept_rows AS (
  SELECT * FROM current_rows WHERE measure IN ({_SQL_MEASURES})
),
first_map AS (
  SELECT plan_id, product, nullif({_sql_trim('product_adj')}, '') AS product_adj FROM (
    SELECT *, row_number() OVER (PARTITION BY plan_id, product ORDER BY src_row) AS _rn FROM plan_map_rows
  ) WHERE _rn = 1
),
prepared AS (
  SELECT k.plan_id, k.sheet_row, k.row_id, k.product, m.product_adj,
    regexp_replace({_sql_trim('k.line')}, '^([0-9]+)\\.0$', '\\1') AS line,
    k.design_rule, k.prod_desc, k.measure, {_sql_month_cells()}, k.exported_at
  FROM kept_rows k
  LEFT JOIN first_map m ON k.plan_id = m.plan_id AND k.product IS NOT DISTINCT FROM m.product
  WHERE NOT ({_SQL_ANY_INFINITE})
)"""

PREPARE_PLAN_SQL = "WITH " + PREPARED_CTE_SQL + "\nSELECT * FROM prepared"

_SQL_TEXT = ("plan_id", "product", "line", "design_rule", "prod_desc", "measure")

CONFORM_TYPES_SQL = "SELECT " + ", ".join(
    f"nullif({c}, '') AS {c}" if c in _SQL_TEXT
    else (f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" if c in MONTH_COLUMNS else c)
    for c in RAW_COLUMNS
) + " FROM plan_rows"

SCAN_PLAN_EXTENT_SQL = "WITH " + CURRENT_ROWS_CTE_SQL + f""",
marked AS (
  SELECT plan_id, sheet_row, row_id, product, measure, coalesce({_sql_trim('product')} = '', true) AS is_blank
  FROM current_rows
),
bounds AS (
  SELECT plan_id, min(sheet_row) AS lo, max(sheet_row) AS hi FROM marked WHERE NOT is_blank GROUP BY plan_id
)
SELECT m.* FROM marked m JOIN bounds b ON m.plan_id = b.plan_id AND m.sheet_row BETWEEN b.lo AND b.hi"""

_SQL_BAD_LIST = "[" + ", ".join(f"CASE WHEN coalesce(isinf({c}), false) THEN '{c}' END" for c in PLAN_MONTH_COLUMNS) + "]"

LOAD_QUARANTINE_SQL = "WITH " + CURRENT_ROWS_CTE_SQL + f"""
SELECT plan_id, sheet_row, row_id, list_filter({_SQL_BAD_LIST}, lambda x: x IS NOT NULL) AS bad_columns
FROM current_rows WHERE measure IN ({_SQL_MEASURES}) AND ({_SQL_ANY_INFINITE})"""

MAP_PRODUCT_FANOUT_SQL = "WITH " + CURRENT_ROWS_CTE_SQL + f"""
SELECT k.plan_id, k.sheet_row, k.product, m.src_row, m.product_adj
FROM current_rows k
LEFT JOIN plan_map_rows m ON k.plan_id = m.plan_id AND k.product IS NOT DISTINCT FROM m.product
WHERE k.measure IN ({_SQL_MEASURES}) AND NOT ({_SQL_ANY_INFINITE})"""

NULL_PROFILE_SQL = "WITH " + PREPARED_CTE_SQL + "\n" + "\nUNION ALL\n".join(
    f"SELECT plan_id, '{c}' AS column_name, count(*) AS n_rows, count(*) - count({c}) AS n_null FROM prepared GROUP BY plan_id"
    for c in PROFILE_COLUMNS
)

PLAN_SLICE_SQL = "WITH " + PREPARED_CTE_SQL + """
SELECT * FROM prepared WHERE plan_id = (
  SELECT plan_id FROM plan_rows GROUP BY plan_id ORDER BY count(*) DESC, plan_id LIMIT 1)"""

INTAKE_CHECK_SQL = f"""
WITH body AS ({SCAN_PLAN_EXTENT_SQL}),
plans AS (SELECT plan_id FROM plan_rows UNION SELECT plan_id FROM plan_map_rows UNION SELECT plan_id FROM plan_registry),
checked AS (
  SELECT plan_id, (SELECT count(*) FROM body b WHERE b.plan_id IS NOT DISTINCT FROM p.plan_id) AS n_body_rows,
    EXISTS (SELECT 1 FROM plan_map_rows m WHERE m.plan_id IS NOT DISTINCT FROM p.plan_id) AS has_mapping
  FROM plans p
)
SELECT plan_id, n_body_rows, has_mapping,
  CASE WHEN trim(coalesce(plan_id, '')) = '' THEN 'no_plan_id' WHEN n_body_rows = 0 THEN 'no_body'
    WHEN NOT has_mapping THEN 'no_mapping' ELSE 'ok' END AS outcome
FROM checked"""
