"""Column expressions shared by the operators.

All are built-in Spark expressions, so they run inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that may not appear in a file or folder name.
_UNSAFE_RUN = r'[\\/:*?"<>|]+'


def normalize_line(col: Column) -> Column:
    """Trim a line code and drop a ``.0`` that follows digits (``' 5.0'`` -> ``'5'``).

    Null stays null; ``'5.00'``, ``'.0'`` and ``'K.0'`` keep their text.  Patterns are searched only in codes that may change.
    """
    clean = (F.btrim(col, F.lit(" \t\n\x0b\f\r")) == col) & ~col.endswith(".0")
    return F.when(clean, col).otherwise(F.regexp_replace(trim_ws(col), r"^([0-9]+)\.0$", "$1"))


def trim_ws(col: Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, CR, LF...)."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def empty_to_null(col: Column) -> Column:
    return F.when(col == F.lit(""), F.lit(None).cast("string")).otherwise(col)


def nan_to_null(col: Column) -> Column:
    return F.when(F.isnan(col), F.lit(None).cast("double")).otherwise(col)


def is_infinite(col: Column) -> Column:
    return col.isin(float("inf"), float("-inf"))


def round_half_up(col: Column, scale: int) -> Column:
    """Round half away from zero on the decimal value, returned as double.

    Doubles are cast to DECIMAL(38,12) before rounding so ties round the
    same way in every engine.  Values that are not near a tie need no decimal:
    a whole number divided by a power of ten is the same double.
    """
    power = F.lit(10.0 ** scale)
    scaled = col * power
    clear = (F.abs(scaled) < 1e10) & (F.abs(scaled - F.floor(scaled) - 0.5) > 1e-3)
    exact = F.round(col.cast("decimal(38,12)"), scale).cast("double")
    return F.when(clear, F.floor(scaled + 0.5) / power).otherwise(exact)


def safe_label(col: Column) -> Column:
    """Trim, then replace every run of file-name-unsafe characters by ``_``."""
    return F.regexp_replace(trim_ws(col), _UNSAFE_RUN, "_")


def not_prefixed(col: Column, code: str) -> Column:
    """True when ``col`` is not null and does not start with ``code``."""
    return col.isNotNull() & ~col.startswith(code)


def contains_code(col: Column, code: str) -> Column:
    """``col`` contains ``code`` anywhere; null counts as false."""
    return F.coalesce(col.contains(code), F.lit(False))


def month_number(yearmonth: Column) -> Column:
    return F.substring(yearmonth, -2, 2).try_cast("int")


def quarter_label(yearmonth: Column) -> Column:
    m = month_number(yearmonth)
    return F.when(m.between(1, 12), F.concat(F.lit("Q"), F.ceil(m / 3).cast("int").cast("string")))


def sum_or_zero(col: Column) -> Column:
    """Sum that skips nulls and gives 0 when there is nothing to add."""
    return F.coalesce(F.sum(col), F.lit(0.0))


def plan_axis_start(plan_id: Column, default: str) -> Column:
    """First ``20yy`` + month ``01``..``12`` found in a plan id, else ``default``."""
    found = F.regexp_extract(plan_id, r"(20[0-9]{2}(0[1-9]|1[0-2]))", 1)
    return F.when(found == "", F.lit(default)).otherwise(found)
