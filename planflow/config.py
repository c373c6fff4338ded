"""Planning constants and run switches.

A two-year plan covers 28 months: September to December of the prior year
(columns ``pre_m9``..``pre_m12``), then the base year (``y0m1``..``y0m12``)
and the year after (``y1m1``..``y1m12``).  Everything that depends on the
base year is derived from :class:`PlanConfig` so a new planning cycle only
changes one number.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# The 29 planning measure codes a plan sheet may carry; any other code is a
# stray row and is left out when a plan is prepared.
PLANNING_MEASURES = (
    "ASY_EOH", "CA", "CE", "CF", "CT", "C_TOT", "EDS_EOH", "FAB_EOH", "FAB_GUIDE",
    "FAB_IN", "FAB_OUT", "FAB_P_E", "GD", "STK_EOH", "TOT_EOH", "TST_EOH", "WH_ADJ_B",
    "WH_AVAIL", "WH_EOH", "WH_EXE", "WH_GUIDE", "WH_STOCK", "WORK_DAY", "YA", "YC",
    "YE", "YF", "YL", "YT",
)

# Month columns of a plan sheet in horizon order: month position -3..0 are the
# four prior-year months, 1..12 the base year, 13..24 the year after.
PRIOR_MONTH_COLUMNS = ("pre_m9", "pre_m10", "pre_m11", "pre_m12")
BASE_MONTH_COLUMNS = tuple(f"y0m{i}" for i in range(1, 13))
NEXT_MONTH_COLUMNS = tuple(f"y1m{i}" for i in range(1, 13))
PLAN_MONTH_COLUMNS = BASE_MONTH_COLUMNS + NEXT_MONTH_COLUMNS
MONTH_COLUMNS = PRIOR_MONTH_COLUMNS + PLAN_MONTH_COLUMNS
HORIZON_LENGTH = len(MONTH_COLUMNS)

# Text columns of a raw plan row, in sheet order.
PLAN_TEXT_COLUMNS = ("plan_id", "product", "line", "design_rule", "prod_desc", "measure")

# Measures with a fixed role in the receipt calculation.
WAFER_OUT = "FAB_OUT"        # wafers out of the fab
PACKAGE_IN = "WH_GUIDE"      # packaged chips into the warehouse
WAFER_TRANSFER = "FAB_P_E"   # wafers transferred out (not received)
LEAD_DAYS = "C_TOT"          # total lead time in days
CUMULATIVE_YIELD = "YC"      # cumulative yield 0..1

# Prefix and substrings that mark engineering and stacked-memory products.
ENGINEERING_CODE = "ER"
STACKED_MEMORY_CODE = "HBM"

# Label of a subtotal row in the crosstab reports.
TOTAL_LABEL = "TOTAL"

# Upload rules: sheet measure -> planning-system measure name.  Rules marked
# True apply only to products whose adjusted code does not start with "ER".
# CA and CT are summed into one lead-time measure; YT feeds two measures, the
# second of which is a constant yield of 1.
UPLOAD_RULES = (
    ("FAB_OUT", "FABOutPlanOverride", False),
    ("CF", "FABTATOverrideTwin", False),
    ("YF", "FABYieldOverrideTwin", False),
    ("FAB_P_E", "PETransferOverride", True),
    ("WH_GUIDE", "WHInPlanOverride", True),
    ("CE", "EDSTATOverrideTwin", True),
    ("YE", "EDSYieldOverrideTwin", True),
    ("YA", "ASYYieldOverrideTwin", True),
    ("YT", "TSTYieldOverrideTwin", True),
)
UPLOAD_SUMMED_LEAD = (("CA", "CT"), "BETATOverrideTwin")
UPLOAD_CONSTANT_YIELD = ("YT", "MODYieldOverrideTwin")
UPLOAD_MONTHS = 24

# Header cells of the upload grid's third row, left of the month columns.
UPLOAD_KEY_HEADERS = ("Version.[Version Name]", "FAM6Item.[FAM6]", "Line.[Line]", "Measure")

# Start of the upload month axis when a plan id carries no year-month.
DEFAULT_AXIS_START = "202601"


@dataclass(frozen=True)
class PlanConfig:
    """Parameters of one planning cycle.

    ``base_year`` is the first full plan year; the horizon runs from September
    of the year before to December of the year after.  ``keep_pre`` keeps the
    prior-year month cells instead of zeroing them when a plan is prepared.
    """

    base_year: int = 2026
    keep_pre: bool = False
    measures: tuple = field(default=PLANNING_MEASURES)

    @property
    def prior_year(self) -> str:
        return str(self.base_year - 1)

    @property
    def plan_years(self) -> tuple:
        return (str(self.base_year), str(self.base_year + 1))

    @property
    def horizon_start(self) -> str:
        return f"{self.base_year - 1}09"

    @property
    def horizon_end(self) -> str:
        return f"{self.base_year + 1}12"

    @property
    def plan_months(self) -> tuple:
        """The 24 year-months of the two plan years, ``yyyymm`` strings."""
        return tuple(f"{y}{m:02d}" for y in self.plan_years for m in range(1, 13))

    @property
    def second_year_months(self) -> tuple:
        return self.plan_months[12:]


DEFAULT_CONFIG = PlanConfig()
