"""One run of the plan calculation over a folder of input tables.

``PlanFlow`` builds every stage as a lazy DataFrame, once, so that the
reports and uploads of one run share one prepared plan and one unpivot.
Building stages runs Spark jobs only to write the lineage cuts (the prepared
plan, and quantity totals and net receipt when asked) and for bounded size checks that decide
whether a derived lookup is broadcast.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from planflow.config import DEFAULT_CONFIG, LEAD_DAYS, PlanConfig
from planflow.operators import allocation, crosstab, dimensions, horizon, prepare, receipt, reports
from planflow.sinks.tables import lineage_cut_path, remove_own_folder, write_plan_table
from planflow.sources.tables import PlanTables


class PlanFlow:
    """Lazy stages of the net-receipt calculation for one input folder."""

    def __init__(
        self,
        spark: SparkSession,
        tables_dir: str,
        config: PlanConfig = DEFAULT_CONFIG,
        materialize: bool = True,
        dedupe_mapping: bool = True,
        plans: DataFrame | None = None,
        plan_rows: DataFrame | None = None,
        prepared: DataFrame | None = None,
    ):
        """``plans`` (column ``plan_id``) limits the run to some plans; only their rows enter the calculation.

        ``plan_rows`` are exported rows to use in place of the folder's, ``prepared`` rows that are prepared already.
        """
        self.spark = spark
        self.tables_dir = tables_dir
        self.config = config
        self.materialize = materialize
        self.dedupe_mapping = dedupe_mapping
        self.plans = plans
        self._cuts: list = []
        self._receipts_stored = False
        self._observed = Observation()
        self.tables = PlanTables(spark, tables_dir)
        self._given_rows = plan_rows
        if prepared is not None:
            self.__dict__["prepared"] = prepared

    @cached_property
    def plan_rows(self) -> DataFrame:
        """The exported rows that enter the calculation."""
        rows = self.tables.plan_rows if self._given_rows is None else self._given_rows
        return rows if self.plans is None else rows.join(self.plans.select("plan_id"), "plan_id", "left_semi")

    @cached_property
    def prepared_lazy(self) -> DataFrame:
        return prepare.prepare_plan(self.plan_rows, self.tables.plan_map_rows, self.config, self.dedupe_mapping)

    @cached_property
    def sorted_out(self) -> DataFrame:
        """Rows that a plan table can store and rows that it cannot, written once, each kind in a folder of its own.

        The prepared rows feed three branches (quantities, lead times, yields), which then start from a plain scan; rows of
        one measure stand together in every file, so that a filter on measures skips the others.
        """
        rows = prepare.sorted_out(self.plan_rows, self.tables.plan_map_rows, self.config, self.dedupe_mapping)
        counted = rows.observe(
            self._observed, F.count_if("storable").alias("stored"), F.count_if(~F.col("storable")).alias("set_aside"),
            *[F.count_if(F.col(key).isNull()).alias(f"without_{key}") for key in ("product_adj", "line", "design_rule")])
        return self.cut(counted.sortWithinPartitions("storable", "measure"), "prepared", "storable")

    @property
    def load_counts(self) -> dict[str, int]:
        """Prepared rows stored, set aside, and without a key of the calculation, counted while they were written."""
        self.sorted_out  # written on first use
        return self._observed.get

    @cached_property
    def prepared(self) -> DataFrame:
        """The prepared rows of all plans."""
        if not self.materialize:
            return self.prepared_lazy
        return self.sorted_out.where("storable").select(*prepare.PREPARED_COLUMNS)

    @cached_property
    def quarantined(self) -> DataFrame:
        """The rows that a plan table cannot store; a row with several mappings counts once."""
        return self.sorted_out.where("not storable").select("plan_id", "sheet_row", "row_id", "bad_columns").distinct()

    @property
    def table_suffix(self) -> str:
        return "" if self.dedupe_mapping else "_fanout"

    @cached_property
    def calendar(self) -> DataFrame:
        return horizon.horizon_calendar(self.tables.fiscal_days, self.config)

    @cached_property
    def long(self) -> DataFrame:
        return horizon.unpivot_horizon(self.prepared, self.tables.fiscal_days, self.config)

    @cached_property
    def product_info(self) -> DataFrame:
        return dimensions.product_info(self.tables.product_master)

    @cached_property
    def quantity_totals(self) -> DataFrame:
        return receipt.quantity_totals(self.long, self.product_info)

    @cached_property
    def monthly_totals(self) -> DataFrame:
        return receipt.monthly_totals(self.quantity_totals)

    @cached_property
    def net_output(self) -> DataFrame:
        return receipt.net_output(self.quantity_totals)

    @cached_property
    def lag_day_distribution(self) -> DataFrame:
        return allocation.lag_day_distribution(self.long, self.tables.fiscal_days)

    @cached_property
    def lag_allocation(self) -> DataFrame:
        return allocation.lag_allocation(self.lag_day_distribution, self.config)

    @cached_property
    def yield_by_month(self) -> DataFrame:
        return receipt.yield_by_month(self.long)

    @cached_property
    def quantity_series(self) -> DataFrame:
        return receipt.quantity_series(self.prepared, self.product_info)

    @property
    def _shares_by_line(self) -> DataFrame:
        """``lag_allocation``, with the lead-time rows of a product and line brought together before they become months.

        The number of partitions is given, because these few bytes become many rows: merged into large partitions, as their
        size suggests, they would keep a few tasks busy for long.
        """
        partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        leads = self.prepared.where(F.col("measure") == LEAD_DAYS).repartition(partitions, "plan_id", "product_adj", "line")
        long = horizon.unpivot_horizon(leads, self.tables.fiscal_days, self.config)
        return allocation.lag_allocation(allocation.lag_day_distribution(long, self.tables.fiscal_days), self.config)

    @cached_property
    def net_receipt_core(self) -> DataFrame:
        return receipt.net_receipt_core(self.net_output, self.lag_allocation, self.yield_by_month, self.config)

    @cached_property
    def net_receipt(self) -> DataFrame:
        return self._receipts()

    def _receipts(self, labelled: DataFrame | None = None) -> DataFrame:
        return receipt.net_receipt(
            self.quantity_series, self._shares_by_line, receipt.yield_series(self.prepared), self.calendar, self.config, labelled)

    @cached_property
    def report_base(self) -> DataFrame:
        """net_receipt rows with labels and display ranks, for all reports."""
        if self._receipts_stored:
            return self._labelled(self.net_receipt)
        return self._receipts(self._labelled(self.quantity_series))

    def _labelled(self, rows: DataFrame) -> DataFrame:
        t = self.tables
        return crosstab.report_base(rows, t.fab_lines, t.process_rules, t.display_orders)

    def report(self, name: str) -> DataFrame:
        """One summary report block by name."""
        base, cfg, t = self.report_base, self.config, self.tables
        builders = {
            "pivot_line_process": lambda: reports.pivot_line_process(base, cfg),
            "pivot_receipt": lambda: reports.pivot_receipt(base, cfg),
            "pivot_production": lambda: reports.pivot_production(base, cfg),
            "pivot_er": lambda: reports.pivot_er(base, cfg),
            "pivot_hbm": lambda: reports.pivot_hbm(base, cfg),
            "crosstab_margins": lambda: reports.crosstab_margins(base, cfg),
            "summary_by_year": lambda: reports.summary_by_year(base, cfg),
            "pkg_quarter_blocks": lambda: reports.pkg_quarter_blocks(base, cfg),
            "pkg_userfam": lambda: reports.pkg_userfam(base, self.product_info, t.display_orders, cfg),
            "pkg_userfam_dr": lambda: reports.pkg_userfam_dr(base, self.product_info, cfg),
            "pkg_flash_rollup": lambda: reports.pkg_flash_rollup(base, t.display_orders, cfg),
            "pkg_flash_leaf": lambda: reports.pkg_flash_leaf(base, cfg),
            "psi_wide": lambda: reports.psi_wide(base, cfg),
            "psi_by_process": lambda: reports.psi_by_process(reports.psi_ranked(base, cfg), cfg),
        }
        return builders[name]()

    def write_quantities(self) -> None:
        """Store the quantity sums, for a net receipt that is read once and need not be stored itself.

        They feed both the monthly totals (X) and the net output behind the receipt (A); column pruning would otherwise
        turn them into two aggregations of the same rows.
        """
        self.__dict__["quantity_series"] = self.cut(self.quantity_series, "totals")

    def write_net_receipt(self, path: str | None = None) -> DataFrame:
        """Compute net receipt, store it per plan and use the stored table from now on.

        Without ``path`` the result goes to a fresh lineage-cut folder (for
        reports built on it); with ``path`` it replaces that table's plans.
        """
        self.write_quantities()
        if path is None:
            stored = self.cut(self.net_receipt, "net_receipt")
        else:
            stored = write_plan_table(self.net_receipt, path, ("product", "line", "yearmonth"))
        self.__dict__["net_receipt"] = stored
        self._receipts_stored = True
        return stored

    def write_report_base(self) -> None:
        """Store the rows of all reports with their labels and ranks, for runs that build many reports."""
        self.__dict__["report_base"] = self.cut(self.report_base.select(*reports.BASE_COLUMNS), "report_base")

    def cut(self, df: DataFrame, name: str, *partitions: str) -> DataFrame:
        """``df``, written to a fresh lineage-cut folder and read back."""
        path = lineage_cut_path(self.spark, name)
        self._cuts.append(path)
        df.write.partitionBy(*partitions).parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def release(self) -> None:
        """Remove the lineage-cut folders this flow wrote.

        Call only when no DataFrame still to be used reads from them, i.e.
        when the results were written to their own tables and read back.
        """
        for path in self._cuts:
            remove_own_folder(self.spark, path)
        self._cuts.clear()
