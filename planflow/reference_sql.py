"""Reference SQL (DuckDB dialect) per query, collected from the operator
modules, for testing results against an independent engine.

Each statement reads the input tables as views named after them.
"""

from __future__ import annotations


def reference_sql() -> dict:
    from planflow.operators import (
        allocation, audits, bridge, dimensions, history, horizon, prepare, receipt, reports, transit, upload, versions,
    )
    from planflow.plans import jobs, report_book
    from planflow.streaming import ingest

    return {
        "horizon_calendar": horizon.HORIZON_CALENDAR_SQL,
        "unpivot_horizon": horizon.UNPIVOT_HORIZON_SQL,
        "measure_columns": horizon.MEASURE_COLUMNS_SQL,
        "year_quarter": horizon.YEAR_QUARTER_SQL,
        "prepare_plan": prepare.PREPARE_PLAN_SQL,
        "product_info": dimensions.PRODUCT_INFO_SQL,
        "lag_day_distribution": allocation.LAG_DAY_DISTRIBUTION_SQL,
        "lag_allocation": allocation.LAG_ALLOCATION_SQL,
        "monthly_totals": receipt.MONTHLY_TOTALS_SQL,
        "net_output": receipt.NET_OUTPUT_SQL,
        "yield_by_month": receipt.YIELD_BY_MONTH_SQL,
        "net_receipt_core": receipt.NET_RECEIPT_CORE_SQL,
        "net_receipt": receipt.NET_RECEIPT_SQL,
        "pivot_line_process": reports.PIVOT_LINE_PROCESS_SQL,
        "pivot_receipt": reports.PIVOT_RECEIPT_SQL,
        "pivot_production": reports.PIVOT_PRODUCTION_SQL,
        "pivot_er": reports.PIVOT_ER_SQL,
        "pivot_hbm": reports.PIVOT_HBM_SQL,
        "crosstab_margins": reports.CROSSTAB_MARGINS_SQL,
        "summary_by_year": reports.SUMMARY_BY_YEAR_SQL,
        "pkg_quarter_blocks": reports.PKG_QUARTER_BLOCKS_SQL,
        "pkg_userfam": reports.PKG_USERFAM_SQL,
        "pkg_userfam_dr": reports.PKG_USERFAM_DR_SQL,
        "pkg_flash_rollup": reports.PKG_FLASH_ROLLUP_SQL,
        "pkg_flash_leaf": reports.PKG_FLASH_LEAF_SQL,
        "psi_wide": reports.PSI_WIDE_SQL,
        "psi_by_process": reports.PSI_BY_PROCESS_SQL,
        "conform_types": prepare.CONFORM_TYPES_SQL,
        "scan_plan_extent": prepare.SCAN_PLAN_EXTENT_SQL,
        "load_quarantine": prepare.LOAD_QUARANTINE_SQL,
        "map_product_fanout": prepare.MAP_PRODUCT_FANOUT_SQL,
        "null_profile": prepare.NULL_PROFILE_SQL,
        "plan_slice": prepare.PLAN_SLICE_SQL,
        "master_conflicts": dimensions.MASTER_CONFLICTS_SQL,
        "site_lookup": upload.SITE_LOOKUP_SQL,
        "upload_measures": upload.UPLOAD_MEASURES_SQL,
        "upload_body": upload.UPLOAD_BODY_SQL,
        "plan_month_axis": upload.PLAN_MONTH_AXIS_SQL,
        "upload_headers": upload.UPLOAD_HEADERS_SQL,
        "lost_output": transit.LOST_OUTPUT_SQL,
        "output_in_transit": transit.OUTPUT_IN_TRANSIT_SQL,
        "plan_row_history": history.PLAN_ROW_HISTORY_SQL,
        "fanout_audit": audits.FANOUT_AUDIT_SQL,
        "plan_key_duplicates": audits.PLAN_KEY_DUPLICATES_SQL,
        "unmapped_products": audits.UNMAPPED_PRODUCTS_SQL,
        "late_rows": audits.LATE_ROWS_SQL,
        "latest_final_plans": versions.LATEST_FINAL_PLANS_SQL,
        "net_receipt_latest": versions.NET_RECEIPT_LATEST_SQL,
        "forecast_drift": versions.FORECAST_DRIFT_SQL,
        "plan_intake_check": prepare.INTAKE_CHECK_SQL,
        "plan_version_delta": versions.PLAN_VERSION_DELTA_SQL,
        "receipt_bridge": bridge.RECEIPT_BRIDGE_SQL,
        "normalize_line": jobs.NORMALIZE_LINE_SQL,
        "safe_label": jobs.SAFE_LABEL_SQL,
        "receipt_by_site": reports.RECEIPT_BY_SITE_SQL,
        "report_layout": report_book.REPORT_LAYOUT_SQL,
        "plan_run": jobs.PLAN_RUN_SQL,
        "plan_load": prepare.PREPARE_PLAN_SQL,
        "plan_upsert_corrections": ingest.CURRENT_ROWS_SQL,
        "plan_stream_ingest": ingest.CURRENT_ROWS_SQL,
        "stream_wafer_totals": ingest.WAFER_TOTALS_SQL,
    }
