"""The Monday run: bring the stored tables up to date, then report the last complete week from them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from kassa.functions.periods import WeekPeriods, last_complete_week
from kassa.plans import ingest, staff, weekly
from kassa.sources.hierarchy import product_dimension
from kassa.sources.tables import Tables, read_path, scan_date_range


def monday_tables(spark: SparkSession, root: str, tables_root: str, as_of) -> dict:
    """Run all steps and return the report's tables by name.

    ``root`` holds what has landed (order pages, terminals, rota downloads, product sheet, aliases), ``tables_root`` the stored
    tables ``txn_lines``, ``daily_sales``, ``product_sales`` and ``schedule``. The last complete week and the one before
    are refreshed and every rota download up to ``as_of`` is stored. Each step replaces what it stored before, so a second run
    changes nothing. Days that only the stored daily table has, such as backfilled ones, count in the store figures.
    """
    t, store = Tables(spark, root), tables_root.rstrip("/")
    week = last_complete_week(as_of)
    ingest.refresh_everything(spark, t.order_pages, t.terminals, store, week - dt.timedelta(days=7), week + dt.timedelta(days=6))
    staff.store_rota_snapshots(spark, t.rota_rows, f"{store}/schedule", as_of)
    window = WeekPeriods.of(week).window
    return weekly.report_tables(
        scan_date_range(read_path(spark, f"{store}/txn_lines", "txn_lines"), *window), product_dimension(t.product_map),
        staff.stored_schedule(spark, f"{store}/schedule"), t.store_aliases, week,
        scan_date_range(read_path(spark, f"{store}/daily_sales", "daily_sales"), *window))


def monday_report(spark: SparkSession, root: str, tables_root: str, as_of="2026-04-06") -> DataFrame:
    """The report of the last complete week before ``as_of``, one row for each field."""
    return weekly.as_fields(monday_tables(spark, root, tables_root, as_of))
