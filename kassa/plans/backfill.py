"""Backfill of the stored daily channel table from the legacy sales spreadsheet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassa.functions.periods import WeekPeriods, date_range_filter
from kassa.operators import backfill, rollups, sales
from kassa.session import materialised
from kassa.sources.legacy import read_legacy_csv
from kassa.sources.schemas import DAILY_SALES
from kassa.sources.sinks import append_rows
from kassa.sources.tables import Tables


def _parts(spark: SparkSession, root: str):
    t = Tables(spark, root)
    mapped = backfill.legacy_sales_mapped(t.legacy_sales, t.store_aliases)
    daily = rollups.daily_channel_sales_dense(t.txn_lines)
    gaps = backfill.backfill_gaps(mapped, daily)
    return mapped, daily, gaps


def legacy_sales_mapped(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return backfill.legacy_sales_mapped(t.legacy_sales, t.store_aliases)


def legacy_backfill_gaps(spark: SparkSession, root: str) -> DataFrame:
    return _parts(spark, root)[2]


def legacy_online_padding(spark: SparkSession, root: str) -> DataFrame:
    _, daily, gaps = _parts(spark, root)
    return backfill.online_padding(gaps, daily)


def legacy_backfill_coverage(spark: SparkSession, root: str) -> DataFrame:
    return backfill.backfill_coverage(_parts(spark, root)[2])


def _stored_daily(spark: SparkSession, daily_table: str) -> DataFrame:
    return spark.read.schema(DAILY_SALES).parquet(daily_table).select(*DAILY_SALES.fieldNames())


def append_legacy_backfill(spark: SparkSession, root: str, daily_table: str, coverage_path: str | None = None) -> DataFrame:
    """Append the backfill of the given tables to the stored daily table. Returns the stored table read back."""
    t = Tables(spark, root)
    append_backfill(spark, t.legacy_sales, t.store_aliases, daily_table, coverage_path)
    return _stored_daily(spark, daily_table)


def append_backfill(spark: SparkSession, legacy: DataFrame, aliases: DataFrame, daily_table: str,
                    coverage_path: str | None = None) -> DataFrame:
    """Append the backfill rows and their online padding to the stored daily table.

    Gaps are computed from the table as it is before the append and stored, so the
    append cannot feed back into them. Returns the backfilled rows, without the padding.
    """
    existing = _stored_daily(spark, daily_table)
    gaps = materialised(backfill.backfill_gaps(backfill.legacy_sales_mapped(legacy, aliases), existing), "gaps")
    padding = backfill.online_padding(gaps, existing)
    rows = materialised(gaps.unionByName(padding), "backfill")
    if coverage_path is not None:
        backfill.backfill_coverage(gaps).write.parquet(coverage_path)
    append_rows(rows, daily_table)
    return gaps


def legacy_import_report(spark: SparkSession, csv_path: str, aliases: DataFrame, daily_table: str, week_start="2025-09-08") -> DataFrame:
    """Import the old spreadsheet's CSV export, and report the store trend of a week so that its days count.

    The rows missing from the stored daily table are appended to it, and the store matrix is computed from that table. Each
    store comes with ``backfilled``, its imported rows in the 35 days that the matrix looks at.
    """
    gaps = append_backfill(spark, read_legacy_csv(spark, csv_path), aliases, daily_table)
    matrix = sales.store_week_matrix(None, week_start, _stored_daily(spark, daily_table))
    recent = gaps.filter(WeekPeriods.of(week_start).in_window(F.col("date"))).groupBy("store").agg(F.count(F.lit(1)).alias("backfilled"))
    return matrix.join(recent, "store", "left").select(*matrix.columns, F.coalesce("backfilled", F.lit(0)).cast("bigint").alias("backfilled"))


def spreadsheet_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Spreadsheet against till revenue for the dates on which both were kept.

    The two dates that bound the overlap are looked up first, so that the scan of the lines is pruned to it.
    """
    t = Tables(spark, root)
    first = t.txn_lines.agg(F.min("date")).first()[0]
    last = t.legacy_sales.agg(F.max("date")).first()[0]
    overlap = F.lit(False) if first is None or last is None else date_range_filter(F.col("date"), first, last)
    mapped = backfill.legacy_sales_mapped(t.legacy_sales.filter(overlap), t.store_aliases)
    return backfill.reconcile(mapped, rollups.daily_channel_sales(t.txn_lines.filter(overlap)))
