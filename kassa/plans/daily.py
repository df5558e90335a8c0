"""Line-table scans and daily rollups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kassa.operators import rollups, sales
from kassa.sources.tables import Tables

WEEK = "2026-03-23"


def lines_in_date_range(spark: SparkSession, root: str, date_from="2026-03-01", date_to=None) -> DataFrame:
    """Stored lines in an inclusive range; a missing table raises MissingTableError."""
    return Tables(spark, root).lines(date_from, date_to)


def daily_channel_sales(spark: SparkSession, root: str) -> DataFrame:
    return rollups.daily_channel_sales(Tables(spark, root).txn_lines)


def daily_channel_sales_dense(spark: SparkSession, root: str, date_from=None, date_to=None) -> DataFrame:
    return rollups.daily_channel_sales_dense(Tables(spark, root).txn_lines, date_from, date_to)


def daily_product_sales(spark: SparkSession, root: str) -> DataFrame:
    return rollups.daily_product_sales(Tables(spark, root).txn_lines)


def period_tags(spark: SparkSession, root: str, week_start=WEEK) -> DataFrame:
    return sales.period_tags(Tables(spark, root).txn_lines, week_start)


def in_store_lines(spark: SparkSession, root: str, keep_returns: bool = True, exclude_stores=()) -> DataFrame:
    return sales.in_store_lines(Tables(spark, root).txn_lines, keep_returns, exclude_stores)
