"""Backfill of the daily channel table from the legacy sales spreadsheet."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kassa.functions.money import trunc_long


def legacy_sales_mapped(legacy: DataFrame, aliases: DataFrame) -> DataFrame:
    """Legacy rows in the daily channel schema: store names mapped, tender normalised, revenue truncated."""
    mapping = aliases.filter((F.col("kind") == "legacy") & F.col("store").isNotNull()).select(
        F.col("alias").alias("_alias"), F.col("store").alias("_mapped"))
    joined = legacy.join(mapping, F.col("store") == F.col("_alias"), "left")
    payment = F.when(F.col("cash") == "cash", "cash").when(F.col("cash") == "non-cash", "card")
    return joined.select(
        "date", F.coalesce(F.col("_mapped"), F.col("store")).alias("store"),
        payment.alias("payment_type"),
        trunc_long(F.coalesce(F.col("total"), F.lit(0.0))).alias("revenue"))


def backfill_gaps(mapped: DataFrame, daily: DataFrame) -> DataFrame:
    """Legacy rows for store-days whose existing total is not positive (zero-filled days count as gaps)."""
    taken = daily.groupBy("date", "store").agg(F.sum("revenue").alias("_t")).filter(F.col("_t") > 0)
    return mapped.join(taken.select("date", "store"), ["date", "store"], "left_anti")


def online_padding(gaps: DataFrame, daily: DataFrame) -> DataFrame:
    """A zero online row per backfilled store-day that has no online row yet."""
    online = daily.filter(F.col("payment_type") == "online").select("date", "store")
    return gaps.select("date", "store").distinct().join(online, ["date", "store"], "left_anti").select(
        "date", "store", F.lit("online").alias("payment_type"), F.lit(0).cast("bigint").alias("revenue"))


def backfill_coverage(gaps: DataFrame) -> DataFrame:
    return gaps.groupBy("store").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"), F.count(F.lit(1)).alias("n_rows"))


def reconcile(mapped: DataFrame, daily: DataFrame) -> DataFrame:
    """Spreadsheet and till revenue side by side per store-day; a side without rows is null."""
    old = mapped.groupBy("date", "store").agg(F.sum("revenue").alias("legacy"))
    new = daily.groupBy("date", "store").agg(F.sum("revenue").alias("pos"))
    state = F.when(F.col("pos").isNull(), "legacy only").when(F.col("legacy").isNull(), "pos only").otherwise("both")
    return old.join(new, ["date", "store"], "full").select(
        "date", "store", "legacy", "pos", (F.coalesce("pos", F.lit(0)) - F.coalesce("legacy", F.lit(0))).alias("diff"), state.alias("state"))
