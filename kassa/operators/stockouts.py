"""Stock-outs while they last: stores that keep selling, but have sold no tapioca for an hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kassa.functions import text
from kassa.functions.money import exact, exact_sum
from kassa.settings import AnomalyThresholds

DEFAULTS = AnomalyThresholds()


def sale_times(lines: DataFrame, keyword: str = DEFAULTS.stockout_keyword, negation: str = DEFAULTS.stockout_negation) -> DataFrame:
    """One row per store and time with a sale: its exact revenue, and whether the ingredient was sold (``marker``)."""
    name = F.col("product")
    marker = (text.contains_ignore_case(name, keyword) & ~text.contains_ignore_case(name, negation)
              & ((F.col("qty") > 0) | (F.col("transaction_type") == "Non-Fiscal")))
    return lines.filter(~F.col("is_return")).groupBy(text.strip_ws(F.col("store_name")).alias("store"), "date", "datetime").agg(
        exact_sum(exact("revenue")).alias("revenue"), F.coalesce(F.max(marker), F.lit(False)).alias("marker"))


def stockout_alerts(times: DataFrame, minutes: int = DEFAULTS.gap_minutes) -> DataFrame:
    """Waits of at least ``minutes`` after a sale of the ingredient in which the store went on selling.

    ``times`` are rows of ``sale_times``, which may repeat a time. A wait ends with the next sale of the ingredient on the same date
    (``resumed_at``), or else with the date. Revenue counts from after the last sale to before the next one.
    Each window passes over a store-day once, so a busy day takes no longer than its sales.
    """
    merged = times.groupBy("store", "date", "datetime").agg(F.sum("revenue").alias("revenue"), F.max("marker").alias("marker"))
    day = Window.partitionBy("store", "date")
    so_far = day.orderBy("datetime").rowsBetween(Window.unboundedPreceding, 0)
    after = merged.withColumn("last_sale", F.last(F.when(F.col("marker"), F.col("datetime")), True).over(so_far))
    waits = after.filter(F.col("last_sale").isNotNull()).groupBy("store", "date", "last_sale").agg(
        F.max(F.when(~F.col("marker"), F.col("datetime"))).alias("_until"),
        F.sum(F.when(~F.col("marker"), F.col("revenue"))).cast("double").alias("revenue"))
    waits = waits.withColumn("resumed_at", F.lead("last_sale").over(day.orderBy("last_sale")))
    alert_at = F.timestamp_add("MINUTE", F.lit(minutes), F.col("last_sale"))
    return waits.withColumn("alert_at", alert_at).filter(F.col("_until") >= F.col("alert_at")).select(
        "store", "date", "last_sale", "alert_at", "resumed_at", "revenue")
