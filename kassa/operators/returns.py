"""Refunds and the sales they reverse."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kassa.functions.money import exact_sum
from kassa.operators.staff import attach_staff


def refunds_with_sales(lines: DataFrame) -> DataFrame:
    """One row per refund: its amount and the latest earlier sale of the store with its order number.

    Lines are first summed up per order, so windows see a few orders per receipt number. Refunds without a
    number have no sale and stay out of the windows, where they would form one large group per store.
    """
    orders = lines.filter(F.col("is_return") | F.col("order_number").isNotNull()).groupBy(
        "store_name", "order_number", "datetime", "is_return").agg(
        F.min("date").alias("date"), exact_sum("revenue").alias("revenue"))
    # at equal times refunds come first, so that only earlier sales precede them
    before = Window.partitionBy("store_name", "order_number").orderBy("datetime", F.col("is_return").desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    sale = F.when(~F.col("is_return"), F.struct("datetime", "revenue"))
    numbered = orders.filter(F.col("order_number").isNotNull()).withColumn("sale", F.last(sale, ignorenulls=True).over(before))
    unnumbered = orders.filter(F.col("order_number").isNull())
    refunds = numbered.filter("is_return").unionByName(unnumbered, allowMissingColumns=True)
    refund, sold = -F.col("revenue"), F.col("sale.revenue")
    status = F.when(F.col("sale").isNull(), "no sale").when(F.round(refund, 2) > F.round(sold, 2), "above sale").otherwise("matched")
    return refunds.select(
        "store_name", "order_number", F.col("datetime").alias("returned_at"), "date", refund.cast("double").alias("refund"),
        F.col("sale.datetime").alias("sale_at"), sold.cast("double").alias("sale_revenue"), status.alias("status"))


def return_audit(lines: DataFrame, schedule: DataFrame, aliases: DataFrame) -> DataFrame:
    """Every refund with its sale, a status and the staff on duty that day."""
    days = lines.filter("is_return").select("store_name", "date")
    return attach_staff(refunds_with_sales(lines), schedule, aliases, "store_name", days=days).select(
        "store_name", "order_number", "returned_at", "refund", "sale_at", "sale_revenue", "status", "staff")
