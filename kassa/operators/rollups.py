"""Daily rollups of the line table: sales per channel and per raw product."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kassa import settings
from kassa.functions.money import exact, exact_sum, round_even_long, trunc_long
from kassa.functions.periods import date_range_filter


def payment_channel(online: Column, transaction_type: Column) -> Column:
    """online if flagged, else cash / card by tender, anything else 'other'."""
    return (
        F.when(online, "online")
        .when(transaction_type == "Cash", "cash")
        .when(transaction_type == "Card", "card")
        .otherwise("other")
    )


def _channel_cells(lines: DataFrame) -> DataFrame:
    return lines.groupBy(
        "date", F.col("store_name").alias("store"),
        payment_channel(F.col("online"), F.col("transaction_type")).alias("payment_type"),
    ).agg(exact_sum("revenue").alias("revenue_exact"))


def daily_channel_sales(lines: DataFrame) -> DataFrame:
    """Revenue per (date, store, channel) with at least one line; returns net; rounded half to even."""
    return _channel_cells(lines).select(
        "date", "store", "payment_type", round_even_long(F.col("revenue_exact")).alias("revenue"))


def densify_channels(lines: DataFrame, channels=settings.CHANNELS) -> DataFrame:
    """Every observed date x every observed store x the channels, missing cells 0.

    The store list is folded into one row (bounded by the number of stores in the chain) and
    attached to each distinct date, so the grid is built without pairing line rows.
    """
    cells = _channel_cells(lines)
    dates = lines.select("date").distinct()
    stores = lines.select(F.col("store_name").alias("store")).distinct().agg(
        F.collect_list("store").alias("stores"))
    grid = dates.crossJoin(stores).select(
        "date", F.explode("stores").alias("store"),
    ).select("date", "store", F.explode(F.array(*[F.lit(c) for c in channels])).alias("payment_type"))
    return grid.join(cells, ["date", "store", "payment_type"], "left").select(
        "date", "store", "payment_type",
        F.coalesce(round_even_long(F.col("revenue_exact")), F.lit(0).cast("bigint")).alias("revenue"),
    )


def daily_channel_sales_dense(lines: DataFrame, date_from=None, date_to=None) -> DataFrame:
    return densify_channels(lines.filter(date_range_filter(F.col("date"), date_from, date_to)))


def daily_product_sales(lines: DataFrame) -> DataFrame:
    """qty and truncated revenue per (date, store, raw product); null names are skipped."""
    return lines.filter(F.col("product").isNotNull()).groupBy(
        "date", F.col("store_name").alias("store"), "product",
    ).agg(
        F.sum(exact("qty")).cast("double").alias("qty"),
        trunc_long(exact_sum("revenue")).alias("revenue"),
    )


def daily_channels_by_date(lines: DataFrame, channels=settings.CHANNELS) -> DataFrame:
    """Each date with the stores that have a line on it x the channels, missing cells 0: every date as if rebuilt alone."""
    channel = payment_channel(F.col("online"), F.col("transaction_type"))
    stores = lines.groupBy("date", F.col("store_name").alias("store")).agg(
        *[exact_sum(F.when(channel == c, F.col("revenue"))).alias(c) for c in channels])
    cells = [F.struct(F.lit(c).alias("payment_type"), F.coalesce(round_even_long(F.col(c)), F.lit(0)).cast("bigint").alias("revenue"))
             for c in channels]
    return stores.select("date", "store", F.inline(F.array(*cells)))
