"""Charged against listed prices: tills with old prices and price cuts that nobody approved."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kassa import settings
from kassa.functions.money import exact
from kassa.functions.text import collapse_ws, strip_ws


def price_name(col: Column) -> Column:
    """A sold name without differences in spacing or case. Variant markers stay, since variants have their own price."""
    return F.lower(strip_ws(collapse_ws(col)))


def list_prices(sheet: DataFrame) -> DataFrame:
    """Every list price of each name, in whole roubles: one row per name, with as many prices as the sheet has for it."""
    priced = sheet.filter((F.col("status") == "mapped") & F.col("price").isNotNull())
    return priced.groupBy(price_name(F.col("product_ru")).alias("product")).agg(
        F.collect_set(F.round(exact("price"), 0).cast("bigint")).alias("prices"))


def price_list_check(lines: DataFrame, sheet: DataFrame) -> DataFrame:
    """In-store sales at other than a list price, per store, product and charged price.

    Prices are compared before discount. With several list prices each is right, and the loss is measured against
    the nearest one (the lower of two). Lines are summed up per charged price before they meet the list.
    """
    sold = lines.filter(~F.col("online") & (F.col("transaction_type") != settings.NON_FISCAL) & ~F.col("is_return")
                        & (F.col("qty") > 0) & F.col("product").isNotNull())
    charged = F.round((exact("revenue") + exact("discount_amount")) / exact("qty"), 0).cast("bigint")
    sums = sold.groupBy("store_name", price_name(F.col("product")).alias("product"), charged.alias("charged")).agg(
        F.count(F.lit(1)).alias("lines"), F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.sum(exact("qty")).alias("qty"))
    wrong = sums.join(list_prices(sheet), "product").filter(~F.array_contains("prices", F.col("charged")))
    nearest = F.array_min(F.transform("prices", lambda p: F.struct(F.abs(p - F.col("charged")), p.alias("price"))))["price"]
    return wrong.withColumn("list_price", nearest).select(
        "store_name", "product", "charged", "list_price", "lines", "first_date", "last_date",
        ((F.col("list_price") - F.col("charged")) * F.col("qty")).cast("double").alias("lost"))
