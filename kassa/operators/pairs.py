"""Products that customers buy together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kassa.functions import text
from kassa.operators.sales import in_store_lines
from kassa.session import materialised

ORDER = ["store_name", "date", "order_number"]


def order_products(lines: DataFrame) -> DataFrame:
    """Each product of each in-store sale once, by its cleaned name; modifiers and non-products are left out."""
    kept = in_store_lines(lines, keep_returns=False).filter(
        ~F.col("is_topping") & F.col("order_number").isNotNull() & F.col("product").isNotNull()
        & ~text.excluded_weekly(F.col("product")))
    return kept.select(*ORDER, text.lookup_weekly(F.col("product")).alias("product")).distinct()


def product_pairs(lines: DataFrame) -> DataFrame:
    """Every pair of products with a common order: counts, support, confidence both ways and lift.

    Pairs are formed within single orders, joined on the order's key, so a busy store spreads over all tasks.
    """
    items = materialised(order_products(lines), "order-products")
    singles = items.groupBy("product").agg(F.count("*").alias("orders"))
    total = items.select(*ORDER).distinct().agg(F.count("*").alias("n"))
    left, right = (items.withColumnRenamed("product", f"product_{x}") for x in "ab")
    both = left.join(right, ORDER).filter("product_a < product_b").groupBy("product_a", "product_b").agg(
        F.count("*").alias("orders_both"))
    for x in "ab":
        both = both.join(singles.toDF(f"product_{x}", f"orders_{x}"), f"product_{x}")
    a, b, ab, n = (F.col(c).cast("double") for c in ("orders_a", "orders_b", "orders_both", "n"))
    return both.crossJoin(total).select(
        "product_a", "product_b", "orders_a", "orders_b", "orders_both", (ab / n).alias("support"),
        (ab / a).alias("a_to_b"), (ab / b).alias("b_to_a"), (ab * n / (a * b)).alias("lift"))
