"""Terminal study: which terminals sell under which store, and naming unknown terminals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kassa.functions.money import exact_sum

PARTITIONS_PER_SPLIT = 8


def suffix_names(terminals: DataFrame) -> DataFrame:
    """Known names of unconfigured terminals by the last four characters of their id."""
    return terminals.filter(~F.col("in_config")).groupBy(F.right(F.col("rnm"), F.lit(4)).alias("_suffix")).agg(
        F.min("store").alias("_suffix_name"))


def _resolve(df: DataFrame, terminals: DataFrame, store: str = "store_name") -> DataFrame:
    names = suffix_names(terminals)
    joined = df.join(names, F.right(F.col("rnm"), F.lit(4)) == F.col("_suffix"), "left")
    renamed = F.when(F.col(store).contains("UNKNOWN") & F.col("_suffix_name").isNotNull(),
                     F.col("_suffix_name")).otherwise(F.col(store))
    return joined.withColumn(store, renamed).drop("_suffix", "_suffix_name")


def _per_order(lines: DataFrame, splits: int, keys: list, *sums: Column) -> DataFrame:
    """``sums`` per order number of each group of ``keys``; lines without a number are spread over several rows.

    ``splits`` says in how many pieces the lines are read. Orders are dealt to partitions in step with it, so that a task
    holds no more of them when the table grows.
    """
    unnumbered = F.when(F.col("order_number").isNull(), F.pmod(F.xxhash64("datetime"), F.lit(1000)))
    order = [*keys, "order_number", "_unnumbered"]
    return lines.withColumn("_unnumbered", unnumbered).repartition(PARTITIONS_PER_SPLIT * splits, *order).groupBy(*order).agg(*sums)


def terminal_inventory(lines: DataFrame, terminals: DataFrame) -> DataFrame:
    orders = _per_order(lines, lines.rdd.getNumPartitions(), ["rnm", "store_name"], F.count(F.lit(1)).alias("lines"))
    inv = orders.groupBy("rnm", "store_name").agg(F.count("order_number").alias("orders"), F.sum("lines").alias("lines"))
    return _resolve(inv, terminals).select("rnm", "store_name", "orders", "lines")


def resolved_daily_sales(lines: DataFrame, terminals: DataFrame) -> DataFrame:
    kept = lines.filter(~F.col("is_return") & ~F.col("is_topping"))
    orders = _per_order(_resolve(kept, terminals), lines.rdd.getNumPartitions(), ["date", "store_name"],
                        exact_sum("revenue").alias("revenue"))
    return orders.groupBy("date", F.col("store_name").alias("store")).agg(
        F.coalesce(F.sum("revenue").cast("double"), F.lit(0.0)).alias("revenue"),
        F.count("order_number").alias("orders"))


def terminal_exploration(lines: DataFrame, terminals: DataFrame) -> DataFrame:
    mapped = terminals.filter(F.col("in_config")).select(F.col("rnm").alias("_m")).distinct()
    inv = terminal_inventory(lines, terminals)
    return inv.join(mapped, F.col("rnm") == F.col("_m"), "left").select(
        "rnm", "store_name", "orders", "lines", F.col("_m").isNotNull().alias("mapped"))
