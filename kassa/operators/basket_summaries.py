"""Average baskets over any trailing period, from one small summary per store and day.

A summary holds the day's exact revenue and a sketch of its order numbers. Sketches of several days merge into one that
counts an order number found on several days once, so the lines are never read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kassa import settings
from kassa.functions.money import exact_sum

SKETCH_BITS = 13  # 8192 registers: about 1.2% standard error, at most 8 KB a day
SUMMARIES = T.StructType([
    T.StructField("store_name", T.StringType()), T.StructField("date", T.DateType()),
    T.StructField("revenue", T.DecimalType(38, 6)), T.StructField("orders", T.BinaryType())])


def basket_summaries(lines: DataFrame) -> DataFrame:
    """One summary per store and day with an in-store line. Returns count in the revenue, not among the orders."""
    kept = lines.filter(~F.col("online") & (F.col("transaction_type") != settings.NON_FISCAL))
    return kept.groupBy("store_name", "date").agg(
        exact_sum("revenue").alias("revenue"),
        F.hll_sketch_agg(F.when(~F.col("is_return"), F.col("order_number")), SKETCH_BITS).alias("orders"))


def trailing_basket(summaries: DataFrame, days: int = 28) -> DataFrame:
    """Revenue, estimated orders and average basket of each store over the ``days`` up to each of its days."""
    span = Window.partitionBy("store_name").orderBy(F.unix_date("date")).rangeBetween(1 - days, 0)
    t = summaries.select(
        "store_name", "date", F.hll_sketch_estimate(F.hll_union_agg("orders").over(span)).alias("orders_est"),
        F.sum("revenue").over(span).cast("double").alias("revenue"))
    return t.withColumn("basket", F.when(F.col("orders_est") > 0, F.col("revenue") / F.col("orders_est")))
