"""Hierarchy entries that resemble sold names without one, to fill the mapping worklist faster."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kassa.functions.money import exact_sum
from kassa.functions.text import excluded_weekly, lookup_weekly
from kassa.session import materialised


def trigrams(name: Column) -> Column:
    """The distinct runs of three characters of a lower-cased name with a space at each end."""
    padded = F.concat(F.lit(" "), F.lower(name), F.lit(" "))
    return F.array_distinct(F.transform(F.sequence(F.lit(1), F.length(padded) - 2), lambda i: F.substring(padded, i, F.lit(3))))


def known_names(dim: DataFrame) -> DataFrame:
    """One hierarchy row per cleaned name, preferring a name that needed no cleaning, then the smallest values."""
    keyed = dim.withColumn("known", lookup_weekly(F.col("product"))).filter(F.col("known") != "")
    order = [F.when(F.col("product") == F.col("known"), 0).otherwise(1), F.col("category").asc_nulls_first(),
             F.col("subcategory").asc_nulls_first(), F.col("product_en").asc_nulls_first()]
    first = keyed.withColumn("_n", F.row_number().over(Window.partitionBy("known").orderBy(*order))).filter("_n = 1")
    return first.select("known", "category", "subcategory", "product_en")


def mapping_suggestions(lines: DataFrame, dim: DataFrame, count: int = 3) -> DataFrame:
    """The ``count`` most similar known names for each sold name that equals none.

    Similarity is the share of runs of three characters that two names have in common. Names meet only where they share
    a run, so names without any in common are never compared. Lines are summed per raw name first, and stored, so that each
    name is cleaned once, not once a line.
    """
    known = known_names(dim)
    raw = materialised(lines.filter(F.col("product").isNotNull()).groupBy("product").agg(exact_sum("revenue").alias("revenue")), "sold-names")
    sold = raw.filter(~excluded_weekly(F.col("product"))).groupBy(lookup_weekly(F.col("product")).alias("lookup")).agg(
        F.coalesce(F.sum("revenue").cast("double"), F.lit(0.0)).alias("revenue"))
    missing = sold.filter(F.col("lookup") != "").join(known, F.col("lookup") == F.col("known"), "left_anti")

    def runs(df: DataFrame, name: str, size: str) -> DataFrame:
        found = df.select(name, trigrams(F.col(name)).alias("_runs"))
        return found.select(name, F.size("_runs").alias(size), F.explode("_runs").alias("run"))

    pairs = runs(missing, "lookup", "_a").join(runs(known, "known", "_b"), "run").groupBy("lookup", "known", "_a", "_b").agg(
        F.count(F.lit(1)).alias("_both"))
    pairs = pairs.withColumn("similarity", F.col("_both") / (F.col("_a") + F.col("_b") - F.col("_both")))
    best = Window.partitionBy("lookup").orderBy(F.desc("similarity"), "known")
    top = pairs.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= count)
    return top.join(known, "known").join(missing, "lookup").select(
        "lookup", "rank", "known", "category", "subcategory", "product_en", "similarity", "revenue")
