"""Product names: cleaning, exclusion, keyword fallback, hierarchy enrichment, catalogue.

Enrichment cleans each distinct sold name once and joins it to the hierarchy dimension, reduced to
one row per join key, so a line never multiplies. The lines then get the attributes of their name; that
join is broadcast by Spark while the names are under the auto-broadcast threshold, and sort-merge beyond it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kassa import settings
from kassa.functions import text
from kassa.functions.money import exact, exact_sum_double
from kassa.functions.periods import MonthPeriods, WeekPeriods
from kassa.session import materialised


def distinct_products(lines: DataFrame) -> DataFrame:
    return lines.filter(F.col("product").isNotNull()).select("product").distinct()


def product_name_lookup(lines: DataFrame, markers=settings.VARIANT_MARKERS) -> DataFrame:
    """Both lookup names for each distinct sold name."""
    p = F.col("product")
    return distinct_products(lines).select(
        "product",
        text.lookup_weekly(p, markers).alias("lookup_weekly"),
        text.lookup_monthly(p, markers).alias("lookup_monthly"),
    )


def non_product_filter(lines: DataFrame, phrases=settings.WRITE_OFF_PHRASES,
                       free_options=settings.FREE_OPTIONS) -> DataFrame:
    p = F.col("product")
    return distinct_products(lines).select(
        "product",
        text.excluded_weekly(p, phrases, free_options).alias("excluded_weekly"),
        text.excluded_monthly(p, phrases, free_options).alias("excluded_monthly"),
    )


def keyword_categories(lines: DataFrame, rules=settings.KEYWORD_RULES) -> DataFrame:
    """Fallback (category, subcategory) for each distinct weekly lookup name."""
    lookups = distinct_products(lines).select(text.lookup_weekly(F.col("product")).alias("lookup")).distinct()
    cat, sub = text.keyword_category(F.col("lookup"), rules)
    return lookups.select("lookup", cat.alias("category"), sub.alias("subcategory"))


def _one_per_key(dim: DataFrame, key: str, prefer_exact: bool) -> DataFrame:
    order = []
    if prefer_exact:
        order.append(F.when(F.col("product") == F.col(key), 0).otherwise(1))
    order += [F.col("category").asc_nulls_last(), F.col("subcategory").asc_nulls_last(),
              F.col("product_en").asc_nulls_last(), F.col("product").asc_nulls_last()]
    w = Window.partitionBy(key).orderBy(*order)
    return dim.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def hierarchy_by_weekly_key(dim: DataFrame) -> DataFrame:
    """One dimension row per weekly-cleaned name, preferring a name that needed no cleaning."""
    keyed = dim.withColumn("h_key", text.lookup_weekly(F.col("product")))
    return _one_per_key(keyed, "h_key", prefer_exact=True).select(
        "h_key", F.col("category").alias("h_category"), F.col("subcategory").alias("h_subcategory"),
        F.col("product_en").alias("h_product_en"), F.col("variant").alias("h_variant"),
        F.col("featured").alias("h_featured"))


def hierarchy_by_raw_name(dim: DataFrame) -> DataFrame:
    """One dimension row per raw name, the smallest (category, subcategory, product_en)."""
    keyed = dim.withColumn("h_key", F.col("product"))
    return _one_per_key(keyed, "h_key", prefer_exact=False).select(
        "h_key", F.col("category").alias("h_category"), F.col("subcategory").alias("h_subcategory"),
        F.col("product_en").alias("h_product_en"), F.col("variant").alias("h_variant"),
        F.col("featured").alias("h_featured"))


def _finish_enrichment(joined: DataFrame) -> DataFrame:
    variant = F.coalesce(F.col("h_variant"), F.lit(""))
    variant = F.when((F.col("product") != F.col("lookup")) & (variant == ""), F.lit("no balls")).otherwise(variant)
    display = F.when(F.col("lookup") == F.col("product_en"), F.col("lookup")).otherwise(
        F.concat_ws(" / ", F.col("lookup"), F.col("product_en")))
    display = F.when(F.col("lookup").isNull() | F.col("product_en").isNull(), F.lit(None).cast("string")).otherwise(display)
    return (joined.withColumn("variant", variant)
            .withColumn("featured", F.coalesce(F.col("h_featured"), F.lit(0)).cast("int"))
            .withColumn("display", display))


def _by_name(lines: DataFrame, enrich: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The lines with the columns that ``enrich`` gives their product name, without those whose name it drops."""
    names = materialised(enrich(lines.select("product").distinct()), "product-names").withColumnRenamed("product", "_name")
    return lines.join(names, F.col("product").eqNullSafe(F.col("_name"))).drop("_name")


def enrich_weekly(lines: DataFrame, dim: DataFrame, rules=settings.KEYWORD_RULES) -> DataFrame:
    """Attach hierarchy attributes by the weekly lookup name, with keyword fallback.

    Expects lines already filtered to the wanted dates; drops write-offs and free options.
    """
    return _by_name(lines, lambda names: _weekly_attributes(names, dim, rules))


def _weekly_attributes(names: DataFrame, dim: DataFrame, rules) -> DataFrame:
    kept = names.filter(~text.excluded_weekly(F.col("product")))
    kept = kept.withColumn("lookup", text.lookup_weekly(F.col("product")))
    joined = kept.join(hierarchy_by_weekly_key(dim), F.col("lookup") == F.col("h_key"), "left")
    kw_cat, kw_sub = text.keyword_category(F.col("lookup"), rules)
    fallback = F.col("h_category").isNull() | (F.col("h_category") == settings.UNCATEGORISED)
    null_name = F.col("product").isNull()
    joined = joined.select(
        "*",
        F.when(null_name, F.lit(settings.FALLBACK_CATEGORY[0])).when(fallback, kw_cat)
        .otherwise(F.col("h_category")).alias("category"),
        F.when(null_name, F.lit(settings.FALLBACK_CATEGORY[1])).when(fallback, kw_sub)
        .otherwise(F.col("h_subcategory")).alias("subcategory"),
        F.when(null_name, F.lit(None).cast("string")).when(fallback, F.col("lookup"))
        .otherwise(F.col("h_product_en")).alias("product_en"),
    )
    return _finish_enrichment(joined)


WEEKLY_ENRICHED_COLUMNS = (
    "datetime", "date", "order_number", "store_name", "product", "is_return", "is_topping", "qty",
    "revenue", "lookup", "category", "subcategory", "product_en", "variant", "featured", "display",
)

MONTHLY_ENRICHED_COLUMNS = (
    "datetime", "date", "order_number", "store_name", "product", "is_topping", "qty", "revenue",
    "lookup", "category", "subcategory", "product_en", "variant", "featured", "display",
)


def enriched_lines_weekly(lines: DataFrame, dim: DataFrame, week_start) -> DataFrame:
    """Lines of the prior and current week, enriched as the weekly report does."""
    p = WeekPeriods.of(week_start)
    return enrich_weekly(lines.filter(p.in_two_weeks(F.col("date"))), dim).select(*WEEKLY_ENRICHED_COLUMNS)


def enrich_monthly(lines: DataFrame, dim: DataFrame) -> DataFrame:
    """Non-return lines joined on the monthly lookup name to raw hierarchy names; no keyword fallback."""
    return _by_name(lines.filter(~F.col("is_return")), lambda names: _monthly_attributes(names, dim))


def _monthly_attributes(names: DataFrame, dim: DataFrame) -> DataFrame:
    kept = names.filter(~text.excluded_monthly(F.col("product")))
    kept = kept.withColumn("lookup", text.lookup_monthly(F.col("product")))
    joined = kept.join(hierarchy_by_raw_name(dim), F.col("lookup") == F.col("h_key"), "left")
    matched = F.col("h_key").isNotNull()
    null_name = F.col("product").isNull()
    joined = joined.select(
        "*",
        F.when(matched, F.col("h_category")).otherwise(F.lit(settings.UNCATEGORISED)).alias("category"),
        F.when(matched, F.col("h_subcategory")).otherwise(F.lit(settings.UNCATEGORISED)).alias("subcategory"),
        F.when(null_name, F.lit(None).cast("string")).when(matched, F.col("h_product_en"))
        .otherwise(F.col("lookup")).alias("product_en"),
    )
    return _finish_enrichment(joined)


def enriched_lines_monthly(lines: DataFrame, dim: DataFrame, month) -> DataFrame:
    m = MonthPeriods.of(month)
    return enrich_monthly(lines.filter(m.in_either(F.col("date"))), dim).select(*MONTHLY_ENRICHED_COLUMNS)


def product_catalog(lines: DataFrame) -> DataFrame:
    """All-time totals per (raw name, modifier flag); times_sold counts lines with an order number."""
    return lines.filter(F.col("product").isNotNull()).groupBy("product", "is_topping").agg(
        F.coalesce(F.sum(exact("qty")).cast("double"), F.lit(0.0)).alias("total_qty"),
        exact_sum_double("revenue").alias("total_revenue"),
        F.count("order_number").alias("times_sold"),
    )


SUBPRODUCT_PHRASES = ("без шариков", "no balls", "без топпинга")

WORKLIST_COLUMNS = (
    "category", "subcategory", "product_mapped", "subproduct", "product", "is_topping",
    "likely_subproduct", "total_qty", "total_revenue", "times_sold",
)


def mapping_worklist(catalog: DataFrame, phrases=SUBPRODUCT_PHRASES) -> DataFrame:
    """Catalogue rows with blank mapping columns and a sub-product hint."""
    low = F.lower(F.col("product"))
    hint = text.contains_any(low, phrases) | F.col("product").rlike(r"(?s)\(.*\)")
    return catalog.select(
        F.lit("").alias("category"), F.lit("").alias("subcategory"),
        F.lit("").alias("product_mapped"), F.lit("").alias("subproduct"),
        "product", "is_topping", F.coalesce(hint, F.lit(False)).alias("likely_subproduct"),
        "total_qty", "total_revenue", "times_sold",
    )
