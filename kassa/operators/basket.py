"""Baskets and attach rates of in-store orders.

An order is ``(store_name, order_number)``: receipt numbers repeat across stores. Per-order
profiles are built with one aggregation keyed by store and order, so the shuffle key has as
many values as there are orders and a busy store does not concentrate into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kassa import settings
from kassa.functions import text
from kassa.functions.money import exact, pct_change
from kassa.functions.periods import WeekPeriods, as_date, date_range_filter
from kassa.operators.catalog import enrich_weekly, hierarchy_by_raw_name
from kassa.operators.sales import in_store_lines, is_unknown


def _basket_aggs(flag, suffix):
    order_num = F.when(flag & ~F.col("is_return"), F.col("order_number"))
    return [
        F.count_distinct(order_num).alias(f"orders{suffix}"),
        F.sum(F.when(flag, exact("revenue"))).cast("double").alias(f"revenue{suffix}"),
    ]


def _basket(orders, revenue):
    return F.when(orders > 0, F.coalesce(revenue, F.lit(0.0)) / orders)


def store_basket(lines: DataFrame, week_start) -> DataFrame:
    p = WeekPeriods.of(week_start)
    kept = in_store_lines(lines.filter(p.in_two_weeks(F.col("date"))))
    d = F.col("date")
    s = kept.groupBy(F.col("store_name").alias("store")).agg(
        *_basket_aggs(p.in_cur(d), "_cur"), *_basket_aggs(p.in_pri(d), "_pri"))
    s = s.filter(~(is_unknown("store") & (F.col("orders_cur") == 0) & (F.col("orders_pri") == 0)))
    cb = _basket(F.col("orders_cur"), F.col("revenue_cur"))
    pb = _basket(F.col("orders_pri"), F.col("revenue_pri"))
    return s.select(
        "store", F.col("orders_cur").alias("cur_orders"), cb.alias("cur_basket"),
        F.col("orders_pri").alias("pri_orders"), pb.alias("pri_basket"),
    ).select("*", pct_change(F.col("cur_basket"), F.col("pri_basket")).alias("pct"),
             (F.col("cur_basket") - F.col("pri_basket")).alias("diff"))


def chain_basket(lines: DataFrame, week_start) -> DataFrame:
    """Whole-chain basket; orders are counted per store first, then summed."""
    p = WeekPeriods.of(week_start)
    kept = in_store_lines(lines.filter(p.in_two_weeks(F.col("date"))))
    d = F.col("date")
    per_store = kept.groupBy("store_name").agg(
        *_basket_aggs(p.in_cur(d), "_cur"), *_basket_aggs(p.in_pri(d), "_pri"))
    c = per_store.agg(
        F.coalesce(F.sum("orders_cur"), F.lit(0)).cast("bigint").alias("cur_orders"),
        F.sum(exact("revenue_cur")).cast("double").alias("revenue_cur"),
        F.coalesce(F.sum("orders_pri"), F.lit(0)).cast("bigint").alias("pri_orders"),
        F.sum(exact("revenue_pri")).cast("double").alias("revenue_pri"))
    cb = _basket(F.col("cur_orders"), F.col("revenue_cur"))
    pb = _basket(F.col("pri_orders"), F.col("revenue_pri"))
    return c.select("cur_orders", cb.alias("cur_basket"), "pri_orders", pb.alias("pri_basket")).select(
        "*", pct_change(F.col("cur_basket"), F.col("pri_basket")).alias("pct"),
        (F.col("cur_basket") - F.col("pri_basket")).alias("diff"))


def _profiles(kept: DataFrame, dim: DataFrame, rules, keys) -> DataFrame:
    enriched = enrich_weekly(kept, dim, rules)
    cat = F.col("category")
    drink = cat == "Drink"
    food = cat.isin("Food", "Dessert")
    return enriched.groupBy(*keys).agg(
        F.coalesce(F.max(drink), F.lit(False)).alias("has_drink"),
        F.coalesce(F.sum(F.when(drink, exact("qty"))).cast("double"), F.lit(0.0)).alias("drink_qty"),
        F.coalesce(F.max(food), F.lit(False)).alias("has_food_dessert"),
        F.coalesce(F.max(cat == settings.TOPPINGS_CATEGORY), F.lit(False)).alias("has_topping"),
        F.coalesce(F.sum(F.when(food, exact("revenue"))).cast("double"), F.lit(0.0)).alias("food_rev"),
        F.coalesce(F.sum(F.when(food, exact("qty"))).cast("double"), F.lit(0.0)).alias("food_qty"),
    )


def _sale_lines(lines: DataFrame, cond) -> DataFrame:
    kept = in_store_lines(lines.filter(cond), keep_returns=False)
    return kept.filter(F.col("order_number").isNotNull())


def order_profiles(lines: DataFrame, dim: DataFrame, date_from, date_to, rules=None) -> DataFrame:
    """One row per in-store sale order: drink, food/dessert and topping content."""
    rules = settings.basket_rules() if rules is None else rules
    kept = _sale_lines(lines, date_range_filter(F.col("date"), date_from, date_to))
    return _profiles(kept, dim, rules, ["store_name", "order_number"])


def weekly_profiles(lines: DataFrame, dim: DataFrame, week_start, rules=None) -> tuple:
    """Order profiles of the current and the prior week, computed in one pass keyed by week.

    Meant to be stored by the caller (the weekly report does), so both weeks are enriched once.
    """
    rules = settings.basket_rules() if rules is None else rules
    p = WeekPeriods.of(week_start)
    kept = _sale_lines(lines, p.in_two_weeks(F.col("date")))
    kept = kept.withColumn("_week", F.when(p.in_cur(F.col("date")), F.lit("cur")).otherwise(F.lit("pri")))
    both = _profiles(kept, dim, rules, ["_week", "store_name", "order_number"])
    return (both.filter(F.col("_week") == "cur").drop("_week"),
            both.filter(F.col("_week") == "pri").drop("_week"))


def _separate_weeks(lines: DataFrame, dim: DataFrame, week_start) -> tuple:
    """Profiles of each week computed on its own lines: cheaper than the one-pass form when the
    result is not persisted, since every use of a week then re-reads only that week."""
    p = WeekPeriods.of(week_start)
    return order_profiles(lines, dim, *p.cur), order_profiles(lines, dim, *p.pri)


def attach_rates(profiles: DataFrame) -> DataFrame:
    drinks = profiles.filter(F.col("has_drink"))
    s = drinks.groupBy(F.col("store_name").alias("store")).agg(
        F.count(F.lit(1)).alias("drink_orders"),
        F.count_if(F.col("has_food_dessert")).alias("food_orders"),
        F.count_if(F.col("has_topping")).alias("topping_orders"),
        F.count_if(F.col("drink_qty") >= 2).alias("multi_orders"))
    n = F.col("drink_orders")
    return s.select(
        "store", "drink_orders",
        "food_orders", (F.col("food_orders") / n * 100.0).alias("food_pct"),
        "topping_orders", (F.col("topping_orders") / n * 100.0).alias("topping_pct"),
        "multi_orders", (F.col("multi_orders") / n * 100.0).alias("multi_pct"))


def upsell_gap(profiles: DataFrame, rates: DataFrame | None = None, q: float = 0.75,
               min_orders: int = 30, default_price: float = 180.0) -> DataFrame:
    """Revenue missed per store by attaching food below the chain's upper-quartile rate."""
    rates = attach_rates(profiles) if rates is None else rates
    eligible = F.col("drink_orders") >= min_orders
    bench = rates.agg(
        F.count_if(eligible).alias("_n"),
        F.percentile(F.when(eligible, F.col("food_pct")), F.lit(q)).alias("_pq"),
        F.max("food_pct").alias("_max"),
    ).select(F.when(F.col("_n") >= 2, F.col("_pq")).otherwise(F.col("_max")).alias("benchmark"))
    price = profiles.agg(
        F.sum(exact("food_rev")).alias("_rev"), F.sum(exact("food_qty")).alias("_qty"),
    ).select(F.when(F.coalesce(F.col("_qty"), F.lit(0)) != 0,
                    F.col("_rev").cast("double") / F.col("_qty").cast("double"))
             .otherwise(F.lit(default_price)).alias("price"))
    g = rates.crossJoin(bench).crossJoin(price)
    gap = F.greatest(F.lit(0.0), (F.col("benchmark") - F.col("food_pct")) / 100.0 * F.col("drink_orders") * F.col("price"))
    return g.select("store", "drink_orders", "food_pct", "benchmark", "price", gap.alias("gap"))


def attach_trend(lines: DataFrame, dim: DataFrame, week_start, top_tier_gap: float = 500.0,
                 network_limit: float = 1000.0, profiles: tuple | None = None) -> DataFrame:
    cur_profiles, pri_profiles = profiles or _separate_weeks(lines, dim, week_start)
    cur_rates = attach_rates(cur_profiles)
    gaps = upsell_gap(cur_profiles, cur_rates).select("store", "gap")
    pri = attach_rates(pri_profiles).select(
        "store", F.col("food_pct").alias("pri_food_pct"), F.col("topping_pct").alias("pri_topping_pct"))
    t = cur_rates.join(gaps, "store").join(pri, "store", "left").fillna(0.0, ["pri_food_pct", "pri_topping_pct"])
    t = t.filter(~(is_unknown("store") & (F.col("drink_orders") == 0)))
    network = t.agg(F.coalesce(F.sum("gap"), F.lit(0.0)).alias("network_gap"))
    t = t.crossJoin(network)
    return t.select(
        "store", "drink_orders", "food_pct", "pri_food_pct",
        pct_change(F.col("food_pct"), F.col("pri_food_pct")).alias("food_change"),
        "topping_pct", "pri_topping_pct",
        pct_change(F.col("topping_pct"), F.col("pri_topping_pct")).alias("topping_change"),
        "multi_pct", "gap", (F.col("gap") <= top_tier_gap).alias("top_tier"),
        "network_gap", (F.col("network_gap") > network_limit).alias("network_flag"))


def addon_rate(lines: DataFrame, dim: DataFrame, week_start, profiles: tuple | None = None) -> DataFrame:
    """Share of all in-store orders with both a drink and food or dessert, this week and last."""
    cur_profiles, pri_profiles = profiles or _separate_weeks(lines, dim, week_start)

    def rate(prof, suffix):
        return prof.groupBy(F.col("store_name").alias("store")).agg(
            F.count(F.lit(1)).alias(f"orders{suffix}"),
            F.count_if(F.col("has_drink") & F.col("has_food_dessert")).alias(f"addon{suffix}"))

    cur = rate(cur_profiles, "")
    pri = rate(pri_profiles, "_pri")
    t = cur.join(pri, "store", "left")
    pri_pct = F.when(F.col("orders_pri") > 0, F.col("addon_pri") / F.col("orders_pri") * 100.0).otherwise(F.lit(0.0))
    return t.select(
        "store", "orders", F.col("addon").alias("addon_orders"),
        (F.col("addon") / F.col("orders") * 100.0).alias("addon_pct"), pri_pct.alias("pri_addon_pct"),
    ).withColumn("change", pct_change(F.col("addon_pct"), F.col("pri_addon_pct")))


def _anchor_orders(lines: DataFrame, dim: DataFrame, subcategory: str, since, exclude_stores, month: bool):
    kept = in_store_lines(lines.filter(F.col("date") >= F.lit(as_date(since))), keep_returns=False,
                          exclude_stores=exclude_stores or ())
    kept = kept.filter(F.col("order_number").isNotNull())
    kept = kept.withColumn("lookup", text.lookup_monthly(F.col("product")))
    joined = kept.join(hierarchy_by_raw_name(dim).select("h_key", "h_subcategory"),
                       F.col("lookup") == F.col("h_key"), "left")
    keys = ["store_name"] + (["month"] if month else []) + ["order_number"]
    if month:
        joined = joined.withColumn("month", F.date_format("date", "yyyy-MM"))
    return joined.groupBy(*keys).agg(
        F.coalesce(F.max(F.col("h_subcategory") == subcategory), F.lit(False)).alias("anchor"),
        F.coalesce(F.max("is_topping"), F.lit(False)).alias("topped"))


def _pct1(num, den):
    return F.when(den != 0, F.bround(num / den * 100.0, 1))


def coffee_without_topping(lines: DataFrame, dim: DataFrame, subcategory: str = "Coffee",
                           since="2025-10-01", exclude_stores=()) -> DataFrame:
    """Orders of an anchor subcategory that carry no topping line, per store."""
    orders = _anchor_orders(lines, dim, subcategory, since, exclude_stores, month=False)
    s = orders.groupBy(F.col("store_name").alias("store")).agg(
        F.count(F.lit(1)).alias("all_orders"),
        F.count_if("anchor").alias("anchor_orders"),
        F.count_if(F.col("anchor") & ~F.col("topped")).alias("bare_orders"))
    return s.select("store", "all_orders", "anchor_orders", "bare_orders",
                    _pct1(F.col("bare_orders"), F.col("anchor_orders")).alias("pct_anchor"),
                    _pct1(F.col("bare_orders"), F.col("all_orders")).alias("pct_all"))


def coffee_without_topping_monthly(lines: DataFrame, dim: DataFrame, subcategory: str = "Coffee",
                                   since="2025-10-01", exclude_stores=()) -> DataFrame:
    orders = _anchor_orders(lines, dim, subcategory, since, exclude_stores, month=True)
    s = orders.groupBy(F.col("store_name").alias("store"), "month").agg(
        F.count(F.lit(1)).alias("all_orders"),
        F.count_if(F.col("anchor") & ~F.col("topped")).alias("bare_orders"))
    return s.select("store", "month", "all_orders", "bare_orders",
                    _pct1(F.col("bare_orders"), F.col("all_orders")).alias("pct_all"))
