"""Product health: category, subcategory and product mixes; menu signals.

Weekly tables read weekly-enriched lines (no returns, positive line revenue). Monthly tables
read monthly-enriched lines. Every mix is one conditional aggregation; group totals come from a
window partitioned by the group, never an unpartitioned window over lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kassa import settings
from kassa.functions.money import exact, pct_change, share, trunc_long
from kassa.functions.periods import MonthPeriods, WeekPeriods
from kassa.operators.sales import period_compare
from kassa.settings import MonthlySignalThresholds, WeeklySignalThresholds


def _sum_when(cond, col="revenue"):
    return F.coalesce(F.sum(F.when(cond, exact(col))).cast("double"), F.lit(0.0))


def weekly_mix_lines(enriched: DataFrame) -> DataFrame:
    return enriched.filter(~F.col("is_return") & (F.col("revenue") > 0))


def _mix(lines: DataFrame, keys, in_cur, in_pri) -> DataFrame:
    d = F.col("date")
    g = lines.groupBy(*keys).agg(
        _sum_when(in_cur(d)).alias("cur"), _sum_when(in_pri(d)).alias("pri"),
        _sum_when(in_cur(d), "qty").alias("cur_qty"))
    return g.filter((F.col("cur") > 0) | (F.col("pri") > 0))


def _with_total_share(g: DataFrame, empty) -> DataFrame:
    total = g.agg(F.sum("cur").alias("_total"))
    return g.crossJoin(total).withColumn("share", share(F.col("cur"), F.col("_total"), empty)).drop("_total")


def category_mix_weekly(enriched: DataFrame, week_start) -> DataFrame:
    p = WeekPeriods.of(week_start)
    g = period_compare(weekly_mix_lines(enriched), ["category"], "revenue", p.in_cur, p.in_pri, qty="qty",
                       keep_positive=True)
    return g.select("category", "cur", "pri", "cur_qty", "diff", "share", "pct_pri")


def subcategory_mix_weekly(enriched: DataFrame, week_start) -> DataFrame:
    p = WeekPeriods.of(week_start)
    g = _with_total_share(
        _mix(weekly_mix_lines(enriched), ["category", "subcategory", "featured"], p.in_cur, p.in_pri), 0.0)
    return g.select("category", "subcategory", "featured", "cur", "pri", "cur_qty",
                    (F.col("cur") - F.col("pri")).alias("diff"), "share",
                    pct_change(F.col("cur"), F.col("pri")).alias("pct_pri"))


def _product_table(lines: DataFrame, in_cur, in_pri, prior_only) -> DataFrame:
    """Current rows per product attributes, each with its product_en's prior sum; prior-only rows added."""
    d = F.col("date")
    keys = ["category", "subcategory", "featured", "product_en", "display"]
    cur = lines.filter(in_cur(d)).groupBy(*keys).agg(
        F.sum(exact("revenue")).cast("double").alias("cur"), F.sum(exact("qty")).cast("double").alias("cur_qty"))
    pri = lines.filter(in_pri(d)).groupBy(F.col("product_en").alias("p_en")).agg(
        F.sum(exact("revenue")).cast("double").alias("pri"))
    joined = cur.join(pri, cur["product_en"].eqNullSafe(pri["p_en"]), "full_outer")
    only_pri = F.col("cur").isNull()
    cat, sub = prior_only
    t = joined.select(
        F.when(only_pri, F.lit(cat)).otherwise(F.col("category")).alias("category"),
        F.when(only_pri, F.lit(sub)).otherwise(F.col("subcategory")).alias("subcategory"),
        F.when(only_pri, F.lit(0)).otherwise(F.col("featured")).cast("int").alias("featured"),
        F.when(only_pri, F.col("p_en")).otherwise(F.col("product_en")).alias("product_en"),
        F.when(only_pri, F.col("p_en")).otherwise(F.col("display")).alias("display"),
        F.coalesce(F.col("cur"), F.lit(0.0)).alias("cur"),
        F.coalesce(F.col("cur_qty"), F.lit(0.0)).alias("cur_qty"),
        F.coalesce(F.col("pri"), F.lit(0.0)).alias("pri"),
    )
    return t.filter((F.col("cur") > 0) | (F.col("pri") > 0))


def product_mix_weekly(enriched: DataFrame, week_start) -> DataFrame:
    p = WeekPeriods.of(week_start)
    t = _product_table(weekly_mix_lines(enriched), p.in_cur, p.in_pri, settings.FALLBACK_CATEGORY)
    cat_total = F.sum("cur").over(Window.partitionBy("category"))
    return t.select(
        "category", "subcategory", "featured", "product_en", "display", "cur", "cur_qty", "pri",
        pct_change(F.col("cur"), F.col("pri")).alias("pct_pri"),
        F.when(cat_total != 0, F.col("cur") / cat_total * 100.0).alias("pct_category"))


def menu_signals_weekly(mix: DataFrame, t: WeeklySignalThresholds = WeeklySignalThresholds()) -> DataFrame:
    """At most one action per product row: Promote, Review / Demote or Cut / Replace."""
    cur, pri, feat, cat = F.col("cur"), F.col("pri"), F.col("featured"), F.col("category")
    g = F.when(pri > 0, (cur - pri) / pri).when(cur > 0, F.lit(1.0)).otherwise(F.lit(0.0))
    action = (
        F.when((feat == 0) & (cur >= t.promote_min_revenue) & (g >= t.promote_min_growth)
               & (cat != settings.TOPPINGS_CATEGORY), "Promote")
        .when((feat == 1) & ((g <= t.demote_growth) | (cur < t.demote_revenue)), "Review / Demote")
        .when((feat == 0) & (cur < t.cut_revenue) & (g <= t.cut_growth) & cat.isin(list(t.cut_categories)),
              "Cut / Replace")
    )
    return mix.select(
        action.alias("action"), "category", "subcategory", "product_en", "display", "featured",
        "cur", "pri", g.alias("growth"), "pct_category",
    ).filter(F.col("action").isNotNull())


def month_weeks(lines: DataFrame, month) -> DataFrame:
    """Distinct ISO week numbers among the month's line dates, at least 1 (one row)."""
    m = MonthPeriods.of(month)
    return lines.filter(m.in_cur(F.col("date"))).agg(
        F.greatest(F.count_distinct(F.weekofyear("date")), F.lit(1)).cast("int").alias("weeks"))


def month_summary(enriched: DataFrame, lines: DataFrame, month) -> DataFrame:
    m = MonthPeriods.of(month)
    d = F.col("date")
    per_product = enriched.filter(m.in_cur(d) & F.col("product_en").isNotNull()).groupBy("product_en").agg(
        F.sum(exact("revenue")).alias("r"))
    active = per_product.agg(F.count_if(F.col("r") > 0).alias("active"))
    tot = enriched.agg(
        _sum_when(m.in_cur(d)).alias("cur_rev"), _sum_when(m.in_pri(d)).alias("pri_rev"),
        F.coalesce(trunc_long(F.sum(F.when(m.in_cur(d), exact("qty")))), F.lit(0).cast("bigint")).alias("cur_items"),
        F.coalesce(trunc_long(F.sum(F.when(m.in_pri(d), exact("qty")))), F.lit(0).cast("bigint")).alias("pri_items"))
    out = tot.crossJoin(active).crossJoin(month_weeks(lines, month))
    return out.select(
        "cur_rev", "pri_rev", pct_change(F.col("cur_rev"), F.col("pri_rev")).alias("rev_pct"),
        "cur_items", "pri_items",
        pct_change(F.col("cur_items").cast("double"), F.col("pri_items").cast("double")).alias("items_pct"),
        F.col("active").cast("bigint").alias("active"), "weeks")


def _monthly_mix(enriched: DataFrame, keys, month) -> DataFrame:
    m = MonthPeriods.of(month)
    g = _mix(enriched, keys, m.in_cur, m.in_pri)
    total = g.agg(F.sum("cur").alias("_total"))
    g = g.crossJoin(total).withColumn(
        "share", F.when(F.col("_total") != 0, F.col("cur") / F.col("_total") * 100.0)).drop("_total")
    return g.withColumn("pct_pri", pct_change(F.col("cur"), F.col("pri")))


def category_mix_monthly(enriched: DataFrame, month) -> DataFrame:
    return _monthly_mix(enriched, ["category"], month).select(
        "category", "cur", "pri", "cur_qty", "share", "pct_pri")


def subcategory_mix_monthly(enriched: DataFrame, month) -> DataFrame:
    return _monthly_mix(enriched, ["category", "subcategory", "featured"], month).select(
        "category", "subcategory", "featured", "cur", "pri", "cur_qty", "share", "pct_pri")


def product_performance_monthly(enriched: DataFrame, lines: DataFrame, month) -> DataFrame:
    m = MonthPeriods.of(month)
    t = _product_table(enriched, m.in_cur, m.in_pri, (settings.UNCATEGORISED, settings.UNCATEGORISED))
    t = t.crossJoin(month_weeks(lines, month))
    sub_total = F.sum("cur").over(Window.partitionBy("category", "subcategory"))
    return t.select(
        "category", "subcategory", "featured", "product_en", "display", "cur", "cur_qty", "pri",
        (F.col("cur") / F.col("weeks")).alias("weekly_avg"),
        F.when(sub_total != 0, F.col("cur") / sub_total * 100.0).alias("pct_subcategory"),
        F.when(F.col("pri") > 0, (F.col("cur") - F.col("pri")) / F.col("pri")).alias("mom"))


def promote_candidates(perf: DataFrame, t: MonthlySignalThresholds = MonthlySignalThresholds()) -> DataFrame:
    w = Window.partitionBy("category", "subcategory")
    feat_avg = F.coalesce(F.avg(F.when(F.col("featured") == 1, F.col("cur"))).over(w), F.lit(0.0))
    out = perf.withColumn("feat_avg", feat_avg)
    out = out.filter((F.col("featured") == 0) & (F.col("cur") >= t.promote_min_revenue)
                     & (F.col("cur") >= t.promote_rel * F.col("feat_avg")))
    return out.select("category", "subcategory", "product_en", "display", "cur", "weekly_avg",
                      "pct_subcategory", "mom", "feat_avg")


def demote_candidates(perf: DataFrame, t: MonthlySignalThresholds = MonthlySignalThresholds()) -> DataFrame:
    w = Window.partitionBy("category", "subcategory")
    out = perf.withColumn("sub_avg", F.avg("cur").over(w))
    low = F.col("cur") <= t.demote_rel * F.col("sub_avg")
    falling = F.coalesce(F.col("mom") <= t.demote_mom, F.lit(False))
    out = out.filter((F.col("featured") == 1) & (low | falling))
    reason = F.concat_ws(
        " + ",
        F.when(low | (F.col("sub_avg") == 0), F.lit("low revenue")),
        F.when(falling, F.concat(F.lit("MoM "), F.format_number(F.col("mom") * 100.0, 1), F.lit("%"))),
    )
    return out.select("category", "subcategory", "product_en", "display", "cur", "mom", "sub_avg",
                      reason.alias("reason"))


def cut_candidates(perf: DataFrame, t: MonthlySignalThresholds = MonthlySignalThresholds()) -> DataFrame:
    cond = (F.col("featured") == 0) & (F.col("cur") <= t.cut_max_revenue) & (
        F.col("mom").isNull() | (F.col("mom") <= t.cut_mom))
    return perf.filter(cond).select("category", "subcategory", "product_en", "display", "cur", "pri", "mom")
