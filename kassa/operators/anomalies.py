"""Anomalies of a week: low-sales days, cash-share drops, sales gaps and stock-out gaps.

Gaps between consecutive sale (or marker) times are found without ordering a store-day's lines
in one task. Lines are first aggregated, map-side, into fixed time buckets as wide as the gap
threshold: two times in one bucket are closer than the threshold, so a gap can only run from
the last marker of one bucket to the first marker of a later one. Windows then order at most
one row per bucket of a store-day (24 for hour-long gaps), however busy the store. Revenue
strictly inside a gap is the revenue after the last marker of the start bucket, plus the whole
buckets in between (a running sum over buckets), plus the revenue before the first marker of
the end bucket. Sums are decimal, so the result is exact; the tests check it against a range
join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kassa.functions import text
from kassa.functions.money import exact, exact_sum
from kassa.functions.periods import WeekPeriods, date_range_filter
from kassa.settings import AnomalyThresholds
from kassa.sources.rota import unpivot_rota
from kassa.operators.staff import staff_for_days

DEFAULTS = AnomalyThresholds()
MICROS_PER_MINUTE = 60_000_000


def _trimmed_sales(lines: DataFrame) -> DataFrame:
    return lines.filter(~F.col("is_return")).withColumn("store", text.strip_ws(F.col("store_name")))


def _daily(lines: DataFrame) -> DataFrame:
    return lines.groupBy("store", "date").agg(exact_sum("revenue").alias("rev"))


def low_sales_days_raw(lines: DataFrame, week_start, pct: float = DEFAULTS.low_sales_pct,
                       min_revenue: float = DEFAULTS.low_sales_min_revenue) -> DataFrame:
    p = WeekPeriods.of(week_start)
    d = F.col("date")
    daily = _daily(_trimmed_sales(lines.filter(p.in_window(d))))
    base = daily.groupBy("store").agg(
        F.avg(F.when(p.in_base(d), F.col("rev"))).alias("base_mean"),
        F.avg(F.when(p.in_cur(d), F.col("rev"))).alias("cur_mean"))
    any_base = daily.agg(F.coalesce(F.max(p.in_base(d)), F.lit(False)).alias("_any_base"))
    base = base.crossJoin(any_base).select(
        "store", F.when(F.col("_any_base"), F.col("base_mean")).otherwise(F.col("cur_mean")).cast("double").alias("baseline"))
    cur = daily.filter(p.in_cur(d)).join(base, "store")
    rev = F.col("rev").cast("double")
    cur = cur.filter((rev > min_revenue) & (rev < pct * F.col("baseline")))
    return cur.select("store", "date", rev.alias("revenue"), "baseline",
                      F.bround(rev / F.col("baseline") * 100.0, 1).alias("pct_of_baseline"))


def cash_baseline(lines: DataFrame, week_start, cash_types=DEFAULTS.cash_types,
                  default_ratio: float = DEFAULTS.cash_default_ratio) -> DataFrame:
    """Pooled cash share of revenue per store over the baseline weeks (current week if none)."""
    p = WeekPeriods.of(week_start)
    d = F.col("date")
    sales = _trimmed_sales(lines.filter(p.in_window(d)))
    is_cash = F.col("transaction_type").isin(list(cash_types))

    def sums(period, suffix):
        return [
            F.coalesce(F.sum(F.when(period(d) & is_cash, exact("revenue"))), F.lit(0)).cast("double").alias(f"cash{suffix}"),
            F.coalesce(F.sum(F.when(period(d), exact("revenue"))), F.lit(0)).cast("double").alias(f"total{suffix}"),
            F.max(F.when(period(d), F.lit(True))).alias(f"seen{suffix}"),
        ]

    s = sales.groupBy("store").agg(*sums(p.in_base, "_b"), *sums(p.in_cur, "_c"))
    any_base = sales.agg(F.coalesce(F.max(p.in_base(d)), F.lit(False)).alias("_any_base"))
    s = s.crossJoin(any_base)
    use_base = F.col("_any_base")
    cash = F.when(use_base, F.col("cash_b")).otherwise(F.col("cash_c"))
    total = F.when(use_base, F.col("total_b")).otherwise(F.col("total_c"))
    seen = F.when(use_base, F.col("seen_b")).otherwise(F.col("seen_c"))
    ratio = F.when(total > 0, cash / total).otherwise(F.when(use_base, F.lit(0.0)).otherwise(F.lit(default_ratio)))
    return s.filter(F.coalesce(seen, F.lit(False))).select(
        "store", cash.alias("cash_rev"), total.alias("total_rev"), ratio.alias("ratio"))


def cash_ratio_alerts_raw(lines: DataFrame, week_start, drop: float = DEFAULTS.cash_drop,
                          min_revenue: float = DEFAULTS.cash_min_revenue,
                          min_baseline: float = DEFAULTS.cash_min_baseline,
                          high_alert: float = DEFAULTS.cash_high_alert,
                          cash_types=DEFAULTS.cash_types) -> DataFrame:
    p = WeekPeriods.of(week_start)
    d = F.col("date")
    cur = _trimmed_sales(lines.filter(p.in_cur(d)))
    is_cash = F.col("transaction_type").isin(list(cash_types))
    days = cur.groupBy("store", "date").agg(
        F.coalesce(F.sum(F.when(is_cash, exact("revenue"))), F.lit(0)).cast("double").alias("cash"),
        exact_sum("revenue").cast("double").alias("total"))
    base = cash_baseline(lines, week_start, cash_types).select("store", F.col("ratio").alias("baseline"))
    t = days.join(base, "store").withColumn(
        "ratio", F.when(F.col("total") != 0, F.col("cash") / F.col("total")))
    t = t.withColumn("decline", F.col("baseline") - F.col("ratio"))
    t = t.filter((F.col("decline") >= drop) & (F.col("total") > min_revenue) & (F.col("baseline") > min_baseline))
    alert = F.when((F.col("decline") >= high_alert) | (F.col("cash") == 0), "High Alert").otherwise("Notice")
    return t.select("store", "date", "cash", "total", "ratio", "baseline", "decline", alert.alias("alert"))


def micros_between(start: Column, end: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", start, end)


def _bucketed(sales: DataFrame, is_marker: Column, store: str, width_us: int) -> DataFrame:
    day_start = F.col("date").cast("timestamp_ntz")
    return sales.select(
        store, "date", "datetime", exact("revenue").alias("_r"), F.coalesce(is_marker, F.lit(False)).alias("_m"),
        F.floor(micros_between(day_start, F.col("datetime")) / F.lit(width_us)).cast("bigint").alias("_b"))


def marker_gaps(sales: DataFrame, is_marker: Column, store: str, minutes: int) -> DataFrame:
    """Gaps of at least ``minutes`` between consecutive marker times per store-day.

    ``sales`` are the lines whose revenue counts. Returns store, date, gap_start, gap_end, the gap
    in microseconds (``_us``) and the exact revenue strictly inside the gap (``inside``).
    """
    width = minutes * MICROS_PER_MINUTE
    t = _bucketed(sales, is_marker, store, width)
    keys = [store, "date", "_b"]
    buckets = t.groupBy(*keys).agg(
        F.sum("_r").alias("_tot"),
        F.min(F.when(F.col("_m"), F.col("datetime"))).alias("_first"),
        F.max(F.when(F.col("_m"), F.col("datetime"))).alias("_last"))
    marks = buckets.filter(F.col("_first").isNotNull()).select(*keys, "_first", "_last")
    zero = F.lit(0).cast("decimal(38,6)")
    edges = t.join(marks, keys).groupBy(*keys).agg(
        F.coalesce(F.sum(F.when(F.col("datetime") < F.col("_first"), F.col("_r"))), zero).alias("_before"),
        F.coalesce(F.sum(F.when(F.col("datetime") > F.col("_last"), F.col("_r"))), zero).alias("_after"))
    running = Window.partitionBy(store, "date").orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
    rows = buckets.withColumn("_cum", F.sum("_tot").over(running))
    rows = rows.filter(F.col("_first").isNotNull()).join(edges, keys)
    w = Window.partitionBy(store, "date").orderBy("_b")
    between = F.col("_cum") - F.col("_tot") - F.lag("_cum").over(w)
    g = rows.select(
        store, "date", F.lag("_last").over(w).alias("gap_start"), F.col("_first").alias("gap_end"),
        (F.lag("_after").over(w) + between + F.col("_before")).cast("decimal(38,6)").alias("inside"))
    g = g.filter(F.col("gap_start").isNotNull())
    g = g.withColumn("_us", micros_between(F.col("gap_start"), F.col("gap_end")))
    return g.filter(F.col("_us") >= width)


def sales_gaps_raw(lines: DataFrame, week_start, minutes: int = DEFAULTS.gap_minutes) -> DataFrame:
    return sales_gaps_in(lines, *WeekPeriods.of(week_start).cur, minutes)


def sales_gaps_in(lines: DataFrame, date_from, date_to, minutes: int = DEFAULTS.gap_minutes) -> DataFrame:
    sales = _trimmed_sales(lines.filter(date_range_filter(F.col("date"), date_from, date_to)))
    width = minutes * MICROS_PER_MINUTE
    # revenue inside such a gap is none, so the first and last sale of each bucket say all
    buckets = _bucketed(sales, F.lit(True), "store", width).groupBy("store", "date", "_b").agg(
        F.min("datetime").alias("gap_end"), F.max("datetime").alias("_last"))
    g = buckets.withColumn("gap_start", F.lag("_last").over(Window.partitionBy("store", "date").orderBy("_b")))
    g = g.withColumn("_us", micros_between(F.col("gap_start"), F.col("gap_end"))).filter(F.col("_us") >= width)
    return g.select("store", "date", "gap_start", "gap_end",
                    F.floor(F.col("_us") / MICROS_PER_MINUTE).cast("bigint").alias("gap_min"))


def stockout_gaps_raw(lines: DataFrame, week_start, keyword: str = DEFAULTS.stockout_keyword,
                      negation: str = DEFAULTS.stockout_negation, minutes: int = DEFAULTS.gap_minutes,
                      min_revenue: float = DEFAULTS.stockout_min_revenue) -> DataFrame:
    return stockout_gaps_in(lines, *WeekPeriods.of(week_start).cur, keyword, negation, minutes, min_revenue)


def stockout_gaps_in(lines: DataFrame, date_from, date_to, keyword: str = DEFAULTS.stockout_keyword,
                     negation: str = DEFAULTS.stockout_negation, minutes: int = DEFAULTS.gap_minutes,
                     min_revenue: float = DEFAULTS.stockout_min_revenue) -> DataFrame:
    sales = _trimmed_sales(lines.filter(date_range_filter(F.col("date"), date_from, date_to)))
    name = F.col("product")
    marker = (text.contains_ignore_case(name, keyword) & ~text.contains_ignore_case(name, negation)
              & ((F.col("qty") > 0) | (F.col("transaction_type") == "Non-Fiscal")))
    g = marker_gaps(sales, F.coalesce(marker, F.lit(False)), "store", minutes)
    g = g.filter(F.col("inside") >= F.lit(min_revenue).cast("decimal(38,6)"))
    return g.select("store", "date", "gap_start", "gap_end",
                    F.floor(F.col("_us") / MICROS_PER_MINUTE).cast("bigint").alias("gap_min"),
                    F.bround(F.col("inside"), 0).cast("bigint").alias("rev_in_gap"))


def modifier_gaps(lines: DataFrame, date_from, date_to, keyword: str = DEFAULTS.modifier_keyword,
                  minutes: int = DEFAULTS.gap_minutes) -> DataFrame:
    """Gaps between sales of a modifier per store-day, minutes rounded half to even, no floor."""
    sales = lines.filter(date_range_filter(F.col("date"), date_from, date_to) & ~F.col("is_return"))
    marker = F.col("is_topping") & (F.col("qty") > 0) & text.contains_ignore_case(F.col("product"), keyword)
    g = marker_gaps(sales, F.coalesce(marker, F.lit(False)), "store_name", minutes)
    return g.select(
        F.col("store_name").alias("store"), "date", "gap_start", "gap_end",
        F.bround(F.col("_us") / float(MICROS_PER_MINUTE), 0).cast("bigint").alias("gap_minutes"),
        F.bround(F.col("inside"), 0).cast("bigint").alias("revenue_during_gap"))


def modifier_names(lines: DataFrame, date_from, date_to, keyword: str = DEFAULTS.modifier_keyword) -> DataFrame:
    """Distinct product names that matched the modifier marker rule."""
    sales = lines.filter(date_range_filter(F.col("date"), date_from, date_to) & ~F.col("is_return"))
    marker = F.col("is_topping") & (F.col("qty") > 0) & text.contains_ignore_case(F.col("product"), keyword)
    return sales.filter(marker).select("product").distinct()


def gap_summary(gaps: DataFrame) -> DataFrame:
    """Per store and overall (store null): count, mean and longest gap, revenue during gaps."""
    def aggs():
        return [
            F.count(F.lit(1)).alias("gaps"),
            F.bround(F.avg("gap_minutes"), 1).alias("avg_minutes"),
            F.max("gap_minutes").alias("max_minutes"),
            F.bround(F.sum("revenue_during_gap").cast("double"), 1).alias("total_revenue"),
            F.bround(F.avg("revenue_during_gap"), 1).alias("avg_revenue"),
        ]
    per_store = gaps.groupBy("store").agg(*aggs(), F.lit(1).cast("bigint").alias("n_stores"))
    overall = gaps.agg(F.lit(None).cast("string").alias("store"), *aggs(),
                       F.count_distinct("store").alias("n_stores"))
    return per_store.unionByName(overall)


def week_staff(lines: DataFrame, schedule: DataFrame, aliases: DataFrame, week_start) -> DataFrame:
    """Staff for every trading store-day of the week (store name trimmed): a small table that
    every finding of the week can join. ``schedule`` holds unpivoted or stored rota rows."""
    p = WeekPeriods.of(week_start)
    days = lines.filter(p.in_cur(F.col("date"))).select(
        text.strip_ws(F.col("store_name")).alias("store_name"), "date")
    return staff_for_days(days, schedule, aliases)


def with_staff(findings: DataFrame, staff_days: DataFrame) -> DataFrame:
    return findings.join(staff_days.withColumnRenamed("store_name", "store"), ["store", "date"], "left")


def _staffed(df: DataFrame, lines: DataFrame, rows: DataFrame, aliases: DataFrame, week_start) -> DataFrame:
    """Attach staff, matched once for every trading store-day of the week (a small table)."""
    return with_staff(df, week_staff(lines, unpivot_rota(rows), aliases, week_start))


def low_sales_days(lines, rows, aliases, week_start, **kw) -> DataFrame:
    return _staffed(low_sales_days_raw(lines, week_start, **kw), lines, rows, aliases, week_start)


def cash_ratio_alerts(lines, rows, aliases, week_start, **kw) -> DataFrame:
    return _staffed(cash_ratio_alerts_raw(lines, week_start, **kw), lines, rows, aliases, week_start)


def sales_gaps(lines, rows, aliases, week_start, **kw) -> DataFrame:
    return _staffed(sales_gaps_raw(lines, week_start, **kw), lines, rows, aliases, week_start)


def stockout_gaps(lines, rows, aliases, week_start, **kw) -> DataFrame:
    return _staffed(stockout_gaps_raw(lines, week_start, **kw), lines, rows, aliases, week_start)


def raw_findings(lines: DataFrame, week_start) -> tuple:
    """Low-sales days, cash alerts, sales gaps and stock-outs of the week, without staff."""
    return (low_sales_days_raw(lines, week_start), cash_ratio_alerts_raw(lines, week_start),
            sales_gaps_raw(lines, week_start), stockout_gaps_raw(lines, week_start))


def anomaly_findings(lines: DataFrame, rows: DataFrame, aliases: DataFrame, week_start) -> DataFrame:
    """All findings of the week in one list, each with its staff."""
    return findings_list(raw_findings(lines, week_start), week_staff(lines, unpivot_rota(rows), aliases, week_start))


def findings_list(found: tuple, staff_days: DataFrame) -> DataFrame:
    """The results of ``raw_findings`` in one list, with the staff of ``week_staff``."""
    low, cash, gaps, stockouts = found
    none_ts = F.lit(None).cast("timestamp_ntz")
    none_s = F.lit(None).cast("string")
    parts = [
        low.select(
            F.lit("low_sales").alias("kind"), "store", "date", none_ts.alias("gap_start"),
            F.col("revenue").cast("double").alias("measure"), none_s.alias("label")),
        cash.select(
            F.lit("cash_drop").alias("kind"), "store", "date", none_ts.alias("gap_start"),
            F.col("decline").cast("double").alias("measure"), F.col("alert").alias("label")),
        gaps.select(
            F.lit("sales_gap").alias("kind"), "store", "date", "gap_start",
            F.col("gap_min").cast("double").alias("measure"), none_s.alias("label")),
        stockouts.select(
            F.lit("stockout").alias("kind"), "store", "date", "gap_start",
            F.col("rev_in_gap").cast("double").alias("measure"), none_s.alias("label")),
    ]
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    return with_staff(union, staff_days).select(
        "kind", "store", "date", "gap_start", "measure", "label", "staff")
