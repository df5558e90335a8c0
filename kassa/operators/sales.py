"""Weekly sales comparisons: periods, order stats, store matrix, drivers, day split, channel mix.

Each comparison is one conditional aggregation over the 35-day window (cur / pri / base flags),
so the line table is scanned once and shuffled once per grouping key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kassa import settings
from kassa.functions.money import exact, growth, pct_change, share
from kassa.functions.periods import WeekPeriods, date_range_filter
from kassa.functions.rules import day_pattern, traffic_driver, trend_status
from kassa.operators.rollups import daily_channel_sales


def is_unknown(store) -> F.Column:
    return F.col(store).startswith(settings.UNKNOWN_PREFIX)


def period_compare(df: DataFrame, keys, measure: str, in_cur, in_pri, qty: str | None = None,
                   keep_positive: bool = False) -> DataFrame:
    """The shared comparison: per key, current and prior sums of ``measure`` (0 when missing),
    difference, share of the current total (0 when that total <= 0) and percent change against
    the prior (null when the prior is 0). ``in_cur`` / ``in_pri`` map the date column to flags.

    One conditional aggregation: the input is scanned and shuffled once.
    """
    d = F.col("date")
    aggs = [
        F.coalesce(F.sum(F.when(in_cur(d), exact(measure))), F.lit(0)).cast("double").alias("cur"),
        F.coalesce(F.sum(F.when(in_pri(d), exact(measure))), F.lit(0)).cast("double").alias("pri"),
        F.max(in_cur(d) | in_pri(d)).alias("_seen"),
    ]
    if qty is not None:
        aggs.append(F.coalesce(F.sum(F.when(in_cur(d), exact(qty))), F.lit(0)).cast("double").alias("cur_qty"))
    g = df.filter(in_cur(d) | in_pri(d)).groupBy(*keys).agg(*aggs).filter(F.col("_seen")).drop("_seen")
    if keep_positive:
        g = g.filter((F.col("cur") > 0) | (F.col("pri") > 0))
    total = g.agg(F.sum("cur").alias("_total"))
    cur, pri = F.col("cur"), F.col("pri")
    extra = ["cur_qty"] if qty is not None else []
    return g.crossJoin(total).select(
        *keys, "cur", "pri", *extra, (cur - pri).alias("diff"), share(cur, F.col("_total")).alias("share"),
        pct_change(cur, pri).alias("pct_pri"))


def period_tags(lines: DataFrame, week_start) -> DataFrame:
    """Dates of the 35-day window that have lines, with their period flags and line counts."""
    p = WeekPeriods.of(week_start)
    d = F.col("date")
    return lines.filter(p.in_window(d)).groupBy("date").agg(F.count(F.lit(1)).alias("lines")).select(
        "date", p.in_cur(d).alias("in_cur"), p.in_pri(d).alias("in_pri"), p.in_base(d).alias("in_base"), "lines")


def in_store_lines(lines: DataFrame, keep_returns: bool = True, exclude_stores=()) -> DataFrame:
    """Drop online and non-fiscal lines; optionally returns and listed stores."""
    cond = ~F.col("online") & (F.col("transaction_type") != settings.NON_FISCAL)
    if not keep_returns:
        cond = cond & ~F.col("is_return")
    if exclude_stores:
        cond = cond & ~F.col("store_name").isin(list(exclude_stores))
    return lines.filter(cond)


def _store_orders(lines: DataFrame, flag=None, suffix: str = "") -> list:
    """Aggregates for orders (distinct non-return numbers) and net revenue, optionally under a flag."""
    keep = F.lit(True) if flag is None else flag
    order_num = F.when(keep & ~F.col("is_return"), F.col("order_number"))
    return [
        F.count_distinct(order_num).alias(f"orders{suffix}"),
        F.coalesce(F.sum(F.when(keep, exact("revenue"))).cast("double"), F.lit(0.0)).alias(f"revenue{suffix}"),
        F.max(F.when(keep, F.lit(1))).alias(f"seen{suffix}"),
    ]


def order_stats(lines: DataFrame, date_from, date_to) -> DataFrame:
    """Per store and for the chain (store null): orders, net revenue, average ticket."""
    kept = in_store_lines(lines.filter(date_range_filter(F.col("date"), date_from, date_to)))
    per_store = kept.groupBy(F.col("store_name").alias("store")).agg(*_store_orders(kept)[:2])
    chain = per_store.agg(
        F.lit(None).cast("string").alias("store"),
        F.coalesce(F.sum("orders"), F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce(F.sum(exact("revenue")).cast("double"), F.lit(0.0)).alias("revenue"),
    )
    both = per_store.unionByName(chain)
    return both.withColumn(
        "avg_ticket", F.when(F.col("orders") > 0, F.col("revenue") / F.col("orders")).otherwise(F.lit(0.0)))


def weekly_store_revenue(daily: DataFrame, p: WeekPeriods) -> DataFrame:
    """Per store: cur, pri and base sums of daily channel revenue, and whether it appears in cur or pri."""
    d = F.col("date")
    rev = F.col("revenue")
    return daily.filter(p.in_window(d)).groupBy("store").agg(
        F.coalesce(F.sum(F.when(p.in_cur(d), rev)), F.lit(0)).cast("double").alias("cur"),
        F.coalesce(F.sum(F.when(p.in_pri(d), rev)), F.lit(0)).cast("double").alias("pri"),
        F.coalesce(F.sum(F.when(p.in_base(d), rev)), F.lit(0)).cast("double").alias("base_sum"),
        F.max(F.when(p.in_cur(d) | p.in_pri(d), F.lit(True))).alias("in_weeks"),
    )


def window_daily(lines: DataFrame, week_start) -> DataFrame:
    """Daily channel sales of the 35-day window; shareable by every weekly sales table."""
    p = WeekPeriods.of(week_start)
    return daily_channel_sales(lines.filter(p.in_window(F.col("date"))))


def store_week_matrix(lines: DataFrame, week_start, daily: DataFrame | None = None) -> DataFrame:
    p = WeekPeriods.of(week_start)
    daily = window_daily(lines, week_start) if daily is None else daily
    stores = weekly_store_revenue(daily, p).filter(F.col("in_weeks"))
    stores = stores.filter(~(is_unknown("store") & (F.col("cur") == 0) & (F.col("pri") == 0)))
    total = stores.agg(F.sum("cur").alias("_total"))
    cur, pri, base = F.col("cur"), F.col("pri"), F.col("base")
    return stores.withColumn("base", F.col("base_sum") / 4.0).crossJoin(total).select(
        "store", "cur", "pri", "base",
        (cur - pri).alias("diff"),
        share(cur, F.col("_total")).alias("share"),
        pct_change(cur, pri).alias("pct_pri"),
        pct_change(cur, base).alias("pct_base"),
        trend_status(cur, pri, base).alias("status"),
    )


def store_callouts(matrix: DataFrame, k: int = 3) -> DataFrame:
    """Growth: the k growing stores of highest revenue. Action: declining stores flagged for action."""
    growth_rank = Window.orderBy(F.col("cur").desc(), F.col("store"))
    grow = matrix.filter(F.col("diff") > 0).withColumn("rank", F.row_number().over(growth_rank)).filter(
        F.col("rank") <= k).withColumn("kind", F.lit("growth"))
    action_rank = Window.orderBy(F.col("cur").asc(), F.col("store"))
    act = matrix.filter((F.col("diff") < 0) & F.col("status").isin("Underperforming", "Action Needed")).withColumn(
        "rank", F.row_number().over(action_rank)).withColumn("kind", F.lit("action"))
    cols = ["kind", F.col("rank").cast("int").alias("rank"), "store", "cur", "pri", "pct_pri", "status"]
    return grow.select(*cols).unionByName(act.select(*cols))


def executive_snapshot(lines: DataFrame, week_start, daily: DataFrame | None = None) -> DataFrame:
    """Chain headline rows: revenue (with trend), and orders and ticket when both weeks have orders."""
    p = WeekPeriods.of(week_start)
    daily = window_daily(lines, week_start) if daily is None else daily
    d = F.col("date")
    rev = daily.agg(
        F.coalesce(F.sum(F.when(p.in_cur(d), F.col("revenue"))), F.lit(0)).cast("double").alias("cur"),
        F.coalesce(F.sum(F.when(p.in_pri(d), F.col("revenue"))), F.lit(0)).cast("double").alias("pri"),
        (F.coalesce(F.sum(F.when(p.in_base(d), F.col("revenue"))), F.lit(0)).cast("double") / 4.0).alias("base"),
    )
    per_store = two_week_order_stats(lines, p)
    chain = per_store.agg(
        F.coalesce(F.sum("orders_cur"), F.lit(0)).cast("bigint").alias("cur_orders"),
        F.coalesce(F.sum(exact("revenue_cur")), F.lit(0)).cast("double").alias("_cur_rev"),
        F.coalesce(F.sum("orders_pri"), F.lit(0)).cast("bigint").alias("pri_orders"),
        F.coalesce(F.sum(exact("revenue_pri")), F.lit(0)).cast("double").alias("_pri_rev"))
    chain = chain.select(
        "cur_orders", "pri_orders",
        F.when(F.col("cur_orders") > 0, F.col("_cur_rev") / F.col("cur_orders")).otherwise(F.lit(0.0)).alias("cur_ticket"),
        F.when(F.col("pri_orders") > 0, F.col("_pri_rev") / F.col("pri_orders")).otherwise(F.lit(0.0)).alias("pri_ticket"))
    one = rev.crossJoin(chain)
    cur, pri, base = F.col("cur"), F.col("pri"), F.col("base")
    revenue_row = one.select(
        F.lit("revenue").alias("metric"), cur, pri, base,
        pct_change(cur, pri).alias("pct_pri"), pct_change(cur, base).alias("pct_base"),
        trend_status(cur, pri, base).alias("status"))
    both = (F.col("cur_orders") > 0) & (F.col("pri_orders") > 0)
    rev_ratio = F.when(pri > 0, cur / pri).otherwise(F.lit(1.0))
    co, po = F.col("cur_orders").cast("double"), F.col("pri_orders").cast("double")
    orders_row = one.filter(both).select(
        F.lit("orders").alias("metric"), co.alias("cur"), po.alias("pri"),
        F.lit(None).cast("double").alias("base"), pct_change(co, po).alias("pct_pri"),
        F.lit(None).cast("double").alias("pct_base"),
        F.when(co / po > rev_ratio, "Traffic-Led").otherwise("Traffic").alias("status"))
    ct, pt = F.col("cur_ticket"), F.col("pri_ticket")
    ticket_row = one.filter(both).select(
        F.lit("ticket").alias("metric"), ct.alias("cur"), pt.alias("pri"),
        F.lit(None).cast("double").alias("base"), pct_change(ct, pt).alias("pct_pri"),
        F.lit(None).cast("double").alias("pct_base"),
        F.when(ct > pt * 1.03, "Upsell Win").otherwise("Stable").alias("status"))
    return revenue_row.unionByName(orders_row).unionByName(ticket_row)


def two_week_order_stats(lines: DataFrame, p: WeekPeriods) -> DataFrame:
    """Per store: orders, revenue, ticket for cur and pri, in one pass over in-store lines."""
    kept = in_store_lines(lines.filter(p.in_two_weeks(F.col("date"))))
    d = F.col("date")
    agg = kept.groupBy(F.col("store_name").alias("store")).agg(
        *_store_orders(kept, p.in_cur(d), "_cur"), *_store_orders(kept, p.in_pri(d), "_pri"))
    for s in ("_cur", "_pri"):
        agg = agg.withColumn(
            f"ticket{s}", F.when(F.col(f"orders{s}") > 0, F.col(f"revenue{s}") / F.col(f"orders{s}")).otherwise(F.lit(0.0)))
    return agg


def traffic_ticket_drivers(lines: DataFrame, week_start) -> DataFrame:
    p = WeekPeriods.of(week_start)
    s = two_week_order_stats(lines, p)
    s = s.filter(~(is_unknown("store") & (F.col("orders_cur") == 0)))
    o = growth(F.col("orders_cur").cast("double"), F.col("orders_pri").cast("double"))
    t = growth(F.col("ticket_cur"), F.col("ticket_pri"))
    return s.select(
        "store", F.col("orders_cur").alias("cur_orders"), F.col("orders_pri").alias("pri_orders"),
        F.col("ticket_cur").alias("cur_ticket"), F.col("ticket_pri").alias("pri_ticket"),
        (o * 100.0).alias("order_pct"), (t * 100.0).alias("ticket_pct"),
        traffic_driver(o, t).alias("driver"))


def weekday_weekend_split(lines: DataFrame, week_start, weekend_from: int = 4,
                          daily: DataFrame | None = None) -> DataFrame:
    p = WeekPeriods.of(week_start)
    daily = daily_channel_sales(lines.filter(p.in_two_weeks(F.col("date")))) if daily is None else daily
    daily = daily.filter(p.in_two_weeks(F.col("date")))
    d = F.col("date")
    weekend = F.weekday(d) >= weekend_from
    rev = F.col("revenue")

    def part(period, is_weekend):
        cond = period(d) & (weekend if is_weekend else ~weekend)
        return F.coalesce(F.sum(F.when(cond, rev)), F.lit(0)).cast("double")

    s = daily.groupBy("store").agg(
        part(p.in_cur, False).alias("cur_weekday"), part(p.in_cur, True).alias("cur_weekend"),
        part(p.in_pri, False).alias("pri_weekday"), part(p.in_pri, True).alias("pri_weekend"))
    s = s.filter(~(is_unknown("store") & (F.col("cur_weekday") == 0) & (F.col("cur_weekend") == 0)))
    dg = growth(F.col("cur_weekday"), F.col("pri_weekday"))
    eg = growth(F.col("cur_weekend"), F.col("pri_weekend"))
    total = F.col("cur_weekday") + F.col("cur_weekend")
    return s.select(
        "store", "cur_weekday", "cur_weekend", "pri_weekday", "pri_weekend",
        (dg * 100.0).alias("weekday_pct"), (eg * 100.0).alias("weekend_pct"),
        share(F.col("cur_weekend"), total).alias("weekend_share"),
        day_pattern(dg, eg).alias("pattern"))


def channel_mix(lines: DataFrame, week_start, daily: DataFrame | None = None) -> DataFrame:
    p = WeekPeriods.of(week_start)
    daily = daily_channel_sales(lines.filter(p.in_two_weeks(F.col("date")))) if daily is None else daily
    return period_compare(daily, ["payment_type"], "revenue", p.in_cur, p.in_pri)


def store_channel_mix(lines: DataFrame, week_start, daily: DataFrame | None = None) -> DataFrame:
    p = WeekPeriods.of(week_start)
    daily = daily_channel_sales(lines.filter(p.in_two_weeks(F.col("date")))) if daily is None else daily
    daily = daily.filter(p.in_two_weeks(F.col("date")))
    d = F.col("date")
    cells = daily.filter(p.in_cur(d)).groupBy("store", "payment_type").agg(
        F.sum("revenue").cast("double").alias("revenue"))
    channels = daily.filter(p.in_cur(d)).agg(F.collect_set("payment_type").alias("channels"))
    stores = daily.groupBy("store").agg(
        F.sum(F.when(p.in_cur(d), F.col("revenue"))).alias("cur_total"),
        F.sum(F.col("revenue")).alias("both_total"))
    stores = stores.filter(~is_unknown("store") & (F.col("both_total") != 0))
    grid = stores.crossJoin(channels).select(
        "store", F.coalesce(F.col("cur_total"), F.lit(0)).cast("double").alias("cur_total"),
        F.explode("channels").alias("payment_type"))
    out = grid.join(cells, ["store", "payment_type"], "left").withColumn(
        "revenue", F.coalesce(F.col("revenue"), F.lit(0.0)))
    return out.select("store", "payment_type", "revenue",
                      share(F.col("revenue"), F.col("cur_total")).alias("share"))


def store_hourly_profile(lines: DataFrame, week_start) -> DataFrame:
    """Orders, net revenue and days with a line, per store and hour of day over one week.

    Lines are summed up per receipt number first, and the week's days are kept as bits, so nothing is counted
    distinct over raw lines.
    """
    p = WeekPeriods.of(week_start)
    kept = lines.filter(p.in_cur(F.col("date")) & (F.col("transaction_type") != settings.NON_FISCAL))
    receipts = kept.groupBy("store_name", F.hour("datetime").alias("hour"), "order_number").agg(
        F.max(~F.col("is_return")).alias("sold"), F.sum(exact("revenue")).alias("revenue"),
        F.bit_or(F.expr("shiftleft(1, weekday(date))")).alias("days"))
    return receipts.groupBy("store_name", "hour").agg(
        F.count(F.when(F.col("sold"), F.col("order_number"))).alias("orders"),
        F.sum("revenue").cast("double").alias("revenue"), F.bit_count(F.bit_or("days")).cast("bigint").alias("days"))
