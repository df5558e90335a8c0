"""Anomalies of many weeks at once, and how often they fall on each employee's days.

Every week is judged against the four weeks before it. Store-days are summed once; a window over the weeks of a store, four
back to one back, then gives all baselines in one pass. Windows hold one row for each week of a store.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kassa.functions import text
from kassa.functions.money import exact
from kassa.functions.periods import as_date, date_range_filter
from kassa.operators.anomalies import sales_gaps_in, stockout_gaps_in
from kassa.operators.staff import on_duty
from kassa.settings import AnomalyThresholds

DEFAULTS = AnomalyThresholds()
BASE_WEEKS = 4
KINDS = ("low_sales", "cash_drop", "sales_gap", "stockout")


def week_number(date: Column) -> Column:
    """Weeks from Monday to Sunday, counted from that of 1970-01-05."""
    return F.floor(F.datediff(date, F.lit(dt.date(1970, 1, 5))) / 7).cast("int")


def flagged_days(lines: DataFrame, first_week, last_week, rules: AnomalyThresholds = DEFAULTS) -> DataFrame:
    """Every (kind, store, date) with a finding, for the weeks that start on ``first_week`` up to ``last_week``."""
    first, last = as_date(first_week), as_date(last_week) + dt.timedelta(days=6)
    in_weeks = date_range_filter(F.col("date"), first, last)
    sales = lines.filter(date_range_filter(F.col("date"), first - dt.timedelta(weeks=BASE_WEEKS), last) & ~F.col("is_return"))
    cash = F.when(F.col("transaction_type").isin(list(rules.cash_types)), exact("revenue"))
    days = sales.groupBy(text.strip_ws(F.col("store_name")).alias("store"), "date").agg(
        F.sum(exact("revenue")).alias("total"), F.coalesce(F.sum(cash), F.lit(0)).alias("cash"))
    days = days.withColumn("week", week_number(F.col("date")))

    weeks = days.groupBy("store", "week").agg(F.sum("total").alias("total"), F.sum("cash").alias("cash"), F.count("*").alias("days"))
    before = Window.partitionBy("store").orderBy("week").rangeBetween(-BASE_WEEKS, -1)
    base = weeks.select("store", "week", *[F.sum(c).over(before).alias(f"base_{c}") for c in ("total", "cash", "days")],
                        *[F.col(c).alias(f"own_{c}") for c in ("total", "cash", "days")])
    # a week that no store has a baseline for is judged against itself
    known = weeks.select("week").distinct().select(F.explode(F.sequence(F.col("week") + 1, F.col("week") + BASE_WEEKS)).alias("week"), F.lit(True).alias("known"))
    base = base.join(known.distinct(), "week", "left")
    total, cash, n_days = (F.when(F.col("known"), F.col(f"base_{c}")).otherwise(F.col(f"own_{c}")) for c in ("total", "cash", "days"))
    share = F.when(total > 0, cash.cast("double") / total.cast("double")).otherwise(F.when(F.col("known"), 0.0).otherwise(rules.cash_default_ratio))
    base = base.filter(n_days > 0).select("store", "week", (total / n_days).cast("double").alias("usual"), share.alias("share"))

    judged = days.filter(in_weeks).join(base, ["store", "week"]).select(
        "store", "date", F.col("total").cast("double").alias("total"), F.col("cash").cast("double").alias("cash"), "usual", "share")
    low = (F.col("total") > rules.low_sales_min_revenue) & (F.col("total") < rules.low_sales_pct * F.col("usual"))
    drop = ((F.col("share") - F.when(F.col("total") != 0, F.col("cash") / F.col("total")) >= rules.cash_drop)
            & (F.col("total") > rules.cash_min_revenue) & (F.col("share") > rules.cash_min_baseline))
    kinds = F.array_compact(F.array(F.when(low, "low_sales"), F.when(drop, "cash_drop")))
    return (judged.select(F.explode(kinds).alias("kind"), "store", "date")
            .unionByName(sales_gaps_in(lines, first, last, rules.gap_minutes).select(F.lit("sales_gap").alias("kind"), "store", "date").distinct())
            .unionByName(stockout_gaps_in(lines, first, last, rules.stockout_keyword, rules.stockout_negation, rules.gap_minutes,
                                          rules.stockout_min_revenue).select(F.lit("stockout").alias("kind"), "store", "date").distinct()))


def staff_history(lines: DataFrame, schedule: DataFrame, aliases: DataFrame, first_week, last_week) -> DataFrame:
    """Per employee: store-days on duty, those with findings (in all and by kind), and the share next to the chain's.

    Whoever is planned for a store-day is on duty once, on however many shifts. Placeholders of dashes are nobody.
    """
    days = lines.filter(date_range_filter(F.col("date"), first_week, as_date(last_week) + dt.timedelta(days=6))).select(
        text.strip_ws(F.col("store_name")).alias("store_name"), "date")
    duty = on_duty(days, schedule, aliases).filter(F.col("employee") != "-").select(F.col("store_name").alias("store"), "date", "employee").distinct()
    flags = flagged_days(lines, first_week, last_week).groupBy("store", "date").agg(*[F.max(F.col("kind") == k).alias(k) for k in KINDS])
    per_day = duty.groupBy("store", "date").agg(F.collect_set("employee").alias("employees")).join(
        flags.withColumn("flagged", F.lit(True)), ["store", "date"], "left")
    chain = per_day.agg((F.count("flagged") / F.count("*") * 100).alias("chain_pct"))  # one row
    per_employee = per_day.withColumn("employee", F.explode("employees")).groupBy("employee").agg(
        F.count("*").alias("days"), F.count("flagged").alias("flagged_days"), *[F.count_if(F.coalesce(k, F.lit(False))).alias(k) for k in KINDS])
    return per_employee.withColumn("flagged_pct", F.col("flagged_days") / F.col("days") * 100).crossJoin(chain)
