"""Store-days that opened late, closed early or stayed closed, against the store's usual hours."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kassa.functions.periods import WeekPeriods, date_range_filter
from kassa.functions.text import strip_ws
from kassa.operators.staff import staff_for_days

NIGHT_ENDS = 4  # sales before this hour belong to the trading day before
MICROS = 60_000_000  # a minute


def trading_days(lines: DataFrame) -> DataFrame:
    """First and last sale of each store's trading day, in microseconds since its midnight (past 24 hours after the next one)."""
    day = (F.col("datetime") - F.expr(f"INTERVAL {NIGHT_ENDS} HOURS")).cast("date")
    sales = lines.filter(~F.col("is_return")).select(strip_ws(F.col("store_name")).alias("store"), day.alias("date"), "datetime")
    since = F.timestamp_diff("MICROSECOND", F.col("date").cast("timestamp_ntz"), F.col("datetime"))
    return sales.groupBy("store", "date").agg(F.min(since).alias("opening"), F.max(since).alias("closing"))


def trading_hours_raw(lines: DataFrame, week_start, minutes: int = 60) -> DataFrame:
    """Deviations of at least ``minutes`` in the week, from the median hours of the four weeks before it."""
    p = WeekPeriods.of(week_start)
    days = trading_days(lines.filter(date_range_filter(F.col("date"), p.window[0], p.window[1] + dt.timedelta(days=1))))

    def usual(name: str) -> Column:
        return F.floor(F.median(name) / MICROS).cast("int").alias(f"usual_{name}")

    hours = days.filter(p.in_base(F.col("date"))).groupBy("store").agg(usual("opening"), usual("closing"))
    week = F.explode(F.array(*[F.lit(p.start + dt.timedelta(days=k)) for k in range(7)]))
    t = hours.select("*", week.alias("date")).join(days.filter(p.in_cur(F.col("date"))), ["store", "date"], "left")
    late = F.col("opening") - F.col("usual_opening").cast("bigint") * MICROS
    early = F.col("usual_closing").cast("bigint") * MICROS - F.col("closing")

    def finding(kind: str, usual_min: str, actual: Column, lost: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), F.col(usual_min).alias("usual_min"), actual.cast("bigint").alias("actual_us"),
                        lost.cast("bigint").alias("lost_min"))

    found = F.array_compact(F.array(
        F.when(late >= minutes * MICROS, finding("late opening", "usual_opening", F.col("opening"), F.floor(late / MICROS))),
        F.when(early >= minutes * MICROS, finding("early closing", "usual_closing", F.col("closing"), F.floor(early / MICROS))),
        F.when(F.col("opening").isNull(), finding("closed", "usual_opening", F.lit(None), F.col("usual_closing") - F.col("usual_opening")))))
    midnight = F.col("date").cast("timestamp_ntz")
    return t.select("store", "date", F.inline(found)).select(
        "store", "date", "kind", F.timestamp_add("MINUTE", F.col("usual_min"), midnight).alias("usual"),
        (midnight + F.make_dt_interval(secs=(F.col("actual_us") / 1_000_000).cast("decimal(18,6)"))).alias("actual"), "lost_min")


def trading_hours_check(lines: DataFrame, schedule: DataFrame, aliases: DataFrame, week_start, minutes: int = 60) -> DataFrame:
    """The week's deviations with the staff on the rota. ``schedule`` holds unpivoted rota rows."""
    found = trading_hours_raw(lines, week_start, minutes)
    staff = staff_for_days(found.select(F.col("store").alias("store_name"), "date"), schedule, aliases)
    return found.join(staff.withColumnRenamed("store_name", "store"), ["store", "date"]).select(*found.columns, "staff")
