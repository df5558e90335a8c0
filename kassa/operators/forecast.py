"""Demand forecast per store and cooking slot, tested on days that it has not seen."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MEMORY = 56  # days looked back
FADE = 0.98  # weight of a day against the day after it
OTHER_DAY, OTHER_TYPE = 0.4, 0.1  # weight of another weekday of the same day type, and of the other day type


def demand_forecast(demand: DataFrame, tested: int = 28, ahead: int = 7, weekend_from: int = 5) -> DataFrame:
    """Forecasts for the last ``tested`` days of ``demand`` (rows of slot_demand) and for the ``ahead`` days after them.

    A forecast is a weighted mean of the store and slot's earlier days: recent days count more, and so do days of the same weekday.
    If there are none within ``MEMORY`` days, the latest earlier one is taken. ``naive`` repeats the same weekday's last demand.
    A window looks only at days before its own, so later rows never change a forecast.
    """
    last = demand.agg(F.max("date").alias("_last"))
    history = demand.crossJoin(last)
    recent = F.date_diff("_last", "date") < tested
    pairs = history.filter(recent).select("store_name", "slot", "_last").distinct()
    coming = pairs.select("*", F.explode(F.sequence(F.date_add("_last", 1), F.date_add("_last", ahead))).alias("date"))
    coming = coming.withColumn("day_type", F.when(F.weekday("date") >= weekend_from, "Weekend").otherwise("Weekday"))
    t = history.unionByName(coming.withColumn("actual", F.lit(None).cast("double")))

    group = Window.partitionBy("store_name", "slot").orderBy("_day")
    same_day = Window.partitionBy("store_name", "slot", F.weekday("date")).orderBy("_day")
    known = F.when(F.col("actual").isNotNull(), F.struct("date", "day_type", "actual"))
    t = t.withColumn("_day", F.unix_date("date")).select(
        "store_name", "date", "day_type", "slot", "actual", "_last",
        F.collect_list(known).over(group.rangeBetween(-MEMORY, -1)).alias("_seen"),
        F.last("actual", True).over(group.rangeBetween(Window.unboundedPreceding, -1)).alias("_latest"),
        F.last("actual", True).over(same_day.rangeBetween(Window.unboundedPreceding, -1)).alias("naive"))

    def weight(day):
        alike = F.when(F.weekday(day["date"]) == F.weekday("date"), 1.0).when(day["day_type"] == F.col("day_type"), OTHER_DAY)
        return F.pow(F.lit(FADE), F.date_diff("date", day["date"])) * alike.otherwise(OTHER_TYPE)

    def total(values):
        return F.aggregate(values, F.lit(0.0), lambda a, b: a + b)

    mean = total(F.transform("_seen", lambda d: weight(d) * d["actual"])) / total(F.transform("_seen", weight))
    guess = F.when(F.size("_seen") > 0, mean).otherwise(F.col("_latest"))
    return t.filter(recent).select(
        "store_name", "date", "day_type", "slot", "actual", "naive",
        F.when(guess.isNotNull(), F.greatest(guess, F.lit(0.0))).alias("forecast"))
