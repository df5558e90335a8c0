"""Batch planning for a prepared ingredient: demand per cooking slot, recommended batch sizes
under five demand standards, a backtest of each standard, and the full plan grid.

Every group is (store, slot, day type), so percentiles are computed per group with Spark's
exact ``percentile`` over at most one value per day of the window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kassa.functions import text
from kassa.functions.money import exact, trunc_long
from kassa.settings import PlanningSettings

DEFAULTS = PlanningSettings()
GROUP = ["store_name", "slot", "day_type"]


def cooking_slot(ts: Column, slots=DEFAULTS.slots) -> Column:
    """[2, 16) -> first slot, [16, 20) -> second, otherwise (evening and after midnight) -> third."""
    h = F.hour(ts) + F.minute(ts) / 60.0
    return F.when((h >= 2) & (h < 16), slots[0]).when((h >= 16) & (h < 20), slots[1]).otherwise(slots[2])


def slot_demand(lines: DataFrame, keyword: str = DEFAULTS.keyword, weekend_from: int = 5) -> DataFrame:
    """Net demand per (store, date, day type, slot); returns count negative; non-fiscal lines dropped."""
    kept = lines.filter(text.contains_ignore_case(F.col("product"), keyword)
                        & (F.col("transaction_type") != "Non-Fiscal"))
    net = F.when(F.col("is_return"), -F.abs(F.col("qty"))).otherwise(F.abs(F.col("qty")))
    day_type = F.when(F.weekday("date") >= weekend_from, "Weekend").otherwise("Weekday")
    return kept.groupBy("store_name", "date", day_type.alias("day_type"), cooking_slot(F.col("datetime")).alias("slot")).agg(
        F.sum(exact(net)).cast("double").alias("actual")).select("store_name", "date", "day_type", "slot", "actual")


def _stat(col: Column) -> Column:
    return F.ceil(F.round(col, 9)).cast("bigint")


def recommendations_wide(demand: DataFrame, days: int = DEFAULTS.days) -> DataFrame:
    """One row per group of the recent window with the five recommended sizes as columns."""
    last = demand.agg(F.max("date").alias("_last"))
    recent = demand.crossJoin(last).filter(F.col("date") >= F.date_sub(F.col("_last"), days))
    a = F.col("actual")
    pct = F.percentile(a, F.array(F.lit(0.75), F.lit(0.90), F.lit(0.95)))
    g = recent.groupBy(*GROUP).agg(F.avg(a).alias("_avg"), pct.alias("_p"), F.max(a).alias("_max"))
    return g.select(*GROUP, _stat(F.col("_avg")).alias("avg"), _stat(F.col("_p")[0]).alias("p75"),
                    _stat(F.col("_p")[1]).alias("p90"), _stat(F.col("_p")[2]).alias("p95"),
                    _stat(F.col("_max")).alias("max"))


def _long(wide: DataFrame, keys, per_standard: dict, standards=DEFAULTS.standards) -> DataFrame:
    """Wide columns '<standard>_<field>' -> one row per standard."""
    rows = F.explode(F.array(*[
        F.struct(F.lit(s).alias("standard"), *[F.col(f"{s}{suffix}").alias(name) for name, suffix in per_standard.items()])
        for s in standards]))
    return wide.select(*keys, rows.alias("_r")).select(*keys, "_r.*")


def batch_recommendations(demand: DataFrame, days: int = DEFAULTS.days, wide: DataFrame | None = None) -> DataFrame:
    """One row per group and standard; pass ``wide`` to reuse already computed recommendations."""
    wide = recommendations_wide(demand, days) if wide is None else wide
    return _long(wide, GROUP, {"recommended": ""})


def batch_backtest(demand: DataFrame, wide: DataFrame | None = None, days: int = DEFAULTS.days,
                   standards=DEFAULTS.standards) -> DataFrame:
    """Each standard against every day of its group's whole history, training days included."""
    wide = recommendations_wide(demand, days) if wide is None else wide
    joined = demand.join(wide, GROUP)
    a = F.col("actual")
    aggs = [F.count(F.lit(1)).alias("total_days")]
    for s in standards:
        rec = F.col(s).cast("double")
        short = F.greatest(F.lit(0.0), a - rec)
        aggs += [
            F.first(F.col(s)).alias(f"{s}_rec"),
            F.count_if(a > rec).alias(f"{s}_under"),
            F.avg(F.when(short > 0, short)).alias(f"{s}_avg_short"),
            F.max(short).alias(f"{s}_max_short"),
        ]
    g = joined.groupBy(*GROUP).agg(*aggs)
    long = _long(g, GROUP + ["total_days"], {
        "recommended": "_rec", "days_under": "_under", "avg_short": "_avg_short", "max_short": "_max_short"},
        standards)
    return long.select(
        *GROUP, "standard", F.col("recommended").cast("bigint").alias("recommended"), "total_days",
        F.col("days_under").cast("bigint").alias("days_under"),
        F.bround(F.col("days_under") / F.col("total_days") * 100.0, 1).alias("pct_under"),
        F.coalesce(F.ceil(F.round(F.col("avg_short"), 9)), F.lit(0)).cast("bigint").alias("avg_shortfall"),
        trunc_long(F.col("max_short")).alias("max_shortfall"))


def batch_plan(demand: DataFrame, recs: DataFrame, backtest: DataFrame, s: PlanningSettings = DEFAULTS) -> DataFrame:
    """Full grid per store of slots x day types x standards, with portions, grams and shortage severity."""
    combos = F.array(*[
        F.struct(F.lit(slot).alias("slot"), F.lit(dt).alias("day_type"), F.lit(std).alias("standard"))
        for slot in s.slots for dt in s.day_types for std in s.standards])
    grid = demand.select("store_name").distinct().select("store_name", F.explode(combos).alias("_c")).select(
        "store_name", "_c.*")
    keys = GROUP + ["standard"]
    out = grid.join(recs.select(*keys, "recommended"), keys, "left").join(
        backtest.select(*keys, "total_days", "days_under", "pct_under", "avg_shortfall", "max_shortfall"), keys, "left")
    portions = F.coalesce(F.col("recommended"), F.lit(0)).cast("bigint")
    grams = F.when(portions > 0, F.round(portions * F.lit(s.grams_per_portion), 0).cast("bigint"))
    pu = F.col("pct_under")
    sev = None
    for limit, label in s.severity:
        cond = (pu >= limit) if limit > 0 else (pu > limit)
        sev = F.when(cond, label) if sev is None else sev.when(cond, label)
    severity = F.coalesce(sev.otherwise(""), F.lit(""))
    return out.select(*keys, portions.alias("portions"), grams.alias("grams"), "total_days", "days_under",
                      "pct_under", "avg_shortfall", "max_shortfall", severity.alias("severity"))


def approx_weekly_orders(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct in-store sale orders per store and ISO week."""
    kept = lines.filter(~F.col("online") & (F.col("transaction_type") != "Non-Fiscal") & ~F.col("is_return")
                        & F.col("order_number").isNotNull())
    return kept.groupBy("store_name", F.date_trunc("week", F.col("date")).cast("date").alias("week_start")).agg(
        F.approx_count_distinct("order_number", rsd).cast("bigint").alias("orders_est"))


def approx_slot_percentiles(demand: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Greenwald-Khanna style approximate percentiles per group over all history."""
    q = F.percentile_approx("actual", [0.5, 0.9, 0.95], accuracy)
    g = demand.groupBy(*GROUP).agg(F.count(F.lit(1)).alias("n_days"), q.alias("_q"))
    return g.select(*GROUP, "n_days", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p95"))
