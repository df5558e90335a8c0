"""Studies: terminals, coffee add-on habits, modifier stock-out gaps and batch planning.

Jobs with side outputs write them into a fresh folder under the session's checkpoint root
(or a folder the caller names) and return their main table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassa.functions.periods import date_range_filter
from kassa.operators import anomalies, basket, basket_summaries, forecast, pairs, planning, terminals
from kassa.session import materialised, new_run_folder
from kassa.sources.hierarchy import product_dimension
from kassa.sources.sinks import export_csv, replace_date_range, replace_dates
from kassa.sources.tables import Tables


def terminal_inventory(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return terminals.terminal_inventory(t.txn_lines, t.terminals)


def resolved_daily_sales(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return terminals.resolved_daily_sales(t.txn_lines, t.terminals)


def terminal_exploration(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Terminal inventory with a mapped flag; resolved daily sales written as a side output."""
    t = Tables(spark, root)
    out_dir = out_dir or new_run_folder(spark, "terminals")
    terminals.resolved_daily_sales(t.txn_lines, t.terminals).write.parquet(f"{out_dir}/resolved_daily_sales")
    return terminals.terminal_exploration(t.txn_lines, t.terminals)


def coffee_without_topping(spark: SparkSession, root: str, subcategory: str = "Coffee", since="2025-10-01",
                           exclude_stores=()) -> DataFrame:
    t = Tables(spark, root)
    return basket.coffee_without_topping(t.lines(since), product_dimension(t.product_map), subcategory, since,
                                         exclude_stores)


def coffee_without_topping_monthly(spark: SparkSession, root: str, subcategory: str = "Coffee",
                                   since="2025-10-01", exclude_stores=()) -> DataFrame:
    t = Tables(spark, root)
    return basket.coffee_without_topping_monthly(t.lines(since), product_dimension(t.product_map), subcategory,
                                                 since, exclude_stores)


def coffee_topping_study(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Coffee orders without toppings per store; the monthly breakdown is written as a side output."""
    out_dir = out_dir or new_run_folder(spark, "coffee")
    coffee_without_topping_monthly(spark, root).write.parquet(f"{out_dir}/monthly")
    return coffee_without_topping(spark, root)


def modifier_gap_study(spark: SparkSession, root: str, date_from="2026-03-16", date_to="2026-03-29",
                       out_dir: str | None = None) -> DataFrame:
    """Modifier gaps with matched names and a per-store summary; the gap list is written as CSV."""
    lines = Tables(spark, root).lines(date_from, date_to)
    gaps = anomalies.modifier_gaps(lines, date_from, date_to)
    ordered = gaps.orderBy("store", "date", F.col("gap_minutes").desc(), "gap_start")
    out_dir = out_dir or new_run_folder(spark, "modifier-gaps")
    export_csv(ordered, f"{out_dir}/gaps_csv")
    anomalies.gap_summary(gaps).write.parquet(f"{out_dir}/summary")
    anomalies.modifier_names(lines, date_from, date_to).write.parquet(f"{out_dir}/matched_names")
    return ordered


def slot_demand(spark: SparkSession, root: str, keyword: str = "тапиок") -> DataFrame:
    return planning.slot_demand(Tables(spark, root).txn_lines, keyword)


def batch_recommendations(spark: SparkSession, root: str, days: int = 90) -> DataFrame:
    return planning.batch_recommendations(slot_demand(spark, root), days)


def batch_backtest(spark: SparkSession, root: str, days: int = 90) -> DataFrame:
    return planning.batch_backtest(slot_demand(spark, root), days=days)


def batch_plan(spark: SparkSession, root: str) -> DataFrame:
    """The plan grid. The daily demand, a small table, is summed up from all history once."""
    demand = materialised(slot_demand(spark, root), "slot-demand")
    wide = planning.recommendations_wide(demand)
    recs = planning.batch_recommendations(demand, wide=wide)
    return planning.batch_plan(demand, recs, planning.batch_backtest(demand, wide))


def cooking_plan(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The planning study end to end; the plan grid is written for the planning page."""
    demand = materialised(slot_demand(spark, root), "slot-demand")
    wide = planning.recommendations_wide(demand)
    plan = planning.batch_plan(demand, planning.batch_recommendations(demand, wide=wide),
                               planning.batch_backtest(demand, wide))
    out_dir = out_dir or new_run_folder(spark, "cooking-plan")
    plan.write.parquet(f"{out_dir}/plan")
    return spark.read.parquet(f"{out_dir}/plan")


def approx_weekly_orders(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    return planning.approx_weekly_orders(Tables(spark, root).txn_lines, rsd)


def approx_slot_percentiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    return planning.approx_slot_percentiles(slot_demand(spark, root), accuracy)


def product_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Products bought together over all history, for combo offers."""
    return pairs.product_pairs(Tables(spark, root).txn_lines)


def demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Ingredient demand of the coming week, next to a test on the last four weeks."""
    return forecast.demand_forecast(materialised(slot_demand(spark, root), "slot-demand"))


def refresh_basket_summaries(spark: SparkSession, lines: DataFrame, table: str, date_from, date_to) -> None:
    """Renew the stored summaries of some dates from the lines of those dates."""
    batch = basket_summaries.basket_summaries(lines.filter(date_range_filter(F.col("date"), date_from, date_to)))
    replace_date_range(spark, batch, table, date_from, date_to)


def stored_trailing_basket(spark: SparkSession, table: str, days: int = 28) -> DataFrame:
    """Average baskets from the stored summaries alone."""
    return basket_summaries.trailing_basket(spark.read.schema(basket_summaries.SUMMARIES).parquet(table), days)


def trailing_basket(spark: SparkSession, root: str, table: str | None = None, days: int = 28) -> DataFrame:
    """Store a summary of every store and day in ``table`` (by default a fresh folder), then answer from those."""
    table = table or f"{new_run_folder(spark, 'baskets')}/summaries"
    replace_dates(basket_summaries.basket_summaries(Tables(spark, root).txn_lines), table)
    return stored_trailing_basket(spark, table, days)
