"""The weekly report: sales, baskets, product health and anomalies for one week.

The report reads a window of 35 days (baseline weeks plus the current week). What several of its
tables need (daily cells, order profiles, product sums, staff) is computed once per call.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kassa.functions.periods import WeekPeriods
from kassa.operators import anomalies, basket, catalog, health, sales
from kassa.session import materialised
from kassa.sources.hierarchy import product_dimension
from kassa.sources.rota import unpivot_rota
from kassa.sources.tables import Tables

WEEK = "2026-03-23"
REPORT_KEYS = ("kind", "metric", "store", "payment_type", "category", "subcategory", "featured", "product_en", "display", "date", "gap_start")


def _window(spark: SparkSession, root: str, week_start) -> tuple:
    t = Tables(spark, root)
    p = WeekPeriods.of(week_start)
    return t, t.lines(*p.window), product_dimension(t.product_map)


def order_stats(spark: SparkSession, root: str, date_from="2026-03-23", date_to="2026-03-29") -> DataFrame:
    return sales.order_stats(Tables(spark, root).lines(date_from, date_to), date_from, date_to)


def executive_snapshot(spark: SparkSession, root: str, week_start=WEEK) -> DataFrame:
    _, lines, _ = _window(spark, root, week_start)
    return sales.executive_snapshot(lines, week_start)


def store_week_matrix(spark: SparkSession, root: str, week_start=WEEK) -> DataFrame:
    _, lines, _ = _window(spark, root, week_start)
    return sales.store_week_matrix(lines, week_start)


def store_callouts(spark: SparkSession, root: str, week_start=WEEK, k: int = 3) -> DataFrame:
    _, lines, _ = _window(spark, root, week_start)
    return sales.store_callouts(sales.store_week_matrix(lines, week_start), k)


def traffic_ticket_drivers(spark: SparkSession, root: str, week_start=WEEK) -> DataFrame:
    _, lines, _ = _window(spark, root, week_start)
    return sales.traffic_ticket_drivers(lines, week_start)


def weekday_weekend_split(spark: SparkSession, root: str, week_start=WEEK, weekend_from: int = 4) -> DataFrame:
    _, lines, _ = _window(spark, root, week_start)
    return sales.weekday_weekend_split(lines, week_start, weekend_from)


def channel_mix(spark: SparkSession, root: str, week_start=WEEK) -> DataFrame:
    _, lines, _ = _window(spark, root, week_start)
    return sales.channel_mix(lines, week_start)


def store_channel_mix(spark: SparkSession, root: str, week_start=WEEK) -> DataFrame:
    _, lines, _ = _window(spark, root, week_start)
    return sales.store_channel_mix(lines, week_start)


def store_basket(spark: SparkSession, root: str, week_start=WEEK) -> DataFrame:
    _, lines, _ = _window(spark, root, week_start)
    return basket.store_basket(lines, week_start)


def chain_basket(spark: SparkSession, root: str, week_start=WEEK) -> DataFrame:
    _, lines, _ = _window(spark, root, week_start)
    return basket.chain_basket(lines, week_start)


def order_profiles(spark: SparkSession, root: str, date_from="2026-03-23", date_to="2026-03-29") -> DataFrame:
    t = Tables(spark, root)
    return basket.order_profiles(t.lines(date_from, date_to), product_dimension(t.product_map), date_from, date_to)


def attach_rates(spark: SparkSession, root: str, date_from="2026-03-23", date_to="2026-03-29") -> DataFrame:
    return basket.attach_rates(order_profiles(spark, root, date_from, date_to))


def upsell_gap(spark: SparkSession, root: str, date_from="2026-03-23", date_to="2026-03-29",
               q: float = 0.75, min_orders: int = 30) -> DataFrame:
    return basket.upsell_gap(order_profiles(spark, root, date_from, date_to), q=q, min_orders=min_orders)


def attach_trend(spark: SparkSession, root: str, week_start=WEEK) -> DataFrame:
    _, lines, dim = _window(spark, root, week_start)
    return basket.attach_trend(lines, dim, week_start)


def addon_rate(spark: SparkSession, root: str, week_start=WEEK) -> DataFrame:
    _, lines, dim = _window(spark, root, week_start)
    return basket.addon_rate(lines, dim, week_start)


def _weekly_enriched(spark, root, week_start):
    t = Tables(spark, root)
    return catalog.enriched_lines_weekly(t.txn_lines, product_dimension(t.product_map), week_start)


def category_mix_weekly(spark: SparkSession, root: str, week_start=WEEK) -> DataFrame:
    return health.category_mix_weekly(_weekly_enriched(spark, root, week_start), week_start)


def subcategory_mix_weekly(spark: SparkSession, root: str, week_start=WEEK) -> DataFrame:
    return health.subcategory_mix_weekly(_weekly_enriched(spark, root, week_start), week_start)


def product_mix_weekly(spark: SparkSession, root: str, week_start=WEEK) -> DataFrame:
    return health.product_mix_weekly(_weekly_enriched(spark, root, week_start), week_start)


def menu_signals_weekly(spark: SparkSession, root: str, week_start=WEEK) -> DataFrame:
    mix = health.product_mix_weekly(_weekly_enriched(spark, root, week_start), week_start)
    return health.menu_signals_weekly(mix)


def store_week_scorecard(spark: SparkSession, root: str, week_start=WEEK) -> DataFrame:
    """One row per store of the matrix with its driver, basket, food attach and upsell gap."""
    _, lines, dim = _window(spark, root, week_start)
    return _scorecard(lines, dim, week_start)


def _scorecard(lines: DataFrame, dim: DataFrame, week_start, matrix: DataFrame | None = None,
               cur_profiles: DataFrame | None = None) -> DataFrame:
    p = WeekPeriods.of(week_start)
    matrix = sales.store_week_matrix(lines, week_start) if matrix is None else matrix
    matrix = matrix.select("store", "cur", "pct_pri", "status")
    drivers = sales.traffic_ticket_drivers(lines, week_start).select("store", "cur_orders", "driver")
    baskets = basket.store_basket(lines, week_start).select("store", "cur_basket")
    cur_profiles = basket.order_profiles(lines, dim, *p.cur) if cur_profiles is None else cur_profiles
    gaps = basket.upsell_gap(cur_profiles).select("store", "food_pct", "gap")
    return matrix.join(drivers, "store", "left").join(baskets, "store", "left").join(gaps, "store", "left").select(
        "store", "cur", "pct_pri", "status", "cur_orders", "driver", "cur_basket", "food_pct", "gap")


def weekly_tables(spark: SparkSession, root: str, week_start=WEEK) -> dict:
    """Every table of the weekly report, keyed by name.

    Aggregates that several tables share are computed once and stored for this call only.
    """
    t, lines, dim = _window(spark, root, week_start)
    return report_tables(lines, dim, unpivot_rota(t.rota_rows), t.store_aliases, week_start)


def report_tables(lines: DataFrame, dim: DataFrame, schedule: DataFrame, aliases: DataFrame, week_start,
                  daily: DataFrame | None = None) -> dict:
    """The report over given lines, product hierarchy and rota. Store revenue comes from the ``daily`` channel table, if given."""
    p = WeekPeriods.of(week_start)
    daily = sales.window_daily(lines, week_start) if daily is None else daily.filter(p.in_window(F.col("date")))
    daily = materialised(daily, "daily")
    enriched = catalog.enrich_weekly(lines.filter(p.in_two_weeks(F.col("date"))), dim).select(
        *catalog.WEEKLY_ENRICHED_COLUMNS)
    profiles = tuple(materialised(x, "profiles") for x in basket.weekly_profiles(lines, dim, week_start))
    mix = materialised(health.product_mix_weekly(enriched, week_start), "product-mix")
    matrix = materialised(sales.store_week_matrix(lines, week_start, daily), "store-matrix")
    staff_days = materialised(anomalies.week_staff(lines, schedule, aliases, week_start), "staff")
    found = tuple(materialised(x, "findings") for x in anomalies.raw_findings(lines, week_start))
    low_sales, cash_alerts, gaps, stockouts = (anomalies.with_staff(x, staff_days) for x in found)
    return {
        "executive_snapshot": sales.executive_snapshot(lines, week_start, daily),
        "store_week_matrix": matrix,
        "store_callouts": sales.store_callouts(matrix),
        "traffic_ticket_drivers": sales.traffic_ticket_drivers(lines, week_start),
        "weekday_weekend_split": sales.weekday_weekend_split(lines, week_start, daily=daily),
        "channel_mix": sales.channel_mix(lines, week_start, daily),
        "store_channel_mix": sales.store_channel_mix(lines, week_start, daily),
        "store_basket": basket.store_basket(lines, week_start),
        "chain_basket": basket.chain_basket(lines, week_start),
        "attach_trend": basket.attach_trend(lines, dim, week_start, profiles=profiles),
        "addon_rate": basket.addon_rate(lines, dim, week_start, profiles=profiles),
        "category_mix_weekly": health.category_mix_weekly(enriched, week_start),
        "subcategory_mix_weekly": health.subcategory_mix_weekly(enriched, week_start),
        "product_mix_weekly": mix,
        "menu_signals_weekly": health.menu_signals_weekly(mix),
        "store_week_scorecard": _scorecard(lines, dim, week_start, matrix, profiles[0]),
        "low_sales_days": low_sales,
        "cash_baseline": anomalies.cash_baseline(lines, week_start),
        "cash_ratio_alerts": cash_alerts,
        "sales_gaps": gaps,
        "stockout_gaps": stockouts,
        "anomaly_findings_with_staff": anomalies.findings_list(found, staff_days),
    }


def as_fields(tables: dict) -> DataFrame:
    """All tables of a report in one frame, a row for each field: (section, row_key, field, number, text).

    ``section`` is the table and ``row_key`` joins the columns that tell its rows apart. Numbers stand in ``number``, all else in ``text``.
    """
    out = None
    for name, df in tables.items():
        keys = [c for c in REPORT_KEYS if c in df.columns]
        fields = [F.struct(
            F.lit(f.name).alias("field"),
            (F.col(f.name) if isinstance(f.dataType, T.NumericType) else F.lit(None)).cast("double").alias("number"),
            (F.lit(None) if isinstance(f.dataType, T.NumericType) else F.col(f.name)).cast("string").alias("text"),
        ) for f in df.schema.fields if f.name not in keys]
        key = F.concat_ws(" | ", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in keys])
        part = df.select(F.lit(name).alias("section"), key.alias("row_key"), F.inline(F.array(*fields)))
        out = part if out is None else out.unionByName(part)
    return out


def weekly_report(spark: SparkSession, root: str, week_start=WEEK) -> DataFrame:
    """The weekly report as one frame of (section, row_key, field, number, text)."""
    return as_fields(weekly_tables(spark, root, week_start))


def store_hourly_profile(spark: SparkSession, root: str, week_start=WEEK) -> DataFrame:
    """When each store is busy, for setting shift lengths and cooking slots."""
    return sales.store_hourly_profile(Tables(spark, root).txn_lines, week_start)
