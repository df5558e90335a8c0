"""The monthly product health report: summary, mixes, product table and menu signals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kassa.functions.periods import MonthPeriods
from kassa.operators import catalog, health
from kassa.plans.weekly import as_fields
from kassa.session import materialised
from kassa.settings import MonthlySignalThresholds
from kassa.sources.hierarchy import product_dimension
from kassa.sources.tables import Tables

MONTH = "2026-02"


def _inputs(spark, root, month):
    t = Tables(spark, root)
    m = MonthPeriods.of(month)
    lines = t.lines(m.pri[0], m.cur[1])
    enriched = catalog.enrich_monthly(lines, product_dimension(t.product_map)).select(
        *catalog.MONTHLY_ENRICHED_COLUMNS)
    return lines, enriched


def month_summary(spark: SparkSession, root: str, month=MONTH) -> DataFrame:
    lines, enriched = _inputs(spark, root, month)
    return health.month_summary(enriched, lines, month)


def category_mix_monthly(spark: SparkSession, root: str, month=MONTH) -> DataFrame:
    _, enriched = _inputs(spark, root, month)
    return health.category_mix_monthly(enriched, month)


def subcategory_mix_monthly(spark: SparkSession, root: str, month=MONTH) -> DataFrame:
    _, enriched = _inputs(spark, root, month)
    return health.subcategory_mix_monthly(enriched, month)


def product_performance_monthly(spark: SparkSession, root: str, month=MONTH) -> DataFrame:
    lines, enriched = _inputs(spark, root, month)
    return health.product_performance_monthly(enriched, lines, month)


def promote_candidates(spark: SparkSession, root: str, month=MONTH,
                       t: MonthlySignalThresholds = MonthlySignalThresholds()) -> DataFrame:
    return health.promote_candidates(product_performance_monthly(spark, root, month), t)


def demote_candidates(spark: SparkSession, root: str, month=MONTH,
                      t: MonthlySignalThresholds = MonthlySignalThresholds()) -> DataFrame:
    return health.demote_candidates(product_performance_monthly(spark, root, month), t)


def cut_candidates(spark: SparkSession, root: str, month=MONTH,
                   t: MonthlySignalThresholds = MonthlySignalThresholds()) -> DataFrame:
    return health.cut_candidates(product_performance_monthly(spark, root, month), t)


def monthly_tables(spark: SparkSession, root: str, month=MONTH,
                   t: MonthlySignalThresholds = MonthlySignalThresholds()) -> dict:
    """Every table of the monthly report. The product table is computed once for itself and the signals."""
    lines, enriched = _inputs(spark, root, month)
    perf = materialised(health.product_performance_monthly(enriched, lines, month), "monthly-products")
    return {
        "month_summary": health.month_summary(enriched, lines, month),
        "category_mix_monthly": health.category_mix_monthly(enriched, month),
        "subcategory_mix_monthly": health.subcategory_mix_monthly(enriched, month),
        "product_performance_monthly": perf,
        "promote_candidates": health.promote_candidates(perf, t),
        "demote_candidates": health.demote_candidates(perf, t),
        "cut_candidates": health.cut_candidates(perf, t),
    }


def monthly_report(spark: SparkSession, root: str, month=MONTH) -> DataFrame:
    """The monthly report as one frame of (section, row_key, field, number, text)."""
    return as_fields(monthly_tables(spark, root, month))
