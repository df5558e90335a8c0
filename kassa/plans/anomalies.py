"""Anomaly findings of a week, each with the staff on duty."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from kassa.functions.periods import WeekPeriods, as_date
from kassa.operators import anomalies, anomaly_history, returns, trading_hours
from kassa.sources.rota import unpivot_rota
from kassa.sources.tables import Tables

WEEK = "2026-03-23"


def _inputs(spark, root, week_start):
    t = Tables(spark, root)
    return t.lines(*WeekPeriods.of(week_start).window), t.rota_rows, t.store_aliases


def low_sales_days(spark: SparkSession, root: str, week_start=WEEK, pct: float = 0.5,
                   min_revenue: float = 500.0) -> DataFrame:
    return anomalies.low_sales_days(*_inputs(spark, root, week_start), week_start, pct=pct, min_revenue=min_revenue)


def cash_baseline(spark: SparkSession, root: str, week_start=WEEK) -> DataFrame:
    lines, _, _ = _inputs(spark, root, week_start)
    return anomalies.cash_baseline(lines, week_start)


def cash_ratio_alerts(spark: SparkSession, root: str, week_start=WEEK, drop: float = 0.30,
                      min_revenue: float = 500.0) -> DataFrame:
    return anomalies.cash_ratio_alerts(*_inputs(spark, root, week_start), week_start, drop=drop,
                                       min_revenue=min_revenue)


def sales_gaps(spark: SparkSession, root: str, week_start=WEEK, minutes: int = 60) -> DataFrame:
    return anomalies.sales_gaps(*_inputs(spark, root, week_start), week_start, minutes=minutes)


def stockout_gaps(spark: SparkSession, root: str, week_start=WEEK, minutes: int = 60,
                  min_revenue: float = 1000.0) -> DataFrame:
    return anomalies.stockout_gaps(*_inputs(spark, root, week_start), week_start, minutes=minutes,
                                   min_revenue=min_revenue)


def anomaly_findings_with_staff(spark: SparkSession, root: str, week_start=WEEK) -> DataFrame:
    """Every finding of the week with its staff."""
    lines, rows, aliases = _inputs(spark, root, week_start)
    return anomalies.anomaly_findings(lines, rows, aliases, week_start)


def modifier_gaps(spark: SparkSession, root: str, date_from="2026-03-16", date_to="2026-03-29",
                  minutes: int = 60) -> DataFrame:
    return anomalies.modifier_gaps(Tables(spark, root).lines(date_from, date_to), date_from, date_to, minutes=minutes)


def gap_summary(spark: SparkSession, root: str, date_from="2026-03-16", date_to="2026-03-29") -> DataFrame:
    return anomalies.gap_summary(modifier_gaps(spark, root, date_from, date_to))


def staff_anomaly_history(spark: SparkSession, root: str, first_week="2025-09-29", last_week=WEEK) -> DataFrame:
    """On whose days anomalies pile up, against the chain's rate: a lead for loss prevention, not a proof."""
    t = Tables(spark, root)
    lines = t.lines(as_date(first_week) - dt.timedelta(weeks=anomaly_history.BASE_WEEKS), as_date(last_week) + dt.timedelta(days=6))
    return anomaly_history.staff_history(lines, unpivot_rota(t.rota_rows), t.store_aliases, first_week, last_week)


def return_audit(spark: SparkSession, root: str) -> DataFrame:
    """Refunds without a sale, or above it, are a sign of till fraud."""
    t = Tables(spark, root)
    return returns.return_audit(t.txn_lines, unpivot_rota(t.rota_rows), t.store_aliases)


def trading_hours_check(spark: SparkSession, root: str, week_start=WEEK, minutes: int = 60) -> DataFrame:
    """Store-days of the week that opened late, closed early or stayed closed."""
    t = Tables(spark, root)
    return trading_hours.trading_hours_check(t.txn_lines, unpivot_rota(t.rota_rows), t.store_aliases, week_start, minutes)
