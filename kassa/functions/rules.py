"""Label rules: trend status, traffic/ticket driver, weekday/weekend pattern, menu signals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kassa.settings import TrendThresholds


def trend_status(cur: Column, pri: Column, base: Column, t: TrendThresholds = TrendThresholds()) -> Column:
    """First match wins over growth w (against prior) and v (against baseline)."""
    w = F.when(pri > 0, cur / pri - 1.0).otherwise(F.lit(0.0))
    v = cur / base - 1.0
    return (
        F.when(cur.isNull() | (cur < t.min_revenue), "Inactive")
        .when(base.isNull() | (base <= 0), "New / Baseline")
        .when((v >= t.breakout) & (w >= 0), "Breakout")
        .when((w >= t.rebound) & (v < -t.breakout), "Rebound")
        .when((v <= t.under) & (w <= 0), "Underperforming")
        .when(v <= t.action, "Action Needed")
        .when((w < 0) & (v >= t.normalizing), "Normalizing")
        .when(F.abs(v) <= t.core, "Core")
        .when(v > 0, "Solid")
        .otherwise("Stable")
    )


def traffic_driver(o: Column, t: Column) -> Column:
    return (
        F.when((o > 0.05) & (t > 0.03), "Traffic & Ticket")
        .when((o >= t) & (o > 0), "Traffic")
        .when((t > o) & (t > 0), "Ticket")
        .when((o < -0.05) & (t < -0.05), "Traffic & Ticket Slump")
        .when(o <= t, "Traffic Slump")
        .otherwise("Ticket Drop")
    )


def day_pattern(d: Column, e: Column) -> Column:
    return (
        F.when((d > 0.05) & (e > 0.05), "Full Growth")
        .when((d > 0.03) & (e < -0.05), "Weekend Drag")
        .when((d < -0.05) & (e > 0.03), "Weekday Weakness")
        .when((d < -0.05) & (e < -0.05), "Full Slump")
        .otherwise("Balanced")
    )
