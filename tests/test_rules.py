"""Label rules at their boundaries."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from kassa.functions.rules import day_pattern, traffic_driver, trend_status


def _label(spark, expr, rows, cols):
    df = spark.createDataFrame(rows, cols)
    return [r[0] for r in df.select(expr).collect()]


def test_trend_labels(spark):
    # (current, prior, weekly baseline) in roubles
    rows = [(7400.0, 6100.0, 5900.0), (5300.0, 3600.0, 6400.0), (4100.0, 5000.0, 5600.0),
            (6060.0, 6000.0, 5950.0)]
    got = _label(spark, trend_status(F.col("c"), F.col("p"), F.col("b")), rows, "c double, p double, b double")
    assert got == ["Breakout", "Rebound", "Underperforming", "Core"]


@pytest.mark.parametrize("cur,pri,base,label", [
    (999.0, 0.0, 500.0, "Inactive"),
    (None, 0.0, 500.0, "Inactive"),
    (5000.0, 4000.0, 0.0, "New / Baseline"),
    (5000.0, 0.0, 4000.0, "Breakout"),
    (4400.0, 5000.0, 5000.0, "Underperforming"),
    (4400.0, 4000.0, 5000.0, "Rebound"),
    (4400.0, 4300.0, 5000.0, "Action Needed"),
    (5200.0, 5300.0, 5000.0, "Normalizing"),
    (5100.0, 5100.0, 5000.0, "Core"),
    (4900.0, 4000.0, 5000.0, "Core"),
])
def test_trend_branches(spark, cur, pri, base, label):
    got = _label(spark, trend_status(F.col("c"), F.col("p"), F.col("b")), [(cur, pri, base)], "c double, p double, b double")
    assert got == [label]


@pytest.mark.parametrize("o,t,label", [
    (0.06, 0.04, "Traffic & Ticket"), (0.02, 0.01, "Traffic"), (0.01, 0.02, "Ticket"),
    (-0.06, -0.06, "Traffic & Ticket Slump"), (0.0, 0.0, "Traffic Slump"), (-0.02, -0.03, "Ticket Drop"),
])
def test_driver_branches(spark, o, t, label):
    assert _label(spark, traffic_driver(F.col("o"), F.col("t")), [(o, t)], "o double, t double") == [label]


@pytest.mark.parametrize("d,e,label", [
    (0.06, 0.06, "Full Growth"), (0.04, -0.06, "Weekend Drag"), (-0.06, 0.04, "Weekday Weakness"),
    (-0.06, -0.06, "Full Slump"), (0.0, 0.0, "Balanced"),
])
def test_day_pattern_branches(spark, d, e, label):
    assert _label(spark, day_pattern(F.col("d"), F.col("e")), [(d, e)], "d double, e double") == [label]
