"""The demand forecast beats last week's value and never sees its own day or later ones."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from kassa.operators.forecast import demand_forecast
from kassa.plans.studies import slot_demand
from tests.conftest import DATA_DIR


def test_forecast_on_unseen_days(spark):
    demand = slot_demand(spark, os.path.join(DATA_DIR, "sf0.01")).cache()
    last = demand.agg(F.max("date")).first()[0]
    rows = {(r.store_name, r.date, r.slot): r for r in demand_forecast(demand).collect()}
    tested = [r for r in rows.values() if None not in (r.actual, r.naive, r.forecast)]
    assert len(tested) >= 200
    assert sum(abs(r.actual - r.forecast) for r in tested) <= 0.9 * sum(abs(r.actual - r.naive) for r in tested)
    assert {r.date for r in rows.values() if r.actual is None} == {last + dt.timedelta(days=k) for k in range(1, 8)}
    assert all(r.forecast is None or r.forecast >= 0 for r in rows.values())

    cut = last - dt.timedelta(days=10)
    changed = demand.withColumn("actual", F.when(F.col("date") >= F.lit(cut), 1000.0).otherwise(F.col("actual")))
    for r in demand_forecast(changed).collect():
        if r.date <= cut:
            assert r.forecast == rows[r.store_name, r.date, r.slot].forecast
    demand.unpersist()


def test_old_history_and_none(spark):
    schema = "store_name string, date date, day_type string, slot string, actual double"
    day = dt.date(2026, 3, 2)
    rows = [("A", day, "Weekday", "x", -3.0), ("A", day + dt.timedelta(days=100), "Weekday", "x", 5.0), ("B", day + dt.timedelta(days=100), "Weekday", "x", 2.0)]
    got = {(r.store_name, r.date): r for r in demand_forecast(spark.createDataFrame(rows, schema)).collect()}
    assert got["A", day + dt.timedelta(days=100)].forecast == 0.0
    assert got["B", day + dt.timedelta(days=100)].forecast is None and got["B", day + dt.timedelta(days=101)].forecast == 2.0
    assert len(got) == 2 + 14
    assert demand_forecast(spark.createDataFrame([], schema)).collect() == []
