"""Findings of many weeks at once against the weekly ones, and how they add up by employee. Names and rows are made up."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from kassa.operators import anomalies
from kassa.operators.anomaly_history import flagged_days, staff_history
from kassa.sources.tables import Tables
from tests.conftest import DATA_DIR
from tests.helpers import line, lines_df


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_each_week_equals_the_weekly_findings(spark, tables):
    t = Tables(spark, os.path.join(DATA_DIR, tables))
    weeks = [dt.date(2025, 9, 1) + dt.timedelta(weeks=k) for k in range(4)]  # from the first stored day, without a baseline
    want = set()
    for week in weeks:
        for kind, found in zip(("low_sales", "cash_drop", "sales_gap", "stockout"), anomalies.raw_findings(t.txn_lines, week)):
            want |= {(kind, r.store, r.date) for r in found.select("store", "date").collect()}
    got = [tuple(r) for r in flagged_days(t.txn_lines, weeks[0], weeks[-1]).collect()]
    assert len(got) == len(set(got)) and set(got) == want
    assert {kind for kind, _, _ in want} >= {"low_sales", "sales_gap"}


def test_staff_history(spark):
    week = dt.date(2026, 3, 23)
    days = [week + dt.timedelta(days=k) for k in range(-28, 7)]
    # one sale of 1,000 an hour after another each day; the last Tuesday takes 600 in all, the last Friday has a gap at noon
    sales = [line(f"{d} {hour}:00:00", store=" Центр ", order=hour, revenue=300.0 if d == days[-6] else 1000.0)
             for d in days for hour in ((10, 11, 14) if d == days[-3] else (10,))]
    sales += [line(f"{days[-6]} 10:30:00", store=" Центр ", order=11, revenue=100.0, ttype="Cash")]
    rota = [(d, "центр", shift, name, k, d, 1, k) for d, shift, name, k in (
        (days[-7], "Утро", "Анна", 1), (days[-6], "Утро", " Анна", 1), (days[-6], "Вечер", "Анна ", 2), (days[-6], "Вечер", "-", 3),
        (days[-3], "Утро", "Борис", 1), (days[-1], "Утро", " - ", 1))]
    schedule = spark.createDataFrame(rota, "date date, store string, shift string, employee string, ordinal int, snapshot_date date, sheet_id int, row_no int")
    aliases = spark.createDataFrame([], "alias string, store string, kind string")
    got = {r.employee: r.asDict() for r in staff_history(lines_df(spark, sales), schedule, aliases, week, week).collect()}
    assert set(got) == {"Анна", "Борис"}
    anna, boris = got["Анна"], got["Борис"]
    assert (anna["days"], anna["flagged_days"], anna["low_sales"], anna["sales_gap"], anna["flagged_pct"]) == (2, 0, 0, 0, 0.0)
    assert (boris["days"], boris["flagged_days"], boris["low_sales"], boris["sales_gap"], boris["flagged_pct"]) == (1, 1, 0, 1, 100.0)
    assert anna["chain_pct"] == boris["chain_pct"] == pytest.approx(100 / 3)
