"""Approximate queries against exact counts and ranks computed in pandas."""

from __future__ import annotations

import numpy as np
import pandas as pd

from kassa.plans import studies
from kassa.sources.tables import Tables


def test_weekly_order_estimates_are_within_tolerance(spark, sf_dir):
    lines = Tables(spark, sf_dir).txn_lines.toPandas()
    kept = lines[~lines.online & (lines.transaction_type != "Non-Fiscal") & ~lines.is_return & lines.order_number.notna()]
    week = pd.to_datetime(kept.date) - pd.to_timedelta(pd.to_datetime(kept.date).dt.weekday, unit="D")
    exact = kept.assign(week_start=week.dt.date).groupby(["store_name", "week_start"]).order_number.nunique()
    est = studies.approx_weekly_orders(spark, sf_dir).toPandas().set_index(["store_name", "week_start"]).orders_est
    assert set(est.index) == set(exact.index)
    rel = (est.reindex(exact.index) - exact).abs() / exact
    assert (rel <= 0.05).mean() >= 0.95


def test_slot_percentiles_are_group_values_of_nearly_the_right_rank(spark, sf_dir):
    demand = studies.slot_demand(spark, sf_dir).toPandas()
    approx = studies.approx_slot_percentiles(spark, sf_dir).toPandas()
    groups = demand.groupby(["store_name", "slot", "day_type"]).actual
    assert len(approx) == groups.ngroups
    for _, row in approx.iterrows():
        values = np.sort(groups.get_group((row.store_name, row.slot, row.day_type)).to_numpy())
        n = len(values)
        assert row.n_days == n
        for q, got in ((0.5, row.p50), (0.9, row.p90), (0.95, row.p95)):
            assert got in values
            lo = np.searchsorted(values, got, side="left") + 1
            hi = np.searchsorted(values, got, side="right")
            tol = max(1.0, 0.01 * n)
            assert lo - tol <= q * n <= hi + tol
