"""Derived tables recomputed in pandas from the tables they are built on."""

from __future__ import annotations

import math

import numpy as np
import pytest

from kassa.plans import anomalies, monthly, weekly
from tests.conftest import assert_same_rows


@pytest.fixture(scope="module")
def week_tables(spark, sf_dir):
    return {k: v.toPandas() for k, v in weekly.weekly_tables(spark, sf_dir, "2026-03-23").items()}


@pytest.mark.parametrize("name", ["executive_snapshot", "store_week_matrix", "store_callouts", "traffic_ticket_drivers",
                                  "weekday_weekend_split", "channel_mix", "store_channel_mix", "store_basket",
                                  "chain_basket", "attach_trend", "addon_rate", "category_mix_weekly",
                                  "subcategory_mix_weekly", "product_mix_weekly", "menu_signals_weekly",
                                  "store_week_scorecard", "anomaly_findings_with_staff", "low_sales_days",
                                  "cash_baseline", "cash_ratio_alerts", "sales_gaps", "stockout_gaps"])
def test_report_tables_equal_the_standalone_jobs(spark, sf_dir, week_tables, name):
    standalone = getattr(weekly, name, None) or getattr(anomalies, name)
    assert_same_rows(week_tables[name], standalone(spark, sf_dir).toPandas())


def test_attach_trend_against_weekly_rates(spark, sf_dir, week_tables):
    cur = weekly.attach_rates(spark, sf_dir, "2026-03-23", "2026-03-29").toPandas().set_index("store")
    pri = weekly.attach_rates(spark, sf_dir, "2026-03-16", "2026-03-22").toPandas().set_index("store")
    gaps = weekly.upsell_gap(spark, sf_dir).toPandas().set_index("store")
    t = week_tables["attach_trend"].set_index("store")
    assert set(t.index) == set(cur.index)
    for store, row in t.iterrows():
        assert math.isclose(row.food_pct, cur.loc[store, "food_pct"])
        want_pri = pri.loc[store, "food_pct"] if store in pri.index else 0.0
        assert math.isclose(row.pri_food_pct, want_pri)
        assert math.isclose(row.gap, gaps.loc[store, "gap"], abs_tol=1e-9)
        assert row.top_tier == (row.gap <= 500)
    assert math.isclose(t.network_gap.iloc[0], t.gap.sum())


def test_upsell_benchmark_is_linear_upper_quartile(spark, sf_dir):
    rates = weekly.attach_rates(spark, sf_dir).toPandas()
    gaps = weekly.upsell_gap(spark, sf_dir).toPandas()
    eligible = rates[rates.drink_orders >= 30].food_pct
    bench = float(np.percentile(eligible, 75)) if len(eligible) >= 2 else rates.food_pct.max()
    assert np.allclose(gaps.benchmark, bench)
    prof = weekly.order_profiles(spark, sf_dir).toPandas()
    price = prof.food_rev.sum() / prof.food_qty.sum() if prof.food_qty.sum() else 180.0
    assert np.allclose(gaps.price, price)


def test_monthly_signals_follow_the_product_table(spark, sf_dir):
    perf = monthly.product_performance_monthly(spark, sf_dir).toPandas()
    grp = perf.groupby(["category", "subcategory"], dropna=False)
    feat = perf[perf.featured == 1].groupby(["category", "subcategory"], dropna=False).cur.mean()
    perf["feat_avg"] = [feat.get((c, s), 0.0) if not (isinstance(c, float)) else 0.0
                        for c, s in zip(perf.category, perf.subcategory)]
    perf["sub_avg"] = grp.cur.transform("mean")
    promote = perf[(perf.featured == 0) & (perf.cur >= 5000) & (perf.cur >= 0.5 * perf.feat_avg)]
    demote = perf[(perf.featured == 1) & ((perf.cur <= 0.5 * perf.sub_avg) | (perf.mom <= -0.25))]
    cut = perf[(perf.featured == 0) & (perf.cur <= 1500) & (perf.mom.isna() | (perf.mom <= -0.30))]
    assert sorted(promote.product_en) == sorted(monthly.promote_candidates(spark, sf_dir).toPandas().product_en)
    assert sorted(demote.product_en) == sorted(monthly.demote_candidates(spark, sf_dir).toPandas().product_en)
    assert sorted(cut.product_en.astype(str)) == sorted(monthly.cut_candidates(spark, sf_dir).toPandas().product_en.astype(str))


def test_demote_reason_text(spark, sf_dir):
    d = monthly.demote_candidates(spark, sf_dir).toPandas()
    for _, r in d.iterrows():
        parts = []
        if r.cur <= 0.5 * r.sub_avg or r.sub_avg == 0:
            parts.append("low revenue")
        if r.mom is not None and not math.isnan(r.mom) and r.mom <= -0.25:
            parts.append(f"MoM {r.mom * 100:.1f}%")
        assert r.reason == " + ".join(parts)


def test_gap_summary_from_the_gap_list(spark, sf_dir):
    gaps = anomalies.modifier_gaps(spark, sf_dir).toPandas()
    summ = anomalies.gap_summary(spark, sf_dir).toPandas()
    per = summ[summ.store.notna()].set_index("store")
    for store, g in gaps.groupby("store"):
        r = per.loc[store]
        assert r.gaps == len(g) and r.max_minutes == g.gap_minutes.max()
        assert math.isclose(r.avg_minutes, round(g.gap_minutes.mean(), 1), abs_tol=0.051)
        assert r.total_revenue == g.revenue_during_gap.sum()
    overall = summ[summ.store.isna()].iloc[0]
    assert overall.gaps == len(gaps) and overall.n_stores == gaps.store.nunique()


def test_schedule_fallback_reads_each_sheets_latest_download(spark, sf_dir):
    from kassa.plans import staff

    rows = staff.rota_unpivot(spark, sf_dir).toPandas()
    latest = rows.groupby("sheet_id").snapshot_date.transform("max")
    want = rows[(rows.snapshot_date == latest)]
    want = want[(want.date.astype(str) >= "2026-03-01") & (want.date.astype(str) <= "2026-03-29")]
    got = staff.schedule_with_fallback(spark, sf_dir, use_snapshots=False).toPandas()
    assert_same_rows(got, want[["date", "store", "shift", "employee"]].reset_index(drop=True))
