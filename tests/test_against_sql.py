"""Each query against an independent DuckDB statement of what it returns, over the same tables."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from kassa.operators import anomalies as anomaly_ops
from kassa.operators import returns, stockouts, trading_hours
from kassa.plans import anomalies, backfill, daily, ingest, monthly, staff, studies, weekly
from kassa.sources.tables import Tables
from tests.conftest import DATA_DIR, assert_same_rows, duck_over

SQL_DIR = Path(ingest.__file__).parent


def _sales_gaps_core(spark, root):
    return anomaly_ops.sales_gaps_raw(Tables(spark, root).txn_lines, "2026-03-23")


def _stockout_gaps_core(spark, root):
    return anomaly_ops.stockout_gaps_raw(Tables(spark, root).txn_lines, "2026-03-23")


def _low_sales_days_core(spark, root):
    return anomaly_ops.low_sales_days_raw(Tables(spark, root).txn_lines, "2026-03-23")


def _cash_ratio_alerts_core(spark, root):
    return anomaly_ops.cash_ratio_alerts_raw(Tables(spark, root).txn_lines, "2026-03-23")


def _return_audit_core(spark, root):
    return returns.refunds_with_sales(Tables(spark, root).txn_lines).drop("date")


def _stockout_alerts(spark, root):
    return stockouts.stockout_alerts(stockouts.sale_times(Tables(spark, root).txn_lines))


def _trading_hours_core(spark, root):
    return trading_hours.trading_hours_raw(Tables(spark, root).txn_lines, "2026-03-23")


CASES = {
    "live_stockout_alerts": _stockout_alerts,
    "trading_hours_core": _trading_hours_core,
    "rota_history": staff.rota_history,
    "return_audit_core": _return_audit_core,
    "refresh_point_pages": ingest.refresh_point_pages,
    "store_hourly_profile": weekly.store_hourly_profile,
    "spreadsheet_reconciliation": backfill.spreadsheet_reconciliation,
    "product_pairs": studies.product_pairs,
    "staff_on_duty": staff.staff_on_duty,
    "low_sales_days_core": _low_sales_days_core,
    "cash_ratio_alerts_core": _cash_ratio_alerts_core,
    "daily_channel_sales": daily.daily_channel_sales,
    "daily_channel_sales_dense": daily.daily_channel_sales_dense,
    "daily_product_sales": daily.daily_product_sales,
    "lines_in_date_range": daily.lines_in_date_range,
    "period_tags": daily.period_tags,
    "in_store_lines": daily.in_store_lines,
    "legacy_sales_mapped": backfill.legacy_sales_mapped,
    "legacy_backfill_gaps": backfill.legacy_backfill_gaps,
    "legacy_online_padding": backfill.legacy_online_padding,
    "legacy_backfill_coverage": backfill.legacy_backfill_coverage,
    "terminal_inventory": studies.terminal_inventory,
    "resolved_daily_sales": studies.resolved_daily_sales,
    "order_stats": weekly.order_stats,
    "store_week_matrix": weekly.store_week_matrix,
    "channel_mix": weekly.channel_mix,
    "store_basket": weekly.store_basket,
    "chain_basket": weekly.chain_basket,
    "traffic_ticket_drivers": weekly.traffic_ticket_drivers,
    "weekday_weekend_split": weekly.weekday_weekend_split,
    "store_channel_mix": weekly.store_channel_mix,
    "modifier_gaps": anomalies.modifier_gaps,
    "sales_gaps_core": _sales_gaps_core,
    "stockout_gaps_core": _stockout_gaps_core,
    "slot_demand": studies.slot_demand,
    "batch_recommendations": studies.batch_recommendations,
    "batch_backtest": studies.batch_backtest,
    "order_page_orders": ingest.order_page_orders,
    "order_tender_type": ingest.order_tender_type,
    "order_store_resolution": ingest.order_store_resolution,
    "order_lines_flat": ingest.order_lines_flat,
    "rota_unpivot": staff.rota_unpivot,
    "coffee_without_topping": studies.coffee_without_topping,
    "cash_baseline": anomalies.cash_baseline,
    "category_mix_weekly": weekly.category_mix_weekly,
    "attach_rates": weekly.attach_rates,
    "product_mix_weekly": weekly.product_mix_weekly,
    "product_performance_monthly": monthly.product_performance_monthly,
    "month_summary": monthly.month_summary,
    "store_callouts": weekly.store_callouts,
    "menu_signals_weekly": weekly.menu_signals_weekly,
    "promote_candidates": monthly.promote_candidates,
    "demote_candidates": monthly.demote_candidates,
    "cut_candidates": monthly.cut_candidates,
    "gap_summary": anomalies.gap_summary,
    "subcategory_mix_weekly": weekly.subcategory_mix_weekly,
    "category_mix_monthly": monthly.category_mix_monthly,
    "subcategory_mix_monthly": monthly.subcategory_mix_monthly,
    "order_profiles": weekly.order_profiles,
    "upsell_gap": weekly.upsell_gap,
    "addon_rate": weekly.addon_rate,
    "coffee_without_topping_monthly": studies.coffee_without_topping_monthly,
    "terminal_exploration": studies.terminal_exploration,
    "schedule_with_fallback": staff.schedule_with_fallback,
    "batch_plan": studies.batch_plan,
    "executive_snapshot": weekly.executive_snapshot,
    "low_sales_days": anomalies.low_sales_days,
    "cash_ratio_alerts": anomalies.cash_ratio_alerts,
    "sales_gaps": anomalies.sales_gaps,
    "stockout_gaps": anomalies.stockout_gaps,
    "anomaly_findings_with_staff": anomalies.anomaly_findings_with_staff,
    "attach_trend": weekly.attach_trend,
    "store_week_scorecard": weekly.store_week_scorecard,
    "coffee_topping_study": studies.coffee_topping_study,
    "modifier_gap_study": studies.modifier_gap_study,
    "cooking_plan": studies.cooking_plan,
}

AVAILABLE = sorted(name for name in CASES if (SQL_DIR / f"{name}.sql").exists())


DUCKS = {}


def _duck(folder):
    if folder not in DUCKS:
        DUCKS[folder] = duck_over(folder)
    return DUCKS[folder]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", AVAILABLE)
def test_query_matches_sql(spark, name, tables):
    folder = os.path.join(DATA_DIR, tables)
    got = CASES[name](spark, folder).toPandas()
    expected = _duck(folder).sql((SQL_DIR / f"{name}.sql").read_text()).df()
    assert_same_rows(got, expected)
