"""Edge cases on small hand-built tables. Every row here is made up for the test."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from kassa.operators import anomalies, catalog, health, ingest, planning, rollups, sales
from kassa.sources.hierarchy import product_dimension
from kassa.sources.schemas import ORDER_PAGES, PRODUCT_MAP, TERMINALS
from kassa.sources.sinks import replace_date_range
from tests.helpers import line, lines_df


def test_daily_rounding_is_half_even_and_product_revenue_truncates(spark):
    rows = [line("2026-03-02 10:00:00", revenue=2.5), line("2026-03-02 11:00:00", revenue=3.5, ttype="Cash"),
            line("2026-03-02 12:00:00", revenue=-2.7, ttype="Mixed", is_return=True, qty=-1.0)]
    df = lines_df(spark, rows)
    daily = {r.payment_type: r.revenue for r in rollups.daily_channel_sales(df).collect()}
    assert daily == {"card": 2, "cash": 4, "other": -3}
    prod = rollups.daily_product_sales(df).collect()
    assert [r.revenue for r in prod] == [3]  # 2.5 + 3.5 - 2.7 = 3.3, truncated


def test_dense_grid_fills_missing_store_day_with_zero(spark):
    rows = [line("2026-03-02 10:00:00", store="A"), line("2026-03-03 10:00:00", store="B")]
    dense = rollups.daily_channel_sales_dense(lines_df(spark, rows)).collect()
    assert len(dense) == 2 * 2 * 4
    total = sum(r.revenue for r in dense)
    assert total == 200


def test_name_cleaning_handles_no_break_space_and_cyrillic_case(spark):
    df = lines_df(spark, [line("2026-03-02 10:00:00", product="Раф  Персик (БЕЗ ШАРИКОВ) ")])
    r = catalog.product_name_lookup(df).collect()[0]
    assert r.lookup_weekly == "Раф Персик"
    assert r.lookup_monthly == "Раф  Персик"


def test_write_offs_and_free_options(spark):
    names = ["Списание  молока", "  со льдом ", "Чай", "у меня нет тапиоки!"]
    df = lines_df(spark, [line("2026-03-02 10:00:00", product=n) for n in names])
    got = {r.product: (r.excluded_weekly, r.excluded_monthly) for r in catalog.non_product_filter(df).collect()}
    assert got == {"Списание  молока": (True, True), "  со льдом ": (True, True), "Чай": (False, False),
                   "у меня нет тапиоки!": (True, True)}


def test_unmapped_mochi_is_a_drink_because_rules_are_ordered(spark):
    df = lines_df(spark, [line("2026-03-02 10:00:00", product="Моти манго")])
    r = catalog.keyword_categories(df).collect()[0]
    assert (r.category, r.subcategory) == ("Drink", "Other Drinks")


def test_enrichment_keeps_row_count_with_colliding_hierarchy_keys(spark):
    dim = product_dimension(spark.createDataFrame([
        ("Латте Груша", "Drink", "Coffee", "Latte Pear", None, 1.0, 1, "mapped"),
        ("Латте Груша (без шариков)", "Drink", "Coffee", "Latte Pear (no balls)", "no balls", 1.0, 0, "mapped"),
        ("Латте Груша", "Drink", "Latte", "Latte Pear", None, 1.0, 0, "mapped"),
    ], PRODUCT_MAP))
    rows = [line("2026-03-23 10:00:00", product="Латте Груша (без шариков)"), line("2026-03-23 10:05:00", product="Латте Груша"),
            line("2026-03-23 10:06:00", product=None)]
    out = catalog.enriched_lines_weekly(lines_df(spark, rows), dim, "2026-03-23").collect()
    assert len(out) == 3
    by = {r.product: r for r in out}
    assert by["Латте Груша (без шариков)"].product_en == "Latte Pear"
    assert by["Латте Груша (без шариков)"].variant == "no balls"
    assert by["Латте Груша"].subcategory == "Coffee"
    assert by[None].category == "Other" and by[None].display is None


def test_gap_of_exactly_an_hour_counts_and_minutes_round_or_truncate(spark):
    rows = [line("2026-03-16 17:05:10.250000", product="Порция тапиоки", topping=True, revenue=0.0),
            line("2026-03-16 18:00:00", product="Чай", revenue=300.0),
            line("2026-03-16 18:35:04.750000", product="Порция тапиоки", topping=True, revenue=0.0),
            line("2026-03-16 19:35:04.750000", product="Порция тапиоки", topping=True, revenue=0.0)]
    df = lines_df(spark, rows)
    gaps = anomalies.modifier_gaps(df, "2026-03-16", "2026-03-16").orderBy("gap_start").collect()
    assert [g.gap_minutes for g in gaps] == [90, 60]
    assert [g.revenue_during_gap for g in gaps] == [300, 0]
    plain = anomalies.sales_gaps_raw(df, "2026-03-16").orderBy("gap_start").collect()
    assert [g.gap_min for g in plain] == [60]  # 54 and 35 minutes are below the threshold


def test_stockout_revenue_excludes_lines_at_the_boundary_times(spark):
    rows = [line("2026-03-23 10:00:00", product="Тапиока порция", order=1, revenue=50.0),
            line("2026-03-23 10:00:00", product="Чай", order=1, revenue=900.0),
            line("2026-03-23 10:30:00", product="Чай", order=2, revenue=1000.0),
            line("2026-03-23 11:30:00", product="Тапиока порция", order=3, revenue=50.0),
            line("2026-03-23 11:30:00", product="Чай", order=3, revenue=700.0),
            line("2026-03-23 12:00:00", product="Не тапиока", order=4, revenue=10.0)]
    got = anomalies.stockout_gaps_raw(lines_df(spark, rows), "2026-03-23").collect()
    assert [(g.gap_min, g.rev_in_gap) for g in got] == [(90, 1000)]


def test_slot_boundaries_and_weekend(spark):
    rows = [line("2026-03-28 01:59:00", product="тапиока"), line("2026-03-28 02:00:00", product="тапиока"),
            line("2026-03-28 16:00:00", product="тапиока"), line("2026-03-28 20:00:00", product="тапиока"),
            line("2026-03-27 15:59:00", product="тапиока", qty=-2.0, is_return=True)]
    got = {(r.date.isoformat(), r.slot, r.day_type): r.actual for r in planning.slot_demand(lines_df(spark, rows)).collect()}
    assert got == {("2026-03-28", "6:00 PM", "Weekend"): 2.0, ("2026-03-28", "9:30 AM", "Weekend"): 1.0,
                   ("2026-03-28", "2:00 PM", "Weekend"): 1.0, ("2026-03-27", "9:30 AM", "Weekday"): -2.0}


def test_order_stats_key_includes_the_store(spark):
    rows = [line("2026-03-23 10:00:00", store="A", order=7, revenue=100.0),
            line("2026-03-23 10:00:00", store="B", order=7, revenue=300.0),
            line("2026-03-23 11:00:00", store="A", order=7, revenue=-100.0, is_return=True),
            line("2026-03-23 12:00:00", store="A", order=None, revenue=50.0)]
    got = {r.store: (r.orders, r.revenue) for r in sales.order_stats(lines_df(spark, rows), "2026-03-23", "2026-03-29").collect()}
    assert got == {"A": (1, 50.0), "B": (1, 300.0), None: (2, 350.0)}


def _page(orders, page_id=1):
    return (page_id, 10, 0, dt.datetime(2026, 4, 6, 6, 0), orders, (False,))


def _order(number, name="", deleted=False, ret=False, payments=None, items=None, when="2026-03-30 10:00:00.5+03:00"):
    return (number, when, name, deleted, ret, payments, items)


def test_flatten_orders_edge_cases(spark):
    pay_bank = [("0000000010000000", 0.0, 300.0, 0.0, None, False), ("0000000099999999", 0.0, 0.0, 500.0, 0.0, False)]
    item = ("Чай", 2.0, 150.0, 0.0, 20.0, [("Порция тапиоки", True, 1.0, 0.0, None, None), ("Пакет", False, 1.0, 5.0, None, None)])
    orders = [
        _order(1, payments=pay_bank, items=[item]),
        _order(2, deleted=True, payments=pay_bank, items=[item]),
        _order(3, payments=pay_bank, items=[]),
        _order(4, payments=None, items=[("Кофе", 1.0, 200.0, None, None, None)]),
        _order(5, payments=[("", 0.0, 0.0, 0.0, 0.0, True)], items=[("Кофе", 1.0, 200.0, None, None, None)]),
        _order(6, name="ОНЛАЙН заказ", ret=True, payments=pay_bank, items=[("Кофе", 1.0, 200.0, 30.0, None, None)]),
    ]
    pages = spark.createDataFrame([_page(orders), _page(orders)], ORDER_PAGES)  # a page landed twice
    terms = spark.createDataFrame([("0000000010000000", "STORE A", True)], TERMINALS)
    out = ingest.order_lines(pages, terms).collect()
    by = {}
    for r in out:
        by.setdefault(r.order_number, []).append(r)
    assert sorted(by) == [1, 4, 5, 6]
    o1 = sorted(by[1], key=lambda r: r.is_topping)
    assert [(r.product, r.qty, r.revenue, r.is_topping) for r in o1] == [("Чай", 2.0, 280.0, False), ("Порция тапиоки", 1.0, 0.0, True)]
    assert o1[0].store_name == "STORE A" and o1[0].transaction_type == "Card"
    assert o1[0].datetime == dt.datetime(2026, 3, 30, 10, 0, 0, 500000)
    assert by[4][0].rnm == "Non-Fiscal" and by[4][0].store_name == "UNKNOWN_scal" and by[4][0].transaction_type == "Non-Fiscal"
    assert by[5][0].rnm == "Non-Fiscal" and by[5][0].transaction_type == "Non-Fiscal"
    o6 = by[6][0]
    assert o6.online and o6.transaction_type == "Online" and o6.revenue == -30.0 and o6.qty == -1.0 and o6.discount_amount == 30.0


def test_range_replacement_is_idempotent_and_empties_vanished_dates(spark):
    folder = tempfile.mkdtemp(prefix="kassa-test-")
    table = os.path.join(folder, "lines")
    old = lines_df(spark, [line("2026-03-01 10:00:00"), line("2026-03-02 10:00:00"), line("2026-03-03 10:00:00"),
                           line("2026-03-03 10:00:00")])
    old.write.partitionBy("date").parquet(table)
    batch = lines_df(spark, [line("2026-03-02 11:00:00", revenue=7.0), line("2026-03-09 11:00:00", revenue=9.0)])
    for _ in range(2):
        replace_date_range(spark, batch, table, "2026-03-02", "2026-03-03", quarantine_path=os.path.join(folder, "q"))
        got = sorted((r.date.isoformat(), r.revenue) for r in spark.read.parquet(table).collect())
        assert got == [("2026-03-01", 100.0), ("2026-03-02", 7.0)]
    q = [r.revenue for r in spark.read.parquet(os.path.join(folder, "q")).collect()]
    assert q == [9.0]


def test_menu_signals_examples(spark):
    mix = spark.createDataFrame([
        ("Drink", "Tea", 1, "A", "A", 1900.0, 1.0, 7100.0, None, None),
        ("Drink", "Tea", 0, "B", "B", 9600.0, 1.0, 3200.0, None, None),
        ("Drink", "Tea", 0, "C", "C", 1100.0, 1.0, 4300.0, None, None),
    ], "category string, subcategory string, featured int, product_en string, display string, cur double, "
       "cur_qty double, pri double, pct_pri double, pct_category double")
    got = {r.product_en: r.action for r in health.menu_signals_weekly(mix).collect()}
    assert got == {"A": "Review / Demote", "B": "Promote", "C": "Cut / Replace"}


def test_percentiles_interpolate_linearly(spark):
    rows = [("S", dt.date(2026, 3, d), "Weekday", "9:30 AM", float(v)) for d, v in zip(range(1, 5), [1, 2, 3, 10])]
    demand = spark.createDataFrame(rows, "store_name string, date date, day_type string, slot string, actual double")
    recs = {r.standard: r.recommended for r in planning.batch_recommendations(demand).collect()}
    # p75 of 1, 2, 3, 10 is 3 + 0.25 * 7 = 4.75; p90 = 3 + 0.7 * 7 = 7.9; p95 = 3 + 0.85 * 7 = 8.95
    assert recs == {"avg": 4, "p75": 5, "p90": 8, "p95": 9, "max": 10}
    plan = planning.batch_plan(demand, planning.batch_recommendations(demand), planning.batch_backtest(demand))
    assert plan.count() == 30
    row = plan.filter((F.col("standard") == "p75") & (F.col("slot") == "9:30 AM") & (F.col("day_type") == "Weekday")).collect()[0]
    assert (row.portions, row.grams, row.total_days, row.days_under, row.pct_under, row.severity) == (5, 250, 4, 1, 25.0, "med")
