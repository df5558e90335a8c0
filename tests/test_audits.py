"""Refunds, product pairs, busy hours, landed pages and the spreadsheet comparison on small made-up rows."""

from __future__ import annotations

import datetime as dt

from kassa.operators import backfill, landing, pairs, returns, sales
from kassa.sources.schemas import DAILY_SALES, ORDER_PAGES, SALES_POINTS
from tests.helpers import line, lines_df


def test_refunds_find_the_latest_earlier_sale_of_their_number(spark):
    rows = [
        line("2026-03-02T10:00:00", order=7, revenue=50.0),
        line("2026-03-03T10:00:00", order=7, revenue=80.0), line("2026-03-03T10:00:00", order=7, revenue=80.0),
        line("2026-03-03T12:00:00", order=7, revenue=-160.0, is_return=True),
        line("2026-03-03T12:00:00", order=7, revenue=999.0),  # sold at the moment of the refund: not earlier
        line("2026-03-04T09:00:00", order=8, revenue=10.0),
        line("2026-03-04T09:30:00", order=8, revenue=-10.01, is_return=True),
        line("2026-03-04T09:00:00", order=None, revenue=10.0),
        line("2026-03-04T09:30:00", order=None, revenue=-10.0, is_return=True),
        line("2026-03-04T11:00:00", order=7, store="S2", revenue=-5.0, is_return=True),
    ]
    got = {(r.store_name, r.order_number): (r.refund, r.sale_revenue, r.status)
           for r in returns.refunds_with_sales(lines_df(spark, rows)).collect()}
    assert got == {("S1", 7): (160.0, 160.0, "matched"), ("S1", 8): (10.01, 10.0, "above sale"),
                   ("S1", None): (10.0, None, "no sale"), ("S2", 7): (5.0, None, "no sale")}


def test_pairs_count_orders_once_and_leave_out_modifiers(spark):
    at = "2026-03-02T10:00:00"
    rows = [line(at, order=1, product=p) for p in ("Чай", "Торт", "Чай (без шариков)")]
    rows += [line(at, order=2, product=p) for p in ("Чай", "Торт", "Сок")] + [line(at, order=3, product="Чай")]
    rows += [line(at, order=3, product="Торт", topping=True), line(at, order=4, product="Сок"), line(at, order=4, product="Списание")]
    got = {(r.product_a, r.product_b): r[2:] for r in pairs.product_pairs(lines_df(spark, rows)).collect()}
    assert got == {("Торт", "Чай"): (2, 3, 2, 0.5, 1.0, 2 / 3, 8 / 6), ("Сок", "Чай"): (2, 3, 1, 0.25, 0.5, 1 / 3, 4 / 6),
                   ("Сок", "Торт"): (2, 2, 1, 0.25, 0.5, 0.5, 1.0)}


def test_hours_count_receipts_over_the_week(spark):
    rows = [line("2026-03-23T10:05:00", order=1), line("2026-03-24T10:05:00", order=1), line("2026-03-24T10:59:59", order=2),
            line("2026-03-24T10:30:00", order=3, revenue=-40.0, is_return=True), line("2026-03-25T00:10:00", order=None),
            line("2026-03-25T12:00:00", ttype="Non-Fiscal"), line("2026-03-30T10:00:00")]
    got = {tuple(r) for r in sales.store_hourly_profile(lines_df(spark, rows), "2026-03-23").collect()}
    assert got == {("S1", 10, 2, 260.0, 2), ("S1", 0, 0, 100.0, 1)}


def test_missing_pages_are_found_per_point(spark):
    order = (1, None, None, None, None, None, None)

    def page(page_id, point, number, orders, more):
        return (page_id, point, number, None, orders, (more,))

    pages = [page(1, 1, 0, [order], True), page(1, 1, 0, [order], True), page(2, 1, 1, [order, order], False),
             page(3, 2, 0, [order], True), page(4, 3, 2, None, True), page(5, 4, 0, None, True), page(6, 9, 1, [order], None)]
    points = [(i, f"p{i}", f"S{i}") for i in (1, 2, 3, 4, 5)]
    got = {r[0]: tuple(r[1:]) for r in landing.point_pages(
        spark.createDataFrame(pages, ORDER_PAGES), spark.createDataFrame(points, SALES_POINTS)).collect()}
    assert got == {1: ("S1", 2, 3, 0, None, True), 2: ("S2", 1, 1, 1, 1, False), 3: ("S3", 1, 0, 2, 0, False),
                   4: ("S4", 1, 0, 0, None, True), 5: ("S5", 0, 0, 1, 0, False), 9: (None, 1, 1, 1, 0, False)}


def test_spreadsheet_and_till_stand_side_by_side(spark):
    day = dt.date(2025, 9, 1)
    old = spark.createDataFrame([(day, "S1", "cash", 10), (day, "S1", None, 5), (day, "S2", "card", 0)], DAILY_SALES)
    new = spark.createDataFrame([(day, "S1", "cash", 20), (day, "S3", "other", 7)], DAILY_SALES)
    got = {tuple(r)[1:] for r in backfill.reconcile(old, new).collect()}
    assert got == {("S1", 15, 20, 5, "both"), ("S2", 0, None, 0, "legacy only"), ("S3", None, 7, 7, "pos only")}
