"""Trailing baskets from stored summaries, against exact counts. Made-up rows where no table is read."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from kassa.plans.studies import refresh_basket_summaries, stored_trailing_basket, trailing_basket
from kassa.sources.tables import Tables
from tests.conftest import DATA_DIR
from tests.helpers import line, lines_df


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_estimates_are_close(spark, tables):
    root = os.path.join(DATA_DIR, tables)
    kept = Tables(spark, root).txn_lines.filter("not online and transaction_type <> 'Non-Fiscal'")
    spans = kept.select("store_name", "date").distinct().withColumnRenamed("date", "day")
    inside = spans.join(kept, "store_name").filter((F.col("date") <= F.col("day")) & (F.col("date") > F.date_sub("day", 28)))
    exact = inside.groupBy("store_name", "day").agg(
        F.count_distinct(F.when(~F.col("is_return"), F.col("order_number"))).alias("n"), F.sum("revenue").alias("revenue"))
    want = {(r.store_name, r.day): r for r in exact.collect()}
    got = trailing_basket(spark, root).collect()
    assert len(got) == len(want)
    near = 0
    for r in got:
        true = want[r.store_name, r.date]
        assert r.revenue == pytest.approx(true.revenue) and (r.orders_est == 0) == (true.n == 0)
        assert r.basket == (r.revenue / r.orders_est if r.orders_est else None)
        near += abs(r.orders_est - true.n) <= 0.05 * true.n
    assert near >= 0.95 * len(got)


def test_a_refresh_renews_only_its_dates(spark, tmp_path):
    table = str(tmp_path / "summaries")
    first = [line("2026-03-01 10:00:00", order=1), line("2026-03-02 10:00:00", order=1), line("2026-03-02 11:00:00", order=2, is_return=True, revenue=-40.0),
             line("2026-03-29 10:00:00", order=3)]
    refresh_basket_summaries(spark, lines_df(spark, first), table, "2026-03-01", "2026-03-29")

    def rows():
        return {(str(r.date)[5:], r.orders_est, r.revenue) for r in stored_trailing_basket(spark, table).collect()}
    assert rows() == {("03-01", 1, 100.0), ("03-02", 1, 160.0), ("03-29", 2, 160.0)}
    # the 1st has left the last window; the 2nd no longer has lines, and lines of other dates are not taken
    refresh_basket_summaries(spark, lines_df(spark, [line("2026-03-01 10:00:00", revenue=9e9)]), table, "2026-03-02", "2026-03-02")
    assert rows() == {("03-01", 1, 100.0), ("03-29", 1, 100.0)}
