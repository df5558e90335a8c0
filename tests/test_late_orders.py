"""Late orders join the stored tables once. All rows are made up."""

from __future__ import annotations

from kassa.operators import rollups
from kassa.plans.ingest import merge_late_lines
from tests.helpers import line, lines_df


def test_late_orders_are_added_once_and_their_dates_rebuilt(spark, tmp_path):
    root = str(tmp_path)
    old = [line("2026-03-10T10:00:00", order=1, revenue=100.0), line("2026-03-10T11:00:00", order=None, revenue=5.0),
           line("2026-03-11T10:00:00", order=2, revenue=70.0)]
    stored = lines_df(spark, old)
    stored.write.partitionBy("date").parquet(f"{root}/txn_lines")
    rollups.daily_channel_sales_dense(stored).write.partitionBy("date").parquet(f"{root}/daily_sales")
    rollups.daily_product_sales(stored).write.partitionBy("date").parquet(f"{root}/product_sales")
    known = [line("2026-03-10T10:00:00", order=1, revenue=999.0), line("2026-03-10T11:00:00", order=None, revenue=999.0),
             line("2026-03-11T10:00:00", order=2, revenue=999.0), line("2026-03-23T10:00:00", order=9)]
    late = [line("2026-03-10T12:00:00", order=3, revenue=20.0, ttype="Cash")] * 2 + [line("2026-03-10T12:00:00", order=None, store="S2", revenue=8.0)]

    got = {tuple(r)[1:] for r in merge_late_lines(spark, lines_df(spark, known + late), root, "2026-03-23").collect()}
    assert {r for r in got if r[2]} == {("S1", "card", 105), ("S1", "cash", 40), ("S2", "card", 8)}
    assert len(got) == 8
    lines = spark.read.parquet(f"{root}/txn_lines")
    assert sorted(r.revenue for r in lines.collect()) == [5.0, 8.0, 20.0, 20.0, 70.0, 100.0]
    products = spark.read.parquet(f"{root}/product_sales")
    assert {(str(r.date), r.store, r.revenue) for r in products.collect()} == {
        ("2026-03-10", "S1", 145), ("2026-03-10", "S2", 8), ("2026-03-11", "S1", 70)}

    assert merge_late_lines(spark, lines_df(spark, known + late), root, "2026-03-23").count() == 0
    assert spark.read.parquet(f"{root}/txn_lines").count() == 6
