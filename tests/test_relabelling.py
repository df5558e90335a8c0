"""Stored lines of unknown terminals get their store names once. All rows are made up."""

from __future__ import annotations

from kassa.operators import rollups
from kassa.plans.ingest import relabel_unknown_stores
from tests.helpers import line, lines_df


def _rows(spark, path):
    return sorted(map(str, (tuple(r[c] for c in sorted(r.asDict())) for r in spark.read.parquet(path).collect())))


def test_only_listed_unknown_terminals_change(spark, tmp_path):
    root = str(tmp_path)
    stored = lines_df(spark, [
        line("2026-03-10 10:00:00", "UNKNOWN_0007", rnm="0007", revenue=100.0), line("2026-03-10 10:00:00", "UNKNOWN_0007", rnm="0007", revenue=100.0),
        line("2026-03-10 11:00:00", "UNKNOWN_0008", rnm="0008", revenue=30.0), line("2026-03-10 12:00:00", "UNKNOWN_scal", rnm="Non-Fiscal", revenue=4.0),
        line("2026-03-11 10:00:00", "S1", rnm="0007", revenue=50.0)])
    stored.write.partitionBy("date").parquet(f"{root}/txn_lines")
    rollups.daily_channel_sales_dense(stored).write.partitionBy("date").parquet(f"{root}/daily_sales")
    rollups.daily_product_sales(stored).write.partitionBy("date").parquet(f"{root}/product_sales")
    terminals = spark.createDataFrame([("0007", "S2", False), ("0009", "S3", True)], "rnm string, store string, in_config boolean")
    other_day = _rows(spark, f"{root}/daily_sales/date=2026-03-11")

    got = {(str(r.date), r.store, r.revenue) for r in relabel_unknown_stores(spark, terminals, root).collect() if r.payment_type == "card"}
    assert got == {("2026-03-10", "S2", 200), ("2026-03-10", "UNKNOWN_0008", 30), ("2026-03-10", "UNKNOWN_scal", 4)}
    assert _rows(spark, f"{root}/daily_sales/date=2026-03-11") == other_day
    names = sorted(r.store_name for r in spark.read.parquet(f"{root}/txn_lines").collect())
    assert names == ["S1", "S2", "S2", "UNKNOWN_0008", "UNKNOWN_scal"]

    before = [_rows(spark, f"{root}/{t}") for t in ("txn_lines", "daily_sales", "product_sales")]
    assert relabel_unknown_stores(spark, terminals, root).count() == 0
    assert [_rows(spark, f"{root}/{t}") for t in ("txn_lines", "daily_sales", "product_sales")] == before
