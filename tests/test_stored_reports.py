"""Jobs that refresh stored tables and report from them. Rows that the tests add are made up."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest

from kassa.operators import ingest as ops
from kassa.operators import landing, rollups
from kassa.plans import backfill, ingest, monday, staff
from kassa.sources import sinks
from kassa.sources.legacy import read_legacy_csv
from kassa.sources.schemas import DAILY_SALES, LEGACY_SALES
from kassa.sources.sinks import export_csv
from kassa.sources.tables import Tables
from tests.conftest import DATA_DIR
from tests.helpers import line, lines_df


@pytest.fixture(scope="module")
def tables(spark):
    return Tables(spark, os.path.join(DATA_DIR, "sf0.001"))


def counted(df):
    return Counter(map(tuple, df.collect()))


def test_only_complete_stores_are_replaced(spark, tables, tmp_path):
    root = str(tmp_path)
    new = ops.order_lines(tables.partial_pages, tables.terminals)
    points = landing.point_pages(tables.partial_pages, tables.sales_points).where("store is not null").collect()
    ready = {p.store for p in points} - {p.store for p in points if not p.complete}
    other = {p.store for p in points} - ready
    assert ready and other
    one, another = sorted(ready)[0], sorted(other)[0]
    old = [line("2026-03-20 10:00:00", store=one), line("2026-03-24 10:00:00", store=one)]
    old += [line("2026-03-24 10:00:00", store=s) for s in (another, another, f" {one}", "UNKNOWN_1")]
    lines_df(spark, old).write.partitionBy("date").parquet(f"{root}/txn_lines")

    def run():
        daily = counted(ingest.refresh_complete_stores(spark, tables.partial_pages, tables.sales_points, tables.terminals, root))
        stored = spark.read.parquet(f"{root}/txn_lines").select(new.columns)
        return daily, counted(stored), counted(spark.read.parquet(f"{root}/held_back").select(new.columns)), counted(spark.read.parquet(f"{root}/product_sales"))

    first = run()
    day, shop = new.columns.index("date"), new.columns.index("store_name")
    landed = counted(new)
    taken = Counter({r: n for r, n in landed.items() if r[shop] in ready and dt.date(2026, 3, 23) <= r[day] <= dt.date(2026, 4, 5)})
    assert taken and first[1] == taken + Counter(old[:1] + old[2:])
    assert first[2] == landed - taken
    in_range = lines_df(spark, list(first[1].elements())).where("date >= '2026-03-23'")
    assert first[0] == counted(rollups.daily_channel_sales_dense(in_range))
    assert run() == first


def test_monday_run_can_be_repeated(spark, tables, tmp_path):
    root = str(tmp_path)
    tables.lines("2026-03-02").write.partitionBy("date").parquet(f"{root}/txn_lines")
    extra = [(dt.date(2026, 3, 10), "Only in the daily table", None, 700)]
    daily = rollups.daily_channel_sales_dense(tables.lines("2026-03-02")).union(spark.createDataFrame(extra, DAILY_SALES))
    daily.write.partitionBy("date").parquet(f"{root}/daily_sales")

    def run():
        rows = monday.monday_report(spark, tables.root, root, "2026-04-08").collect()
        stored = [counted(spark.read.parquet(f"{root}/{name}")) for name in ("txn_lines", "daily_sales", "product_sales", "schedule")]
        return rows, stored

    rows, stored = run()
    fields = {(r.section, r.row_key, r.field): r for r in rows}
    assert len(fields) == len(rows)
    total = ops.order_lines(tables.order_pages, tables.terminals).where("date between '2026-03-30' and '2026-04-05'").agg({"revenue": "sum"}).first()[0]
    assert fields["executive_snapshot", "revenue", "cur"].number == pytest.approx(total, rel=0.01)
    halves = {(r.snapshot_date.year, r.snapshot_date.month, 1 if r.snapshot_date.day <= 15 else 2) for r in tables.rota_rows.where("snapshot_date <= '2026-04-08'").collect()}
    assert {k[-3:] for k in stored[3]} == halves
    on_duty = [r.text for r in rows if r.field == "staff" and ", " in (r.text or "")]
    assert on_duty and all(t.split(", ") == sorted(set(t.split(", "))) for t in on_duty)
    again = run()
    assert again[1] == stored and {tuple(r) for r in again[0]} == {tuple(r) for r in rows}
    march = counted(staff.schedule_with_fallback(spark, tables.root, schedule_table=f"{root}/schedule"))
    assert march and set(march) == set(counted(spark.read.parquet(f"{root}/schedule").where("date between '2026-03-01' and '2026-03-29'").select("date", "store", "shift", "employee")))


def test_all_rota_downloads_are_stored_in_one_write(spark, tables, tmp_path, monkeypatch):
    writes, write = [], sinks._overwrite_partitions
    monkeypatch.setattr(sinks, "_overwrite_partitions", lambda *a: writes.append(a) or write(*a))
    staff.store_rota_snapshots(spark, tables.rota_rows, f"{tmp_path}/all", "2026-04-08")
    assert len(writes) == 1
    for r in sorted(tables.rota_rows.where("snapshot_date <= '2026-04-08'").select("snapshot_date").distinct().collect()):
        staff.store_rota_snapshot(spark, tables.rota_rows, f"{tmp_path}/each", r.snapshot_date)
    one, other = (spark.read.parquet(f"{tmp_path}/{name}") for name in ("all", "each"))
    assert Counter(one.select(*other.columns).collect()) == Counter(other.collect())


def test_spreadsheet_comes_back_as_exported_and_counts(spark, tmp_path):
    day = dt.date(2025, 9, 9)
    rows = [(day, ' Old "Corner"', "cash", 1500.9), (day, ' Old "Corner"', "cash", 1500.9), (day, "a, b ", None, None), (day, "Till", "non-cash", 9.0),
            (day - dt.timedelta(days=7), "Sheet", "перевод", 2000.0), (day - dt.timedelta(days=60), "Sheet", "cash", 5.0)]
    legacy = spark.createDataFrame(rows, LEGACY_SALES)
    export_csv(legacy, f"{tmp_path}/csv")
    assert counted(read_legacy_csv(spark, f"{tmp_path}/csv")) == Counter(rows)

    aliases = spark.createDataFrame([("Sheet", "Shop", "legacy")], "alias string, store string, kind string")
    spark.createDataFrame([(day, "Till", "card", 4000), (day, "Shop", "online", 0)], DAILY_SALES).write.partitionBy("date").parquet(f"{tmp_path}/daily")
    got = {r.store: (r.cur, r.pri, r.backfilled) for r in backfill.legacy_import_report(spark, f"{tmp_path}/csv", aliases, f"{tmp_path}/daily").collect()}
    assert got == {' Old "Corner"': (3000.0, 0.0, 2), "a, b ": (0.0, 0.0, 1), "Till": (4000.0, 0.0, 0), "Shop": (0.0, 2000.0, 1)}


def test_a_spreadsheet_with_other_columns_is_refused(spark, tmp_path):
    (tmp_path / "other.csv").write_text("store,date,cash,total\na,2025-09-09,cash,1\n")
    with pytest.raises(Exception, match="(?i)header|malformed"):
        read_legacy_csv(spark, str(tmp_path / "other.csv")).collect()
