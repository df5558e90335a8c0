"""Stored tables, exports and reports stay true to their sources. Every row here is made up for the test."""

from __future__ import annotations

import csv
import datetime as dt
import glob
import os
import shutil

from kassa.functions.periods import last_complete_month, last_complete_week
from kassa.plans import anomalies, weekly
from kassa.sources.rota import unpivot_rota
from kassa.sources.schemas import ROTA_ROWS
from kassa.sources.sinks import export_csv, replace_date_range
from tests.helpers import line, lines_df


def test_reports_see_a_replaced_table(spark, sf_dir, tmp_path):
    root = str(tmp_path / "tables")
    os.mkdir(root)
    for path in glob.glob(f"{sf_dir}/*.parquet"):
        shutil.copyfile(path, f"{root}/{os.path.basename(path)}")
    assert anomalies.anomaly_findings_with_staff(spark, root).count() > 0
    assert weekly.weekly_tables(spark, root)["store_week_matrix"].count() > 0
    (tmp_path / "tables" / "txn_lines.parquet").unlink()
    lines_df(spark, [line("2025-01-02 10:00:00")]).write.parquet(f"{root}/txn_lines.parquet")
    assert anomalies.anomaly_findings_with_staff(spark, root).count() == 0
    assert weekly.weekly_tables(spark, root)["store_week_matrix"].count() == 0
    assert spark.sparkContext._jsc.sc().getPersistentRDDs().isEmpty()


def test_ranges_keep_each_others_quarantined_lines(spark, tmp_path):
    table, aside = str(tmp_path / "lines"), str(tmp_path / "aside")
    first = lines_df(spark, [line("2026-03-09 10:00:00", revenue=1.0)])
    second = lines_df(spark, [line("2026-03-09 11:00:00", revenue=2.0), line("2026-03-20 11:00:00", revenue=3.0)])
    for _ in range(2):
        replace_date_range(spark, first, table, "2026-03-01", "2026-03-02", aside)  # nothing in range, no table yet
        replace_date_range(spark, second, table, "2026-03-20", "2026-03-21", aside)
        assert sorted(r.revenue for r in spark.read.parquet(aside).collect()) == [1.0, 2.0]
        assert [r.revenue for r in spark.read.schema(first.schema).parquet(table).collect()] == [3.0]


def test_csv_keeps_texts_as_they_are(spark, tmp_path):
    names = [" Чай ", "Чай", 'со "льдом"', "a\\b", "x, y", "  "]
    export_csv(spark.createDataFrame([(n, k) for k, n in enumerate(names)], "name string, n int"), str(tmp_path / "out"), single_file=True)
    (path,) = glob.glob(f"{tmp_path}/out/*.csv")
    with open(path, encoding="utf-8", newline="") as f:
        header, *rows = csv.reader(f)
    assert header == ["name", "n"] and rows == [[n, str(k)] for k, n in enumerate(names)]


def test_rota_row_without_cells(spark):
    field = {f.name: None for f in ROTA_ROWS.fields}
    rows = [field | {"sheet_id": 1, "snapshot_date": dt.date(2026, 3, 1), "row_no": k, "cells": c}
            for k, c in enumerate([["", "Центр - Утро"], [], ["02.03.2026", "Имя"]])]
    got = unpivot_rota(spark.createDataFrame([tuple(r.values()) for r in rows], ROTA_ROWS)).collect()
    assert [(r.store, r.shift, r.employee) for r in got] == [("Центр", "Утро", "Имя")]


def test_last_complete_periods():
    assert [last_complete_week(d) for d in ("2026-03-29", "2026-03-30")] == [dt.date(2026, 3, 16), dt.date(2026, 3, 23)]
    assert [last_complete_month(d) for d in ("2026-01-31", "2026-03-01")] == ["2025-12", "2026-02"]
