"""Rota sheets: unpivot, half-month snapshots, schedule with fallback, staff on duty."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassa.functions.periods import as_date
from kassa.operators import rota_history as history
from kassa.operators import staff
from kassa.sources.rota import stamp_snapshot, unpivot_rota
from kassa.sources.schemas import SCHEDULE
from kassa.sources.sinks import replace_snapshot, replace_snapshots
from kassa.sources.tables import Tables, path_exists


def rota_unpivot(spark: SparkSession, root: str) -> DataFrame:
    return unpivot_rota(Tables(spark, root).rota_rows)


def store_rota_snapshot(spark: SparkSession, rows: DataFrame, schedule_table: str, as_of="2026-03-16") -> DataFrame:
    """Store the download of ``as_of`` as its half-month snapshot, replacing only that snapshot."""
    d = as_date(as_of)
    batch = stamp_snapshot(unpivot_rota(rows.filter(F.col("snapshot_date") == F.lit(d))), d)
    stamp = {"snapshot_year": d.year, "snapshot_month": d.month, "snapshot_half": 1 if d.day <= 15 else 2}
    replace_snapshot(spark, batch, schedule_table, stamp)
    stored = spark.read.schema(SCHEDULE).parquet(schedule_table).select(*SCHEDULE.fieldNames())
    cond = F.lit(True)
    for k, v in stamp.items():
        cond = cond & (F.col(k) == v)
    return stored.filter(cond)


def store_rota_snapshots(spark: SparkSession, rows: DataFrame, schedule_table: str, as_of) -> None:
    """Store every download up to ``as_of`` as its half-month snapshot: the last one of each half stays. All are written at once."""
    dates = rows.filter(F.col("snapshot_date") <= F.lit(as_date(as_of))).select("snapshot_date").distinct()
    last = {(r[0].year, r[0].month, 1 if r[0].day <= 15 else 2): r[0] for r in sorted(dates.collect())}  # two a month
    if last:
        batch = stamp_snapshot(unpivot_rota(rows.filter(F.col("snapshot_date").isin(list(last.values())))))
        replace_snapshots(spark, batch, schedule_table, ["snapshot_year", "snapshot_month", "snapshot_half"], list(last))


def stored_schedule(spark: SparkSession, schedule_table: str) -> DataFrame:
    """The stored snapshots as rota rows. They keep no sheet positions, so the staff of a day is listed by name."""
    if not path_exists(spark, schedule_table):
        stored = spark.createDataFrame([], SCHEDULE)
    else:
        stored = spark.read.schema(SCHEDULE).parquet(schedule_table)
    return stored.select("date", "store", "shift", "employee", *[F.lit(0).alias(c) for c in ("ordinal", "snapshot_date", "sheet_id", "row_no")])


def schedule_with_fallback(spark: SparkSession, root: str, date_from="2026-03-01", date_to="2026-03-29",
                           use_snapshots: bool = True, schedule_table: str | None = None) -> DataFrame:
    """The staff schedule of some dates, from the stored ``schedule_table`` if one is given."""
    stored = stored_schedule(spark, schedule_table) if schedule_table else None
    return staff.schedule_with_fallback(Tables(spark, root).rota_rows, date_from, date_to, use_snapshots, stored)


def staff_on_duty(spark: SparkSession, root: str, date_from="2026-03-23", date_to="2026-03-29") -> DataFrame:
    t = Tables(spark, root)
    return staff.staff_on_duty(t.lines(date_from, date_to), t.rota_rows, t.store_aliases, date_from, date_to)


def rota_history(spark: SparkSession, root: str) -> DataFrame:
    """Who was known to work each shift from which rota download on, for pay disputes and staffing."""
    return history.rota_history(Tables(spark, root).rota_rows)
