"""Live stock-out alerts appear, are corrected and are withdrawn as lines arrive. All rows are made up."""

from __future__ import annotations

import time

from pyspark.sql import functions as F

from kassa.operators.stockouts import stockout_alerts
from kassa.streaming.stockouts import read_stockout_alerts, start_stockout_alerts
from tests.helpers import line, lines_df

BALLS = "Порция тапиоки"


def test_alerts_follow_late_lines(spark, tmp_path):
    landing, table, checkpoint = (str(tmp_path / name) for name in ("landing", "alerts", "checkpoint"))

    def arrive(*rows):
        lines_df(spark, list(rows)).coalesce(1).write.mode("append").parquet(landing)
        start_stockout_alerts(spark, landing, table, checkpoint).awaitTermination()
        return {(str(r.date)[8:], f"{r.last_sale:%H:%M}", f"{r.alert_at:%H:%M}", r.resumed_at and f"{r.resumed_at:%H:%M}", r.revenue)
                for r in read_stockout_alerts(spark, table).collect()}

    assert arrive(line("2026-03-23 10:00:00", " S1", BALLS), line("2026-03-23 10:59:59", "S1 ", revenue=50.0),
                  line("2026-03-24 10:00:00", product=BALLS)) == set()
    # the store still sells an hour later; equal lines count each, returns do not
    assert arrive(*[line("2026-03-23 11:00:00", revenue=20.0)] * 2, line("2026-03-23 11:30:00", is_return=True, revenue=-9.0),
                  line("2026-03-24 12:00:00", revenue=7.0)) == {("23", "10:00", "11:00", None, 90.0), ("24", "10:00", "11:00", None, 7.0)}
    # a late sale of the ingredient at 10:30 refutes the first alert; one at 13:00 ends the second
    assert arrive(line("2026-03-23 10:30:00", product=BALLS), line("2026-03-24 13:00:00", product=BALLS)) == {("24", "10:00", "11:00", "13:00", 7.0)}
    # nothing new: a restart changes nothing
    start_stockout_alerts(spark, landing, table, checkpoint).awaitTermination()
    assert read_stockout_alerts(spark, table).count() == 1


def test_no_sale_yet(spark, tmp_path):
    assert read_stockout_alerts(spark, str(tmp_path / "none")).collect() == []


def test_busy_day_takes_linear_time(spark):
    """A store-day with a sale in every second: 40,000 times, every other one of the ingredient until noon."""
    start = F.lit("2026-03-23 06:00:00").cast("timestamp_ntz")
    times = spark.range(40_000).select(
        F.lit("S1").alias("store"), F.lit("2026-03-23").cast("date").alias("date"),
        F.timestamp_add("SECOND", F.col("id").cast("int"), start).alias("datetime"),
        F.lit(1).cast("decimal(38,6)").alias("revenue"), ((F.col("id") % 2 == 0) & (F.col("id") <= 21_600)).alias("marker"))
    began = time.monotonic()
    alert = stockout_alerts(times).collect()
    assert [(f"{r.last_sale:%H:%M}", r.resumed_at, r.revenue) for r in alert] == [("12:00", None, 18_399.0)]
    assert time.monotonic() - began < 10
