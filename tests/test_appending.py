"""Appends to stored tables are shared out by size. All rows are made up."""

from __future__ import annotations

from pyspark.sql import functions as F

from kassa.sources.sinks import append_rows


def test_large_date_is_shared_out(spark, tmp_path):
    table, setting = str(tmp_path / "table"), "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    rows = spark.range(0, 400_000, 1, 4).select(F.lit("2026-03-23").cast("date").alias("date"), F.xxhash64("id").alias("id"))
    spark.conf.set(setting, "256k")
    try:
        append_rows(rows.coalesce(1), table)
        append_rows(rows, table)
    finally:
        spark.conf.unset(setting)
    stored = spark.read.parquet(table)
    sizes = [r["count"] for r in stored.groupBy(F.input_file_name()).count().collect()]
    assert sum(sizes) == 800_000 and max(sizes) < 400_000
