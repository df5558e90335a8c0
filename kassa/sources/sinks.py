"""Writers for the stored tables: range replacement, snapshot replacement, append, CSV export.

Stored tables are Parquet datasets partitioned by ``date`` (or by the snapshot stamp). A
refresh writes its batch with dynamic partition overwrite, so only the batch's partitions are
replaced; partitions of the range that the batch no longer has are then overwritten with an
empty write. Both steps are idempotent, so a rerun after a failure at any point converges to
the state of one clean run. Writes are rebalanced by the partition column: adaptive execution
splits a heavy date into several files and merges light ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kassa.functions.periods import as_date, date_range_filter
from kassa.session import materialised
from kassa.sources.tables import path_exists


def _partition_values(spark: SparkSession, path: str, schema: T.StructType, column: str, cond) -> list:
    if not path_exists(spark, path):
        return []
    existing = spark.read.schema(schema).parquet(path).filter(cond).select(column).distinct()
    return [r[0] for r in existing.collect()]


def _clear_partition(spark: SparkSession, path: str, schema: T.StructType, spec: dict) -> None:
    """Overwrite one partition folder with an empty write (zero rows remain)."""
    data_fields = [f for f in schema.fields if f.name not in spec]
    sub = "/".join(f"{k}={v}" for k, v in spec.items())
    empty = spark.createDataFrame([], T.StructType(data_fields))
    empty.write.mode("overwrite").parquet(f"{path}/{sub}")


def _overwrite_partitions(df: DataFrame, path: str, columns: list) -> None:
    (df.hint("rebalance", *columns).write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic").partitionBy(*columns).parquet(path))


def replace_date_range(spark: SparkSession, batch: DataFrame, path: str, date_from, date_to,
                       quarantine_path: str | None = None, column: str = "date") -> None:
    """Make the stored table's rows in [date_from, date_to] exactly the batch's in-range rows.

    Out-of-range batch rows are never stored in the table; with ``quarantine_path`` they are
    written there, otherwise they are an error. The quarantine has a partition ``refreshed`` for each
    refreshed range and a refresh replaces only its own, so reruns repeat nothing and no range loses
    what another one put aside. The batch is computed once, however costly it is.
    """
    batch = materialised(batch, "refresh")
    d_from, d_to = as_date(date_from), as_date(date_to)
    in_range = date_range_filter(F.col(column), d_from, d_to)
    if quarantine_path is not None:
        outside = batch.filter(~in_range | F.col(column).isNull())
        outside.write.mode("overwrite").parquet(f"{quarantine_path}/refreshed={d_from}_{d_to}")
    elif batch.filter(~in_range | F.col(column).isNull()).limit(1).count() > 0:
        raise ValueError(f"batch has rows outside {d_from}..{d_to}")
    kept = batch.filter(in_range)
    _overwrite_partitions(kept, path, [column])
    written = set(_partition_values(spark, path, batch.schema, column, in_range))
    fresh = {r[0] for r in kept.select(column).distinct().collect()}
    for stale in sorted(written - fresh):
        _clear_partition(spark, path, batch.schema, {column: stale})


def replace_snapshot(spark: SparkSession, batch: DataFrame, path: str, stamp: dict) -> None:
    """Replace only the rows of one snapshot stamp (e.g. year, month, half)."""
    columns = list(stamp)
    _overwrite_partitions(batch, path, columns)
    if batch.limit(1).count() == 0 and path_exists(spark, path):
        _clear_partition(spark, path, batch.schema, stamp)


def replace_snapshots(spark: SparkSession, batch: DataFrame, path: str, columns: list, stamps: list) -> None:
    """Replace the rows of all ``stamps`` (values of ``columns``) in one write; those without a row in the batch end up empty."""
    _overwrite_partitions(batch, path, columns)
    kept = {tuple(r) for r in batch.select(*columns).distinct().collect()}
    for stale in sorted(set(stamps) - kept):
        if path_exists(spark, path):
            _clear_partition(spark, path, batch.schema, dict(zip(columns, stale, strict=True)))


def append_rows(batch: DataFrame, path: str, partition_by=("date",)) -> None:
    """Append to a stored table, laid out like it (partitioned by ``partition_by``).

    A task sorts its rows by partition before it writes them; rebalanced, its share stays small however large the batch is.
    """
    if partition_by:
        batch.hint("rebalance", *partition_by).write.mode("append").partitionBy(*partition_by).parquet(path)
    else:
        batch.write.mode("append").parquet(path)


def export_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """UTF-8 CSV with a header; timestamps keep microseconds. ``path`` must not exist yet.

    Texts are written as they are, outer spaces included; quotes inside them are doubled, as spreadsheets expect.
    """
    out = df.coalesce(1) if single_file else df
    (out.write.option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        .option("escape", '"').option("header", True).option("encoding", "UTF-8")
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
        .option("timestampFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
        .option("dateFormat", "yyyy-MM-dd").csv(path))


def replace_dates(batch: DataFrame, path: str) -> None:
    """Replace exactly the dates that the batch holds rows for; all others stay."""
    _overwrite_partitions(batch, path, ["date"])


def replace_listed_dates(spark: SparkSession, batch: DataFrame, path: str, dates: list) -> None:
    """Replace the rows of all ``dates``; those without a row in the batch end up empty, and other dates stay."""
    _overwrite_partitions(batch, path, ["date"])
    kept = {r[0] for r in batch.select("date").distinct().collect()}
    for stale in sorted(set(dates) - kept):
        _clear_partition(spark, path, batch.schema, {"date": stale})
