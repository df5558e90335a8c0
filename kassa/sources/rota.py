"""Rota sheets as downloaded: a header row of '<store> - <shift>' labels over dated rows of names.

The grid is unpivoted by position: the header cells and the data cells are exploded with their
column index and joined on (sheet, snapshot, index), an equi-join. Spark never needs the labels
as column names, so repeated and blank labels need no renaming.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kassa.functions.text import strip_ws

HELPER_PREFIXES = ("Unnamed", "проверка")
DATE_FORMAT = "dd.MM.yyyy"


def _distinct_rows(rows: DataFrame) -> DataFrame:
    return rows.dropDuplicates(["sheet_id", "snapshot_date", "row_no"])


def rota_columns(rows: DataFrame, helper_prefixes=HELPER_PREFIXES) -> DataFrame:
    """Header labels at positions >= 1 that are rota columns, split into store and shift."""
    header = _distinct_rows(rows).filter(F.col("row_no") == 0).select(
        "sheet_id", "snapshot_date", F.posexplode("cells").alias("ordinal", "label"))
    label = F.col("label")
    trimmed = strip_ws(label)
    helper = F.lit(False)
    for prefix in helper_prefixes:
        helper = helper | trimmed.startswith(prefix)
    header = header.filter((F.col("ordinal") >= 1) & label.isNotNull() & (trimmed != "") & ~helper)
    has_sep = label.contains(" - ")
    left = F.regexp_extract(label, r"(?s)^(.*) - (.*)$", 1)
    right = F.regexp_extract(label, r"(?s)^(.*) - (.*)$", 2)
    return header.select(
        "sheet_id", "snapshot_date", F.col("ordinal").cast("int").alias("ordinal"),
        F.when(has_sep, strip_ws(left)).otherwise(trimmed).alias("store"),
        F.when(has_sep, strip_ws(right)).alias("shift"),
    )


def unpivot_rota(rows: DataFrame, date_format: str = DATE_FORMAT, helper_prefixes=HELPER_PREFIXES) -> DataFrame:
    """One row per non-blank staff cell of a dated row: sheet, snapshot, row, position, store, shift, name."""
    data = _distinct_rows(rows).filter(F.col("row_no") >= 1).select(
        "sheet_id", "snapshot_date", "row_no",
        F.try_to_date(F.try_element_at("cells", F.lit(1)), date_format).alias("date"),
        F.posexplode("cells").alias("ordinal", "employee"))
    data = data.filter(F.col("date").isNotNull() & (F.col("ordinal") >= 1)
                       & F.col("employee").isNotNull() & (strip_ws(F.col("employee")) != ""))
    data = data.withColumn("ordinal", F.col("ordinal").cast("int"))
    cols = rota_columns(rows, helper_prefixes)
    return data.join(cols, ["sheet_id", "snapshot_date", "ordinal"]).select(
        "sheet_id", "snapshot_date", "row_no", "ordinal", "date", "store", "shift", "employee")


def covered_dates(rows: DataFrame, date_format: str = DATE_FORMAT) -> DataFrame:
    """The dates for which each download has a row, with or without staff."""
    date = F.try_to_date(F.try_element_at("cells", F.lit(1)), date_format)
    return rows.filter(F.col("row_no") >= 1).select("sheet_id", "snapshot_date", date.alias("date")).filter(
        F.col("date").isNotNull()).distinct()


def latest_downloads(rows: DataFrame) -> DataFrame:
    """Only the rows of each sheet's latest snapshot."""
    latest = rows.groupBy("sheet_id").agg(F.max("snapshot_date").alias("snapshot_date"))
    return rows.join(latest, ["sheet_id", "snapshot_date"], "left_semi")


def stamp_snapshot(unpivoted: DataFrame, as_of=None) -> DataFrame:
    """Schedule rows stamped with the snapshot's year, month and half (day <= 15 is the first).

    The snapshot is that of ``as_of``, or of each row's own download if no date is given.
    """
    from kassa.functions.periods import as_date

    day = F.col("snapshot_date") if as_of is None else F.lit(as_date(as_of))
    return unpivoted.select(
        "date", "store", "shift", "employee",
        F.year(day).alias("snapshot_year"),
        F.month(day).alias("snapshot_month"),
        F.when(F.dayofmonth(day) <= 15, 1).otherwise(2).alias("snapshot_half"),
    )
