"""Who was planned for each shift in which rota download, and at what notice that changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kassa.functions.text import strip_ws
from kassa.sources.rota import covered_dates, unpivot_rota

POST = ["sheet_id", "date", "store", "shift"]


def rota_history(rows: DataFrame) -> DataFrame:
    """One row per post, employee and unbroken stay on the post, over all downloads of a sheet.

    The downloads that cover a date are numbered. Someone is on a post without a break as long as those numbers follow each
    other, so a person taken off and put back has two rows. Notice is counted in days before the shift, negative after it.
    """
    day = Window.partitionBy("sheet_id", "date")
    downloads = covered_dates(rows).select(
        "sheet_id", "date", "snapshot_date", F.row_number().over(day.orderBy("snapshot_date")).alias("_n"),
        F.lead("snapshot_date").over(day.orderBy("snapshot_date")).alias("_next"))
    planned = unpivot_rota(rows).withColumn("employee", strip_ws(F.col("employee"))).filter(F.col("employee") != "-")
    planned = planned.select(*POST, "employee", "snapshot_date").distinct().join(downloads, ["sheet_id", "date", "snapshot_date"])
    person = Window.partitionBy(*POST, "employee").orderBy("snapshot_date")
    stays = planned.withColumn("_stay", F.col("_n") - F.row_number().over(person)).groupBy(*POST, "employee", "_stay").agg(
        F.min("snapshot_date").alias("known_from"), F.max_by("_next", "_n").alias("known_to"), F.min("_n").alias("_first"))
    initial = F.col("_first") == 1
    return stays.select(
        *POST, "employee", "known_from", "known_to", initial.alias("initial"),
        F.when(~initial, F.date_diff("date", "known_from")).alias("added_notice"),
        F.date_diff("date", "known_to").alias("removed_notice"))
