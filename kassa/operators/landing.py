"""Whether a fetch of the order service landed completely."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kassa.operators.ingest import distinct_pages


def point_pages(pages: DataFrame, points: DataFrame) -> DataFrame:
    """Per sales point: its landed pages and orders, and which page numbers are missing.

    Page 0 is due for every point; a page with orders that announces more makes the next one due. The first
    missing page is the lowest successor of a landed page (or page 0) that has not landed itself.
    """
    n_orders = F.greatest(F.coalesce(F.size("orders"), F.lit(0)), F.lit(0))
    due = F.when((n_orders > 0) & F.coalesce("outcome.hasMore", F.lit(False)), F.col("page_no") + 1).otherwise(F.col("page_no"))
    landed = distinct_pages(pages).select("point_id", "page_no", n_orders.alias("orders"), due.alias("due")).groupBy(
        "point_id", "page_no").agg(F.count("*").alias("pages"), F.sum("orders").alias("orders"), F.max("due").alias("due"))
    per_point = landed.groupBy("point_id").agg(
        F.sum("pages").alias("pages"), F.sum("orders").alias("orders"), F.count("*").alias("numbers"), F.max("due").alias("due"))
    known = points.select("point_id", "store").join(per_point, "point_id", "full")
    wanted = known.select("point_id", F.lit(0).alias("page_no")).unionByName(
        landed.select("point_id", (F.col("page_no") + 1).alias("page_no")))
    first = wanted.join(landed, ["point_id", "page_no"], "left_anti").groupBy("point_id").agg(F.min("page_no").alias("first"))
    missing = F.coalesce("due", F.lit(0)) + 1 - F.coalesce("numbers", F.lit(0))
    return known.join(first, "point_id", "left").withColumn("missing", missing.cast("bigint")).select(
        "point_id", "store", F.coalesce("pages", F.lit(0)).cast("bigint").alias("pages"),
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"), "missing",
        F.when(F.col("missing") > 0, F.col("first")).cast("int").alias("first_missing"), (F.col("missing") == 0).alias("complete"))
