"""The hand-kept product hierarchy sheet as an enrichment dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

REQUIRED = ("product_ru", "category", "subcategory", "product")


def product_dimension(sheet: DataFrame) -> DataFrame:
    """Rows with status 'mapped' (when the sheet has a status column), renamed for joins.

    product = raw sold name, product_en = English name, featured null -> 0. Repeats are kept;
    the joins pick one row per key.
    """
    missing = [c for c in REQUIRED if c not in sheet.columns]
    if missing:
        raise ValueError(f"product hierarchy lacks columns {missing}")
    if "status" in sheet.columns:
        sheet = sheet.filter(F.col("status") == "mapped")
    variant = F.col("variant") if "variant" in sheet.columns else F.lit(None).cast("string")
    featured = F.col("featured") if "featured" in sheet.columns else F.lit(None)
    return sheet.select(
        F.col("product_ru").alias("product"),
        "category", "subcategory",
        F.col("product").alias("product_en"),
        variant.alias("variant"),
        F.coalesce(featured.cast("int"), F.lit(0)).alias("featured"),
    )


def read_hierarchy_csv(spark: SparkSession, path: str) -> DataFrame:
    """The sheet as exported to CSV (UTF-8, optional BOM), all columns as text, featured as int."""
    df = spark.read.option("header", True).option("encoding", "UTF-8").csv(path)
    first = df.columns[0]
    if first.startswith("﻿"):
        df = df.withColumnRenamed(first, first.lstrip("﻿"))
    if "featured" in df.columns:
        df = df.withColumn("featured", F.col("featured").try_cast("int"))
    return df
