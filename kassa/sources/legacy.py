"""The old spreadsheet's daily sales, as exported to CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kassa.sources.schemas import LEGACY_SALES


def read_legacy_csv(spark: SparkSession, path: str) -> DataFrame:
    """UTF-8 with the header date,store,cash,total. Outer spaces and quotes of names stay, and empty cells are null.

    A file with other columns is refused.
    """
    return (spark.read.schema(LEGACY_SALES).option("header", True).option("enforceSchema", False)
            .option("escape", '"').option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("dateFormat", "yyyy-MM-dd").option("mode", "FAILFAST").csv(path))
