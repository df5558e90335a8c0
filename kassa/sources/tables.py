"""Access to a folder of tables, one Parquet dataset per table.

A table named ``t`` under ``root`` is ``root/t.parquet`` (a file or a folder of part files,
possibly partitioned by ``date``) or ``root/t``. Tables are read with their declared schema so
that the plan never infers types and column pruning reaches the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from kassa.functions.periods import date_range_filter
from kassa.sources.schemas import SCHEMAS


class MissingTableError(FileNotFoundError):
    """Raised when a named table does not exist."""


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists in the file system that Spark reads it from."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(jpath)


def table_path(spark: SparkSession, root: str, name: str) -> str:
    root = root.rstrip("/")
    for candidate in (f"{root}/{name}.parquet", f"{root}/{name}"):
        if path_exists(spark, candidate):
            return candidate
    raise MissingTableError(f"table '{name}' not found under {root}")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` of ``root`` with its declared schema (if it has one)."""
    path = table_path(spark, root, name)
    reader = spark.read
    schema = SCHEMAS.get(name)
    try:
        if schema is not None:
            df = reader.schema(schema).parquet(path)
        else:
            df = reader.parquet(path)
    except AnalysisException as exc:
        raise MissingTableError(f"table '{name}' could not be read at {path}: {exc}") from exc
    return df


def read_path(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a stored table at an explicit path with the schema of ``name``."""
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def scan_date_range(df: DataFrame, date_from=None, date_to=None, column: str = "date") -> DataFrame:
    """Inclusive date scan; either bound optional. On a date-partitioned table this prunes partitions."""
    return df.filter(date_range_filter(F.col(column), date_from, date_to))


class Tables:
    """Lazy accessors for the chain's tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)

    def lines(self, date_from=None, date_to=None) -> DataFrame:
        return scan_date_range(self.txn_lines, date_from, date_to)
