"""Reading tables, walking Arrow batches and storing intermediate results for the jobs of this package."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from kassa.session import checkpoint_root


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def new_path(spark: SparkSession, label: str) -> str:
    """A path in the cluster's shared folder that nothing else uses."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write a result to the shared folder and read it back.

    Later steps then start from files that every executor can read, so a lost executor costs no
    recomputation of what came before.
    """
    path = new_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def rows(batch: pa.RecordBatch, size: int = 128) -> Iterator[tuple]:
    """The rows of a batch as tuples, turning a few at a time into Python objects."""
    for at in range(0, batch.num_rows, size):
        part = batch.slice(at, size)
        yield from zip(*(column.to_pylist() for column in part.columns), strict=True)


def batches(schema: pa.Schema, records: Iterator[tuple], size: int = 4096) -> Iterator[pa.RecordBatch]:
    """Tuples gathered into record batches of a schema."""
    held: list[tuple] = []
    for record in records:
        held.append(record)
        if len(held) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held, strict=True), schema, strict=True)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held, strict=True), schema, strict=True)], schema=schema)
