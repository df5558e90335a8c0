"""Continuous ingest: landed order pages -> line table.

The same operators as the batch flattening run on a file stream. ``dropDuplicates`` on
``page_id`` keeps the ids already seen in the checkpointed state store, so a page landed twice,
in any batch, adds nothing. The Parquet file sink commits each micro-batch through its
metadata log, so a restart from the checkpoint neither loses nor repeats a line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from kassa.operators import ingest
from kassa.sources.schemas import LINE_COLUMNS, ORDER_PAGES, TXN_LINES


def order_lines_stream(spark: SparkSession, landing: str, terminals: DataFrame,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(ORDER_PAGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return ingest.order_lines(reader.parquet(landing), terminals)


def start_order_lines(spark: SparkSession, landing: str, terminals: DataFrame, sink: str, checkpoint: str,
                      available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    lines = order_lines_stream(spark, landing, terminals, max_files_per_trigger)
    writer = (lines.writeStream.format("parquet").outputMode("append")
              .option("path", sink).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_lines(spark: SparkSession, sink: str) -> DataFrame:
    """The committed lines of the sink (only files listed in its metadata log)."""
    return spark.read.schema(TXN_LINES).parquet(sink).select(*LINE_COLUMNS)
