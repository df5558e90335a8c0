"""Live daily channel sales over an append-only stream of lines.

A streaming aggregation keeps one exact decimal sum per (date, store, channel) in the state
store; there is no watermark, so late lines for any past date still update their row. Each
micro-batch writes only the rows it changed, into its own ``epoch=<id>`` partition; a replayed
batch rewrites the same partition with the same rows, so the sink is exactly-once. Readers take
the latest epoch per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kassa.functions.money import exact_sum, round_even_long
from kassa.operators.rollups import payment_channel
from kassa.sources.schemas import TXN_LINES

KEY = ["date", "store", "payment_type"]


def daily_sales_updates(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(TXN_LINES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = reader.parquet(landing)
    return lines.groupBy(
        "date", F.col("store_name").alias("store"),
        payment_channel(F.col("online"), F.col("transaction_type")).alias("payment_type"),
    ).agg(exact_sum("revenue").alias("revenue_exact"))


def _write_epoch(sink: str):
    def write(batch: DataFrame, epoch_id: int) -> None:
        (batch.withColumn("epoch", F.lit(epoch_id).cast("bigint")).write.mode("overwrite")
              .option("partitionOverwriteMode", "dynamic").partitionBy("epoch").parquet(sink))
    return write


def start_daily_sales(spark: SparkSession, landing: str, sink: str, checkpoint: str, available_now: bool = True,
                      max_files_per_trigger: int | None = None) -> StreamingQuery:
    updates = daily_sales_updates(spark, landing, max_files_per_trigger)
    writer = (updates.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(_write_epoch(sink)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_daily_sales(spark: SparkSession, sink: str) -> DataFrame:
    """Current daily channel rows: the latest written value of each key, rounded half to even."""
    rows = spark.read.parquet(sink)
    latest = rows.groupBy(*KEY).agg(F.max_by("revenue_exact", "epoch").alias("revenue_exact"))
    return latest.select(*KEY, round_even_long(F.col("revenue_exact")).alias("revenue"))
