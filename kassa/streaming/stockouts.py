"""Live stock-out alerts over an append-only stream of lines, in any order.

Each micro-batch adds its sale times to a folder of its own and then renews the alerts of the dates it has lines for, from all sale times
of those dates. So alerts appear while the stream runs, and late lines correct or withdraw them. A micro-batch that is
replayed after a restart writes the same files again, which neither loses nor repeats an alert.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from kassa.operators.stockouts import sale_times, stockout_alerts
from kassa.session import materialised
from kassa.sources.schemas import TXN_LINES
from kassa.sources.sinks import replace_listed_dates
from kassa.sources.tables import path_exists

TIMES = T.StructType([
    T.StructField("store", T.StringType()), T.StructField("datetime", T.TimestampNTZType()),
    T.StructField("revenue", T.DecimalType(38, 6)), T.StructField("marker", T.BooleanType()),
    T.StructField("date", T.DateType()), T.StructField("batch", T.LongType())])
ALERTS = T.StructType([
    T.StructField("store", T.StringType()), T.StructField("date", T.DateType()), T.StructField("last_sale", T.TimestampNTZType()),
    T.StructField("alert_at", T.TimestampNTZType()), T.StructField("resumed_at", T.TimestampNTZType()),
    T.StructField("revenue", T.DoubleType())])


def _renew(table: str):
    def write(lines: DataFrame, batch_id: int) -> None:
        spark = lines.sparkSession
        times = sale_times(lines).withColumn("batch", F.lit(batch_id).cast("bigint"))
        (times.hint("rebalance", "date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
              .partitionBy("date", "batch").parquet(f"{table}/times"))
        seen = spark.read.schema(TIMES).parquet(f"{table}/times")
        dates = [r.date for r in seen.filter(F.col("batch") == batch_id).select("date").distinct().collect()]  # days, not lines
        if dates:
            alerts = stockout_alerts(seen.filter(F.col("date").isin(dates) & (F.col("batch") <= batch_id)))
            replace_listed_dates(spark, materialised(alerts, "alerts"), f"{table}/alerts", dates)
    return write


def start_stockout_alerts(spark: SparkSession, landing: str, table: str, checkpoint: str, available_now: bool = True,
                          max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Watch the line files landing in a folder and keep the alerts under ``table`` up to date."""
    reader = spark.readStream.schema(TXN_LINES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = reader.parquet(landing).writeStream.option("checkpointLocation", checkpoint).foreachBatch(_renew(table))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_stockout_alerts(spark: SparkSession, table: str) -> DataFrame:
    """The alerts as they stand; none before the first sale."""
    if not path_exists(spark, f"{table}/alerts"):
        return spark.createDataFrame([], ALERTS)
    return spark.read.schema(ALERTS).parquet(f"{table}/alerts").select(*ALERTS.fieldNames())
