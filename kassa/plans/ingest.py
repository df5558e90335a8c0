"""Landed order pages: orders, lines, terminals and tenders; the refresh of the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassa.functions.periods import as_date, date_range_filter
from kassa.operators import ingest, landing, rollups
from kassa.session import materialised
from kassa.settings import UNKNOWN_PREFIX
from kassa.sources.schemas import SCHEMAS
from kassa.sources.sinks import append_rows, replace_date_range, replace_dates
from kassa.sources.tables import Tables

LINES_RANGE = ("2026-03-23", "2026-04-05")
ROLLUP_RANGE = ("2026-03-23", "2026-03-29")


def order_page_orders(spark: SparkSession, root: str) -> DataFrame:
    """One row per order of each distinct landed page."""
    return ingest.page_orders(Tables(spark, root).order_pages)


def order_lines_flat(spark: SparkSession, root: str) -> DataFrame:
    """Every kept order of the landed pages as signed item and modifier lines."""
    t = Tables(spark, root)
    return ingest.order_lines(t.order_pages, t.terminals)


def order_store_resolution(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return ingest.orders_per_terminal(t.order_pages, t.terminals)


def order_tender_type(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return ingest.orders_per_tender(t.order_pages, t.terminals)


def _read_stored(spark: SparkSession, path: str, name: str) -> DataFrame:
    schema = SCHEMAS[name]
    df = spark.read.schema(schema).parquet(path)
    return df.select(*schema.fieldNames())


def refresh_lines(spark: SparkSession, pages: DataFrame, terminals: DataFrame, line_table: str,
                  date_from=LINES_RANGE[0], date_to=LINES_RANGE[1], quarantine: str | None = None) -> DataFrame:
    """Flatten the pages and replace exactly [date_from, date_to] of the stored line table.

    Lines dated outside the range go to ``quarantine``. Returns the stored table read back.
    """
    batch = ingest.order_lines(pages, terminals)
    replace_date_range(spark, batch, line_table, date_from, date_to, quarantine_path=quarantine)
    return _read_stored(spark, line_table, "txn_lines")


def refresh_daily(spark: SparkSession, line_table: str, daily_table: str,
                  date_from=ROLLUP_RANGE[0], date_to=ROLLUP_RANGE[1]) -> DataFrame:
    """Rebuild the dense daily channel rows of the range from the stored lines. Returns the range read back."""
    lines = _read_stored(spark, line_table, "txn_lines")
    batch = rollups.daily_channel_sales_dense(lines, date_from, date_to)
    replace_date_range(spark, batch, daily_table, date_from, date_to)
    return _read_stored(spark, daily_table, "daily_sales").filter(
        date_range_filter(F.col("date"), date_from, date_to))


def refresh_products(spark: SparkSession, line_table: str, product_table: str,
                     date_from=ROLLUP_RANGE[0], date_to=ROLLUP_RANGE[1]) -> DataFrame:
    lines = _read_stored(spark, line_table, "txn_lines").filter(date_range_filter(F.col("date"), date_from, date_to))
    batch = rollups.daily_product_sales(lines)
    replace_date_range(spark, batch, product_table, date_from, date_to)
    return _read_stored(spark, product_table, "product_sales").filter(
        date_range_filter(F.col("date"), date_from, date_to))


def refresh_everything(spark: SparkSession, pages: DataFrame, terminals: DataFrame, tables_root: str,
                       date_from=LINES_RANGE[0], date_to=LINES_RANGE[1]) -> DataFrame:
    """Pages into the line table, then the daily channel and product rollups of the same range.

    ``tables_root`` holds ``txn_lines``, ``daily_sales``, ``product_sales`` and ``quarantine``.
    Every step replaces its range, so rerunning after a stop at any point ends in the state of
    one clean run. Returns the daily channel rows of the range.
    """
    root = tables_root.rstrip("/")
    refresh_lines(spark, pages, terminals, f"{root}/txn_lines", date_from, date_to, f"{root}/quarantine")
    refresh_products(spark, f"{root}/txn_lines", f"{root}/product_sales", date_from, date_to)
    return refresh_daily(spark, f"{root}/txn_lines", f"{root}/daily_sales", date_from, date_to)


def refresh_point_pages(spark: SparkSession, root: str) -> DataFrame:
    """Which sales points a broken-off fetch left incomplete, to know before refreshing from it."""
    t = Tables(spark, root)
    return landing.point_pages(t.partial_pages, t.sales_points)


def refresh_complete_stores(spark: SparkSession, pages: DataFrame, points: DataFrame, terminals: DataFrame, tables_root: str,
                            date_from=LINES_RANGE[0], date_to=LINES_RANGE[1]) -> DataFrame:
    """Refresh from a fetch that broke off, without losing what it did not bring.

    Only stores all of whose sales points landed completely have their stored lines of the range replaced. New lines of other
    stores or dates go to ``held_back``, where each range has its own partition. The daily tables follow from the stored lines,
    and a rerun ends in the same state. Returns the daily channel rows of the range.
    """
    root = tables_root.rstrip("/")
    in_range = date_range_filter(F.col("date"), date_from, date_to)
    landed = landing.point_pages(pages, points).filter(F.col("store").isNotNull())
    complete = landed.groupBy(F.col("store").alias("store_name")).agg(F.min("complete").alias("ready")).filter("ready")
    ready = materialised(complete.select("store_name", "ready"), "complete-stores")

    def marked(lines: DataFrame) -> DataFrame:
        return lines.join(ready, "store_name", "left").withColumn("ready", F.coalesce("ready", F.lit(False)))

    new = materialised(marked(ingest.order_lines(pages, terminals)).withColumn("taken", in_range & F.col("ready")), "new-lines")
    held = new.filter(~F.coalesce("taken", F.lit(False))).drop("ready", "taken")
    held.write.mode("overwrite").parquet(f"{root}/held_back/refreshed={as_date(date_from)}_{as_date(date_to)}")
    stored = _read_stored(spark, f"{root}/txn_lines", "txn_lines")
    kept = marked(stored.filter(in_range)).filter(~F.col("ready"))
    batch = kept.select(stored.columns).unionByName(new.filter("taken").select(stored.columns))
    replace_date_range(spark, batch, f"{root}/txn_lines", date_from, date_to)
    refresh_products(spark, f"{root}/txn_lines", f"{root}/product_sales", date_from, date_to)
    return refresh_daily(spark, f"{root}/txn_lines", f"{root}/daily_sales", date_from, date_to)


def merge_late_lines(spark: SparkSession, lines: DataFrame, tables_root: str, date_from=LINES_RANGE[0]) -> DataFrame:
    """Add the lines of late orders, dated before ``date_from``, that the stored line table does not hold yet.

    An order is known by its store, time and number. The daily tables of the touched dates are rebuilt first, from
    the stored and the new lines, and the lines are appended last: a run that stops before the end finds the same orders
    missing when it is repeated, and a run after a complete one adds nothing. Returns the daily channel rows of the
    touched dates.
    """
    root = tables_root.rstrip("/")
    late = materialised(lines.filter(F.col("date") < F.lit(as_date(date_from))), "late-lines")
    stored = _read_stored(spark, f"{root}/txn_lines", "txn_lines")

    def on_dates(df: DataFrame, dates: list) -> DataFrame:
        return df.filter(F.col("date").isin(dates)) if dates else df.limit(0)

    def dates_of(df: DataFrame) -> list:  # bounded by the days that orders can be late
        return [r.date for r in df.select("date").distinct().collect()]

    held = on_dates(stored, dates_of(late)).select("store_name", "datetime", "order_number").distinct().alias("held")
    same = [F.col(f"late.{c}").eqNullSafe(F.col(f"held.{c}")) for c in ("store_name", "datetime", "order_number")]
    new = materialised(late.alias("late").join(held, same, "left_anti"), "new-lines")
    touched = dates_of(new)
    if touched:
        both = on_dates(stored, touched).unionByName(new)
        replace_dates(rollups.daily_channels_by_date(both), f"{root}/daily_sales")
        replace_dates(rollups.daily_product_sales(both), f"{root}/product_sales")
        append_rows(new, f"{root}/txn_lines")
    return on_dates(_read_stored(spark, f"{root}/daily_sales", "daily_sales"), touched)


def merge_late_orders(spark: SparkSession, pages: DataFrame, terminals: DataFrame, tables_root: str,
                      date_from=LINES_RANGE[0]) -> DataFrame:
    """The late orders of landed pages into the stored tables."""
    return merge_late_lines(spark, ingest.order_lines(pages, terminals), tables_root, date_from)


def relabel_unknown_stores(spark: SparkSession, terminals: DataFrame, tables_root: str) -> DataFrame:
    """Give stored lines of unknown terminals the store names that ``terminals`` has by now.

    The daily tables of the touched dates are rebuilt first, from the corrected lines, and the lines are replaced last: a run
    that stops before the end finds the same lines when it is repeated, and a run after a complete one changes
    nothing. Returns the daily channel rows of the touched dates.
    """
    root = tables_root.rstrip("/")
    stored = _read_stored(spark, f"{root}/txn_lines", "txn_lines")
    names = terminals.groupBy("rnm").agg(F.min("store").alias("_store"))
    unknown = F.col("store_name").startswith(UNKNOWN_PREFIX)
    renamed = stored.filter(unknown).join(names, "rnm").filter(F.col("_store") != F.col("store_name"))
    dates = [r.date for r in renamed.select("date").distinct().collect()]  # bounded by the days stored
    daily = _read_stored(spark, f"{root}/daily_sales", "daily_sales")
    if not dates:
        return daily.limit(0)
    named = stored.filter(F.col("date").isin(dates)).join(names, "rnm", "left")
    store = F.when(unknown, F.coalesce("_store", "store_name")).otherwise(F.col("store_name"))
    lines = materialised(named.withColumn("store_name", store).select(stored.columns), "relabelled-lines")
    replace_dates(rollups.daily_channels_by_date(lines), f"{root}/daily_sales")
    replace_dates(rollups.daily_product_sales(lines), f"{root}/product_sales")
    replace_dates(lines, f"{root}/txn_lines")
    return _read_stored(spark, f"{root}/daily_sales", "daily_sales").filter(F.col("date").isin(dates))
