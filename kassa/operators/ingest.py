"""Landed order pages -> orders -> signed item and modifier lines.

The order service returns pages of up to 200 orders; a page may land twice. Pages are
deduplicated on ``page_id`` (one shuffle keyed by page), then everything else is a narrow
``explode`` / ``inline`` chain plus a join to the terminal map, which Spark broadcasts
automatically while it stays under ``spark.sql.autoBroadcastJoinThreshold``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kassa import settings
from kassa.sources.schemas import LINE_COLUMNS


def distinct_pages(pages: DataFrame) -> DataFrame:
    """One row per landed page; identical re-landings collapse."""
    return pages.dropDuplicates(["page_id"])


def page_orders(pages: DataFrame) -> DataFrame:
    """One row per order of each distinct page, unfiltered, with its position in the page."""
    exploded = distinct_pages(pages).select(
        "page_id", "point_id", "page_no", F.col("outcome.hasMore").alias("has_more"),
        F.posexplode("orders").alias("order_pos", "o"),
    )
    o = F.col("o")
    return exploded.select(
        "page_id", "point_id", "page_no", F.col("order_pos").cast("int").alias("order_pos"),
        o.Number.alias("number"),
        o.DateWTZ.alias("date_wtz"),
        o.CustomerName.alias("customer_name"),
        F.coalesce(o.Deleted, F.lit(False)).alias("deleted"),
        F.coalesce(o.Return, F.lit(False)).alias("is_return"),
        F.coalesce(F.size(o.Payments), F.lit(0)).cast("int").alias("n_payments"),
        F.coalesce(F.size(o.SaleNomenclatures), F.lit(0)).cast("int").alias("n_items"),
        "has_more",
    ).withColumn("n_payments", F.greatest("n_payments", F.lit(0))).withColumn(
        "n_items", F.greatest("n_items", F.lit(0)))


def kept_orders(pages: DataFrame) -> DataFrame:
    """Orders that become lines: not deleted and with at least one item. Column ``o`` holds the order."""
    orders = distinct_pages(pages).select(F.explode("orders").alias("o"))
    return orders.filter(
        ~F.coalesce(F.col("o.Deleted"), F.lit(False))
        & (F.coalesce(F.size("o.SaleNomenclatures"), F.lit(0)) > 0)
    )


def first_payment_terminal(o: Column) -> Column:
    """Terminal of the first payment, or 'Non-Fiscal' when absent, null or empty."""
    kkt = F.try_element_at(o.Payments, F.lit(1)).KKTNumber
    return F.when(kkt.isNull() | (kkt == ""), F.lit(settings.NON_FISCAL)).otherwise(kkt)


def _nz_or(a: Column, b: Column) -> Column:
    """``a`` unless null or 0, else ``b``; null counts as 0."""
    return F.coalesce(F.when(a != 0, a), b, F.lit(0.0))


def tender_type(o: Column, online: Column) -> Column:
    """Online by customer name; else from the first payment only."""
    p = F.try_element_at(o.Payments, F.lit(1))
    bank = _nz_or(p.BankSum, p.PayBank)
    cash = _nz_or(p.CashSum, p.PayCash)
    no_payments = F.coalesce(F.size(o.Payments), F.lit(0)) <= 0
    return (
        F.when(online, "Online")
        .when(no_payments, settings.NON_FISCAL)
        .when((bank > 0) & (cash > 0), "Mixed")
        .when(bank > 0, "Card")
        .when(cash > 0, "Cash")
        .when(F.coalesce(p.Nonfiscal, F.lit(False)), settings.NON_FISCAL)
        .otherwise("Unknown")
    )


def is_online(customer_name: Column, keyword: str = settings.ONLINE_KEYWORD) -> Column:
    return F.coalesce(F.lower(customer_name).contains(keyword), F.lit(False))


def resolve_store(df: DataFrame, terminals: DataFrame, rnm: str = "rnm") -> DataFrame:
    """Add ``store_name``: mapped store of a configured terminal, else UNKNOWN_ + last four chars."""
    mapping = terminals.filter(F.col("in_config")).select(
        F.col("rnm").alias("_map_rnm"), F.col("store").alias("_map_store"))
    joined = df.join(mapping, F.col(rnm) == F.col("_map_rnm"), "left")
    return joined.withColumn(
        "store_name",
        F.coalesce(F.col("_map_store"), F.concat(F.lit(settings.UNKNOWN_PREFIX), F.right(F.col(rnm), F.lit(4)))),
    ).drop("_map_rnm", "_map_store")


def order_header(orders: DataFrame, terminals: DataFrame) -> DataFrame:
    """Order-level fields shared by all its lines: terminal, store, tender, customer, sign."""
    o = F.col("o")
    customer = F.coalesce(o.CustomerName, F.lit(""))
    online = is_online(customer)
    stamp = F.regexp_extract(o.DateWTZ, r"^(\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(?:\.\d+)?)", 1)
    with_fields = orders.select(
        "o",
        stamp.try_cast("timestamp_ntz").alias("datetime"),
        o.Number.alias("order_number"),
        first_payment_terminal(o).alias("rnm"),
        tender_type(o, online).alias("transaction_type"),
        customer.alias("customer_name"),
        online.alias("online"),
        F.coalesce(o.Return, F.lit(False)).alias("is_return"),
    )
    return resolve_store(with_fields, terminals)


def flatten_order_lines(orders: DataFrame, terminals: DataFrame) -> DataFrame:
    """Kept orders -> one line per item, then one per modifier position (free ones too).

    Modifier quantity is its own, not multiplied by the item's. Revenue is price x qty minus the
    discount; for online orders the line's revenue is the commission, i.e. the discount itself.
    """
    head = order_header(orders, terminals)

    def as_line(x: Column, topping: bool) -> Column:
        return F.struct(
            x.Name.alias("product"), x.Quantity.alias("q"), x.CatalogPrice.alias("price"),
            x.CheckDiscount.alias("check_discount"), x.TotalDiscount.alias("total_discount"),
            F.lit(topping).alias("is_topping"),
        )

    per_item = F.transform(
        F.col("o.SaleNomenclatures"),
        lambda item: F.concat(
            F.array(as_line(item, False)),
            F.transform(
                F.filter(F.coalesce(item.Positions, F.array()), lambda p: F.coalesce(p.IsModifier, F.lit(False))),
                lambda p: as_line(p, True),
            ),
        ),
    )
    lines = head.select(
        "datetime", "order_number", "store_name", "rnm", "transaction_type", "customer_name",
        "online", "is_return", F.inline(F.flatten(per_item)),
    )
    sign = F.when(F.col("is_return"), F.lit(-1.0)).otherwise(F.lit(1.0))
    q = F.coalesce(F.col("q"), F.lit(0.0))
    price = F.coalesce(F.col("price"), F.lit(0.0))
    discount = _nz_or(F.col("check_discount"), F.col("total_discount"))
    revenue = F.when(F.col("online"), discount * sign).otherwise((price * q - discount) * sign)
    return lines.select(
        "datetime",
        F.col("datetime").cast("date").alias("date"),
        "order_number", "store_name", "rnm", "transaction_type", "customer_name", "online",
        "product", "is_return", "is_topping",
        (q * sign).alias("qty"),
        revenue.alias("revenue"),
        discount.alias("discount_amount"),
    ).select(*LINE_COLUMNS)


def order_lines(pages: DataFrame, terminals: DataFrame) -> DataFrame:
    """Pages straight to lines: distinct pages, kept orders, flattened."""
    return flatten_order_lines(kept_orders(pages), terminals)


def orders_per_terminal(pages: DataFrame, terminals: DataFrame) -> DataFrame:
    """Kept orders counted per (rnm, store_name)."""
    head = order_header(kept_orders(pages), terminals)
    return head.groupBy("rnm", "store_name").agg(F.count(F.lit(1)).alias("orders"))


def orders_per_tender(pages: DataFrame, terminals: DataFrame) -> DataFrame:
    """Kept orders counted per tender type."""
    head = order_header(kept_orders(pages), terminals)
    return head.groupBy("transaction_type").agg(F.count(F.lit(1)).alias("orders"))
