"""Declared schemas of every table the jobs read or write."""

from __future__ import annotations

from pyspark.sql import types as T

LINE_COLUMNS = (
    "datetime", "date", "order_number", "store_name", "rnm", "transaction_type", "customer_name",
    "online", "product", "is_return", "is_topping", "qty", "revenue", "discount_amount",
)

TXN_LINES = T.StructType([
    T.StructField("datetime", T.TimestampNTZType()),
    T.StructField("date", T.DateType()),
    T.StructField("order_number", T.LongType()),
    T.StructField("store_name", T.StringType()),
    T.StructField("rnm", T.StringType()),
    T.StructField("transaction_type", T.StringType()),
    T.StructField("customer_name", T.StringType()),
    T.StructField("online", T.BooleanType()),
    T.StructField("product", T.StringType()),
    T.StructField("is_return", T.BooleanType()),
    T.StructField("is_topping", T.BooleanType()),
    T.StructField("qty", T.DoubleType()),
    T.StructField("revenue", T.DoubleType()),
    T.StructField("discount_amount", T.DoubleType()),
])

PAYMENT = T.StructType([
    T.StructField("KKTNumber", T.StringType()),
    T.StructField("BankSum", T.DoubleType()),
    T.StructField("PayBank", T.DoubleType()),
    T.StructField("CashSum", T.DoubleType()),
    T.StructField("PayCash", T.DoubleType()),
    T.StructField("Nonfiscal", T.BooleanType()),
])

POSITION = T.StructType([
    T.StructField("Name", T.StringType()),
    T.StructField("IsModifier", T.BooleanType()),
    T.StructField("Quantity", T.DoubleType()),
    T.StructField("CatalogPrice", T.DoubleType()),
    T.StructField("CheckDiscount", T.DoubleType()),
    T.StructField("TotalDiscount", T.DoubleType()),
])

ITEM = T.StructType([
    T.StructField("Name", T.StringType()),
    T.StructField("Quantity", T.DoubleType()),
    T.StructField("CatalogPrice", T.DoubleType()),
    T.StructField("CheckDiscount", T.DoubleType()),
    T.StructField("TotalDiscount", T.DoubleType()),
    T.StructField("Positions", T.ArrayType(POSITION)),
])

ORDER = T.StructType([
    T.StructField("Number", T.LongType()),
    T.StructField("DateWTZ", T.StringType()),
    T.StructField("CustomerName", T.StringType()),
    T.StructField("Deleted", T.BooleanType()),
    T.StructField("Return", T.BooleanType()),
    T.StructField("Payments", T.ArrayType(PAYMENT)),
    T.StructField("SaleNomenclatures", T.ArrayType(ITEM)),
])

ORDER_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("point_id", T.LongType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("orders", T.ArrayType(ORDER)),
    T.StructField("outcome", T.StructType([T.StructField("hasMore", T.BooleanType())])),
])

SALES_POINTS = T.StructType([
    T.StructField("point_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("store", T.StringType()),
])

TERMINALS = T.StructType([
    T.StructField("rnm", T.StringType()),
    T.StructField("store", T.StringType()),
    T.StructField("in_config", T.BooleanType()),
])

PRODUCT_MAP = T.StructType([
    T.StructField("product_ru", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("subcategory", T.StringType()),
    T.StructField("product", T.StringType()),
    T.StructField("variant", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("featured", T.IntegerType()),
    T.StructField("status", T.StringType()),
])

ROTA_ROWS = T.StructType([
    T.StructField("sheet_id", T.LongType()),
    T.StructField("snapshot_date", T.DateType()),
    T.StructField("row_no", T.IntegerType()),
    T.StructField("cells", T.ArrayType(T.StringType())),
])

LEGACY_SALES = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("store", T.StringType()),
    T.StructField("cash", T.StringType()),
    T.StructField("total", T.DoubleType()),
])

STORE_ALIASES = T.StructType([
    T.StructField("alias", T.StringType()),
    T.StructField("store", T.StringType()),
    T.StructField("kind", T.StringType()),
])

DAILY_SALES = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("store", T.StringType()),
    T.StructField("payment_type", T.StringType()),
    T.StructField("revenue", T.LongType()),
])

PRODUCT_SALES = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("store", T.StringType()),
    T.StructField("product", T.StringType()),
    T.StructField("qty", T.DoubleType()),
    T.StructField("revenue", T.LongType()),
])

SCHEDULE = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("store", T.StringType()),
    T.StructField("shift", T.StringType()),
    T.StructField("employee", T.StringType()),
    T.StructField("snapshot_year", T.IntegerType()),
    T.StructField("snapshot_month", T.IntegerType()),
    T.StructField("snapshot_half", T.IntegerType()),
])

SCHEMAS = {
    "txn_lines": TXN_LINES,
    "order_pages": ORDER_PAGES,
    "partial_pages": ORDER_PAGES,
    "sales_points": SALES_POINTS,
    "terminals": TERMINALS,
    "product_map": PRODUCT_MAP,
    "rota_rows": ROTA_ROWS,
    "legacy_sales": LEGACY_SALES,
    "store_aliases": STORE_ALIASES,
    "daily_sales": DAILY_SALES,
    "product_sales": PRODUCT_SALES,
    "schedule": SCHEDULE,
}
