"""Builders of small line tables for tests. All names, stores and amounts here are made up."""

from __future__ import annotations

import datetime as dt

from kassa.sources.schemas import TXN_LINES


def line(ts: str, store: str = "S1", product: str = "Чай", revenue: float = 100.0, qty: float = 1.0,
         order: int | None = 1, ttype: str = "Card", online: bool = False, is_return: bool = False,
         topping: bool = False, rnm: str = "0000000000000001", customer: str = "", discount: float = 0.0):
    t = dt.datetime.fromisoformat(ts)
    return (t, t.date(), order, store, rnm, ttype, customer, online, product, is_return, topping, qty, revenue, discount)


def lines_df(spark, rows):
    return spark.createDataFrame(rows, TXN_LINES)
