"""Report periods: current week, prior week, four-week baseline; current and prior month.

Periods are literals computed from an explicit anchor date, never from the clock, so Catalyst
folds them and pushes the outer bound to the scan.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


@dataclass(frozen=True)
class WeekPeriods:
    """cur = [s, s+6], pri = [s-7, s-1], base = [s-28, s-1]; all inclusive."""

    start: dt.date

    @classmethod
    def of(cls, week_start) -> "WeekPeriods":
        return cls(as_date(week_start))

    @property
    def cur(self):
        return self.start, self.start + dt.timedelta(days=6)

    @property
    def pri(self):
        return self.start - dt.timedelta(days=7), self.start - dt.timedelta(days=1)

    @property
    def base(self):
        return self.start - dt.timedelta(days=28), self.start - dt.timedelta(days=1)

    @property
    def window(self):
        return self.base[0], self.cur[1]

    def in_cur(self, date: Column) -> Column:
        return date.between(F.lit(self.cur[0]), F.lit(self.cur[1]))

    def in_pri(self, date: Column) -> Column:
        return date.between(F.lit(self.pri[0]), F.lit(self.pri[1]))

    def in_base(self, date: Column) -> Column:
        return date.between(F.lit(self.base[0]), F.lit(self.base[1]))

    def in_window(self, date: Column) -> Column:
        return date.between(F.lit(self.window[0]), F.lit(self.window[1]))

    def in_two_weeks(self, date: Column) -> Column:
        return date.between(F.lit(self.pri[0]), F.lit(self.cur[1]))


@dataclass(frozen=True)
class MonthPeriods:
    """cur = the calendar month, pri = the month before."""

    year: int
    month: int

    @classmethod
    def of(cls, month) -> "MonthPeriods":
        if isinstance(month, (dt.date, dt.datetime)):
            return cls(month.year, month.month)
        y, m = str(month).split("-")[:2]
        return cls(int(y), int(m))

    @property
    def cur(self):
        first = dt.date(self.year, self.month, 1)
        nxt = dt.date(self.year + (self.month == 12), self.month % 12 + 1, 1)
        return first, nxt - dt.timedelta(days=1)

    @property
    def pri(self):
        first = self.cur[0]
        last = first - dt.timedelta(days=1)
        return dt.date(last.year, last.month, 1), last

    def in_cur(self, date: Column) -> Column:
        return date.between(F.lit(self.cur[0]), F.lit(self.cur[1]))

    def in_pri(self, date: Column) -> Column:
        return date.between(F.lit(self.pri[0]), F.lit(self.pri[1]))

    def in_either(self, date: Column) -> Column:
        return date.between(F.lit(self.pri[0]), F.lit(self.cur[1]))


def last_complete_week(as_of) -> dt.date:
    """The Monday of the last week that had ended before the day ``as_of``."""
    day = as_date(as_of)
    return day - dt.timedelta(days=day.weekday() + 7)


def last_complete_month(as_of) -> str:
    """The last month (YYYY-MM) that had ended before the day ``as_of``."""
    return f"{as_date(as_of).replace(day=1) - dt.timedelta(days=1):%Y-%m}"


def date_range_filter(date: Column, date_from=None, date_to=None) -> Column:
    """Inclusive range; either bound may be None (open)."""
    cond = F.lit(True)
    if date_from is not None:
        cond = cond & (date >= F.lit(as_date(date_from)))
    if date_to is not None:
        cond = cond & (date <= F.lit(as_date(date_to)))
    return cond
