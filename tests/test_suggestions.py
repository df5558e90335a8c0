"""Suggestions for sold names that the hierarchy lacks. All names are made up."""

from __future__ import annotations

from pyspark.sql import functions as F

from kassa.operators import suggestions
from tests.helpers import line, lines_df


def test_names_are_cleaned_once_not_once_a_line(spark, monkeypatch):
    cleaned = spark.sparkContext.accumulator(0)

    def clean(name):
        cleaned.add(1)
        return name and name.strip()

    monkeypatch.setattr(suggestions, "lookup_weekly", F.udf(clean))
    lines = lines_df(spark, [line("2026-03-23 10:00:00", product=name, revenue=10.0) for name in ("Латте", "Латте ", "Раф") * 500])
    dim = spark.createDataFrame([("Латте макиато", "Кофе", None, "Latte macchiato")], "product string, category string, subcategory string, product_en string")
    found = suggestions.mapping_suggestions(lines, dim).collect()
    assert [(r.lookup, r.known, r.revenue) for r in found] == [("Латте", "Латте макиато", 10_000.0)]
    assert cleaned.value < 100
