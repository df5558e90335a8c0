"""What is done once per line, and what is not. All rows are made up."""

from __future__ import annotations

from pyspark.sql import functions as F

from kassa.functions import text
from kassa.operators import anomalies, catalog, terminals
from tests.helpers import line, lines_df


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_orders_are_dealt_in_step_with_the_lines(spark):
    known = spark.createDataFrame([("0000000000000001", "S1", True)], "rnm string, store string, in_config boolean")
    lines = lines_df(spark, [line("2026-03-23 10:00:00", order=n) for n in (1, 1, 2, None, None)])
    for job in (terminals.terminal_inventory, terminals.resolved_daily_sales):
        assert f", {terminals.PARTITIONS_PER_SPLIT * 50})" in plan_of(job(lines.repartition(50), known))
    assert [(r.orders, r.lines) for r in terminals.terminal_inventory(lines, known).collect()] == [(2, 5)]
    assert [(r.orders, r.revenue) for r in terminals.resolved_daily_sales(lines, known).collect()] == [(2, 500.0)]


def test_sales_gaps_need_no_second_pass_over_the_lines(spark):
    lines = lines_df(spark, [line(f"2026-03-23 {t}:00") for t in ("10:00", "10:59", "12:00", "12:30")])
    gaps = anomalies.sales_gaps_in(lines, "2026-03-23", "2026-03-23")
    assert "Join" not in plan_of(gaps)
    assert [(f"{r.gap_start:%H:%M}", f"{r.gap_end:%H:%M}", r.gap_min) for r in gaps.collect()] == [("10:59", "12:00", 61)]


def test_trimming_knows_all_white_space(spark):
    points = spark.range(1, 0xD800)
    char = F.udf(lambda n: chr(n) + "a " + chr(n))
    texts = points.select(char("id").alias("t"))
    assert texts.filter(text.strip_ws(F.col("t")) != F.regexp_replace("t", r"(?U)^\s+|\s+$", "")).count() == 0


def test_enrichment_cleans_each_name_once(spark, monkeypatch):
    cleaned = spark.sparkContext.accumulator(0)

    def clean(name):
        cleaned.add(1)
        return name

    for rule in ("lookup_weekly", "lookup_monthly"):
        monkeypatch.setattr(text, rule, lambda col, *_: F.udf(clean)(col))
    lines = lines_df(spark, [line("2026-03-23 10:00:00", product=name) for name in ("Латте", "Раф", None) * 500])
    dim = spark.createDataFrame([("Латте", "Drink", "Coffee", "Latte", None, 1)],
                                "product string, category string, subcategory string, product_en string, variant string, featured int")
    for enrich in (catalog.enrich_weekly, catalog.enrich_monthly):
        found = enrich(lines, dim).groupBy("product_en").count().collect()
        assert {r.product_en: r["count"] for r in found} == {"Latte": 500, "Раф": 500, None: 500}
    assert cleaned.value < 100
