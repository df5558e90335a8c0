"""kassa: point-of-sale analytics for a multi-store drinks chain, as lazy Spark DataFrame operators.

Layers:
  sources    readers for landed order pages, the stored line table, the product
             hierarchy sheet, rota sheets and legacy spreadsheets; range-replacing writers
  functions  column expressions shared by many operators (name cleaning, money, periods, rules)
  operators  DataFrame -> DataFrame building blocks (rollups, comparisons, baskets, anomalies, ...)
  plans      end-to-end jobs over a folder of tables: refreshes, weekly and monthly reports, studies
  streaming  Structured Streaming versions of the ingest and daily rollup
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
