"""End-to-end jobs over a folder of tables. Each takes ``(spark, root, **parameters)``."""
