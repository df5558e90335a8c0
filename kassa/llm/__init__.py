"""Preparing text for language-model training: one module per operator, each a Spark job over DataFrames."""
