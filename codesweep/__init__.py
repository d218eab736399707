"""Spark-native preparation and modelling of wide, numerically coded survey tables.

Sub-packages:

- ``sources``: typed scans, current sheets per respondent, labels, sinks.
- ``operators``: recoding, profiling, cleaning, exact splits, linear models,
  principal components, metrics and model selection as DataFrame operations.
- ``functions``: column expressions shared by the operators.
- ``plans``: the named queries, each a function of (spark, folder of tables).
- ``streaming``: Structured Streaming ingestion and scoring.
"""
