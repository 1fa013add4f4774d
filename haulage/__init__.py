"""Freight forwarding and customs-brokerage analytics on Spark.

Every job is a function from DataFrames to a DataFrame, so it composes with
the rest of a Spark program and lets Catalyst plan the whole chain at once.
Sub-packages:

* ``sources``   - declared table schemas, readers and writers (Parquet, CSV,
  JDBC, spreadsheets, partitioned report tables, run ledgers).
* ``functions`` - column expressions and rule-based classifiers.
* ``operators`` - reusable relational building blocks (current state of an
  extract, lookups, graph walks, reshaping, sampling).
* ``plans``     - the end-to-end jobs, one module per business area.
* ``streaming`` - the incremental (Structured Streaming) variants.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
