"""Ready-made queries over the retail, exam, route and community tables.

Each query is a function ``(spark, tables_dir)`` returning a DataFrame, where ``tables_dir``
holds one ``<table>.parquet`` per table.  Where SQL over the same tables can state the result,
it sits beside the query as a ``*_SQL`` constant (DuckDB dialect) used by the tests.
"""
