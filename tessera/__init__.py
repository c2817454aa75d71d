"""tessera: factor statistics, relational reports and table management as Spark DataFrame jobs.

Every operator takes and returns a ``pyspark.sql.DataFrame`` and builds a lazy plan, so Catalyst
can prune columns, push filters into scans and pick join strategies.  Subpackages:

- ``functions``  column expressions (exact money, calendar, text)
- ``operators``  DataFrame -> DataFrame operators (factors, profiling, joins, sampling, windows,
  positions, ML features, user functions)
- ``sources``    file formats, catalog tables and views, partitioned and bucketed layouts
- ``streaming``  Structured Streaming jobs
- ``apps``       batch applications run with ``spark-submit``
- ``plans``      ready-made queries over the retail, exam, route and community tables
"""

__version__ = "0.1.0"
