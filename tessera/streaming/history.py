"""Each customer's country over time, corrected by every file of invoice lines that arrives.

The stream stores the country at each moment a customer bought something.  A file adds only the moments it
has lines of, however long a customer's history is.  Periods of unchanged country are read from the stored
moments, so a late line corrects periods long past.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tessera.streaming.versions import publish_parts

PERIODS = """
SELECT CustomerId, Country, InvoiceDate AS valid_from,
       lead(InvoiceDate) OVER (PARTITION BY CustomerId ORDER BY InvoiceDate) AS valid_to
FROM (SELECT *, lag(Country) OVER (PARTITION BY CustomerId ORDER BY InvoiceDate) AS before
      FROM (SELECT CustomerId, InvoiceDate, min(Country) AS Country FROM {parts} GROUP BY CustomerId, InvoiceDate))
WHERE before IS NULL OR before <> Country
"""


def country_moments(lines: DataFrame) -> DataFrame:
    """The country of each customer at each time of their lines, the lowest by code point if these differ."""
    return (lines.where("CustomerId IS NOT NULL").groupBy("CustomerId", "InvoiceDate")
            .agg(F.min("Country").alias("Country")))


def customer_history_query(spark: SparkSession, source_dir: str, schema: T.StructType, *, checkpoint: str,
                           table: str, table_path: str, files_per_trigger: int = 1,
                           state_partitions: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the stream of files; the view ``table`` holds the periods of all customers after each one.
    A period starts where the country differs from the moment before; ``valid_to`` is the start of the next."""
    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", int(files_per_trigger))
              .parquet(source_dir).select("CustomerId", "InvoiceDate", "Country"))
    return publish_parts(stream, country_moments, PERIODS, checkpoint=checkpoint, table=table,
                         table_path=table_path, state_partitions=state_partitions, available_now=available_now)
