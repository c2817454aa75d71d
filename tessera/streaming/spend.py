"""Running daily spend per customer over a stream of daily invoice files.

Files are read one per micro-batch under a schema taken from a batch read.  No day is ever closed, as a
late line updates its earlier day.  Every micro-batch writes what it adds to the customer-days it has lines
of; a view always shows the whole result, so SQL can query it while the stream runs.  The checkpoint records which files were consumed, so a
restarted query counts each file once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tessera.columns import quote
from tessera.operators.timeseries import windowed_costs
from tessera.streaming.versions import publish_parts

SPEND = """
SELECT CustomerId, window_start, window_end, CAST(sum(cost) AS DOUBLE) AS total_cost
FROM {parts} GROUP BY CustomerId, window_start, window_end
"""


def spend_stream_query(spark: SparkSession, source_dir: str, schema: T.StructType, *,
                       checkpoint: str, table: str, table_path: str, duration: str = "1 day",
                       files_per_trigger: int = 1, state_partitions: int | None = None,
                       available_now: bool = True) -> StreamingQuery:
    """Start the stream; the view ``table`` holds the running result after each batch."""
    stream = (spark.readStream.schema(schema)
              .option("maxFilesPerTrigger", int(files_per_trigger))
              .parquet(source_dir).select("CustomerId", "InvoiceDate", "UnitPrice", "Quantity"))
    return publish_parts(stream, lambda lines: windowed_costs(lines, duration=duration), SPEND,
                         checkpoint=checkpoint, table=table, table_path=table_path,
                         state_partitions=state_partitions, available_now=available_now)


LEADERBOARD_TEXT = """
SELECT CAST(row_number() OVER (ORDER BY total_cost DESC, window_start ASC,
                                CustomerId ASC NULLS LAST) AS INT) AS rank,
       CustomerId, window_start, window_end, total_cost
FROM {table}
ORDER BY total_cost DESC, window_start ASC, CustomerId ASC NULLS LAST
LIMIT {n}
"""


def leaderboard(spark: SparkSession, table: str, n: int = 5) -> DataFrame:
    """The ``n`` customer-days with the highest spend from the published running table."""
    return spark.sql(LEADERBOARD_TEXT.format(table=quote(table), n=int(n)))
