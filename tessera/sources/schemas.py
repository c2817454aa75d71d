"""Declared schemas of the tables the plans read.

Reading under a declared schema skips inference and keeps every file of a daily delivery on
the same types.
"""

from pyspark.sql import types as T

INVOICE_LINES = T.StructType([
    T.StructField("InvoiceNo", T.StringType()),
    T.StructField("StockCode", T.StringType()),
    T.StructField("Description", T.StringType()),
    T.StructField("Quantity", T.IntegerType()),
    T.StructField("InvoiceDate", T.TimestampNTZType()),
    T.StructField("UnitPrice", T.DoubleType()),
    T.StructField("CustomerId", T.LongType()),
    T.StructField("Country", T.StringType()),
    T.StructField("batch_date", T.DateType()),
])

EXAM_SCORES = T.StructType([
    T.StructField("student_id", T.LongType()),
    T.StructField("gender", T.StringType()),
    T.StructField("race_ethnicity", T.StringType()),
    T.StructField("parental_level_of_education", T.StringType()),
    T.StructField("lunch", T.StringType()),
    T.StructField("test_preparation_course", T.StringType()),
    T.StructField("math_score", T.IntegerType()),
    T.StructField("reading_score", T.IntegerType()),
    T.StructField("writing_score", T.IntegerType()),
])

COUNT_DESCRIPTION = "Flights on the route in the summary year"

ROUTE_COUNTS = T.StructType([
    T.StructField("carrier", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("DEST_COUNTRY_NAME", T.StringType(), True),
    T.StructField("ORIGIN_COUNTRY_NAME", T.StringType(), True),
    T.StructField("count", T.LongType(), True, {"description": COUNT_DESCRIPTION}),
])
