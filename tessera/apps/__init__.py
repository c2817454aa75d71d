"""Batch applications over student exam records, runnable with ``spark-submit``.

Each module has ``run(spark, input_path, output_path, ...)`` returning its main DataFrame and
``main(argv)`` for the command line::

    spark-submit tessera/apps/cube_report.py --input scores.csv --output out/
"""
