"""Streams over a few small files: results after each, restarts, and what each batch writes."""

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tessera.sources.schemas import INVOICE_LINES
from tessera.streaming import history, spend
from tessera.streaming.history import customer_history_query
from tessera.streaming.spend import spend_stream_query
from tessera.streaming.versions import run_until_caught_up


def day(number):
    return datetime(2011, 1, number, 12)


@pytest.fixture
def deliver(spark, tmp_path):
    """Writes a file of lines (customer, day of January, country) and runs a stream over all new files."""
    def run(start, table, rows):
        lines = spark.createDataFrame(
            [("1", "x", None, 2, day(n), 1.5, customer, country, None) for customer, n, country in rows],
            INVOICE_LINES)
        lines.coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
        run_until_caught_up(start(spark, str(tmp_path / "in"), INVOICE_LINES, table=table, state_partitions=2,
                                  checkpoint=str(tmp_path / "checkpoint"), table_path=str(tmp_path / "out")))
        newest = max(os.listdir(tmp_path / "out"), key=lambda name: int(name.split("=")[-1]))
        return spark.table(table), spark.read.parquet(str(tmp_path / "out" / newest))
    return run


def test_late_lines_correct_a_customers_history(deliver):
    def periods(table):
        return {(r.CustomerId, r.valid_from.day): (r.Country, r.valid_to and r.valid_to.day)
                for r in table.collect()}

    table, _ = deliver(customer_history_query, "history_of_test",
                       [(1, 3, "Oz"), (1, 9, "Oz"), (2, 4, "Oz"), (None, 4, "Oz"), (1, 3, "Po")])
    assert periods(table) == {(1, 3): ("Oz", None), (2, 4): ("Oz", None)}
    table, written = deliver(customer_history_query, "history_of_test", [(1, 5, "Ix"), (1, 3, "Ut"), (1, 1, "Ix")])
    assert periods(table) == {(1, 1): ("Ix", 3), (1, 3): ("Oz", 5), (1, 5): ("Ix", 9), (1, 9): ("Oz", None),
                              (2, 4): ("Oz", None)}
    assert {r.CustomerId for r in written.collect()} == {1}
    table, written = deliver(customer_history_query, "history_of_test", [(None, 7, "Ix")])
    assert table.count() == 5 and written.count() == 0


def test_spend_stream_writes_changed_days_only(deliver):
    deliver(spend_stream_query, "spend_of_test", [(1, 3, "Oz"), (1, 4, "Oz"), (None, 4, "Oz")])
    table, written = deliver(spend_stream_query, "spend_of_test", [(1, 4, "Oz"), (None, 4, "Oz")])
    found = {(r.CustomerId, r.day): r.total_cost for r in
             table.withColumn("day", F.dayofmonth("window_start")).collect()}
    assert found == {(1, 3): 3.0, (1, 4): 6.0, (None, 4): 6.0}
    assert written.count() == 2


def test_a_file_costs_its_own_lines_only(deliver, tmp_path):
    deliver(customer_history_query, "own_history_of_test", [(1, n, "Oz" if n % 2 else "Ix") for n in range(1, 20)])
    table, written = deliver(customer_history_query, "own_history_of_test", [(1, 25, "Ut")])
    assert table.count() == 20 and written.count() == 1
    assert not (tmp_path / "checkpoint" / "state").exists()


def test_spend_stream_keeps_no_state(deliver, tmp_path):
    deliver(spend_stream_query, "own_spend_of_test", [(1, 3, "Oz")])
    assert not (tmp_path / "checkpoint" / "state").exists()


@pytest.mark.parametrize("module,start,names", [
    (spend, spend_stream_query, ["CustomerId", "InvoiceDate", "UnitPrice", "Quantity"]),
    (history, customer_history_query, ["CustomerId", "InvoiceDate", "Country"])])
def test_streams_read_only_the_columns_they_use(spark, tmp_path, monkeypatch, module, start, names):
    monkeypatch.setattr(module, "publish_parts", lambda lines, *rest, **options: lines.columns)
    assert start(spark, str(tmp_path), INVOICE_LINES, checkpoint="", table="", table_path="") == names
