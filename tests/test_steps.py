"""Effects that rows cannot show: file layouts, plans without exchanges, catalog behaviour."""

import glob
import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tessera.operators.custom import lookup_array
from tessera.plans import exam, invoice, route
from tessera.session import unique_name
from tessera.sources.files import (cluster_by_key, read_partitioned, read_table, write_csv,
                                   write_parquet, write_sorted_within_partitions)
from tessera.sources.schemas import INVOICE_LINES


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def fresh(prefix):
    return tempfile.mkdtemp(prefix=f"run-{prefix}-", dir="/tmp")


def data_files(path, suffix):
    return [p for p in glob.glob(os.path.join(path, "**", "*" + suffix), recursive=True)
            if not os.path.basename(p).startswith((".", "_"))]


def test_gzip_parquet_files(spark, sf0001):
    out = os.path.join(fresh("gzip"), "t")
    write_parquet(read_table(spark, sf0001, "invoice_lines"), out, compression="gzip")
    files = data_files(out, ".parquet")
    assert files and all(f.endswith(".gz.parquet") for f in files)
    for f in files:
        meta = pq.ParquetFile(f).metadata
        assert all(meta.row_group(0).column(i).compression == "GZIP"
                   for i in range(meta.num_columns))


def test_sized_files_respect_cap(spark, sf001):
    out = os.path.join(fresh("sized"), "t")
    write_parquet(read_table(spark, sf001, "invoice_lines"), out, max_records_per_file=7000)
    counts = [pq.ParquetFile(f).metadata.num_rows for f in data_files(out, ".parquet")]
    assert max(counts) <= 7000 and sum(counts) == read_table(spark, sf001, "invoice_lines").count()


def test_each_file_sorted_without_global_sort(spark, sf001):
    out = os.path.join(fresh("sorted"), "t")
    df = read_table(spark, sf001, "invoice_lines").repartition(4)
    order = [F.col("CustomerId").asc_nulls_first(), F.col("InvoiceDate").asc()]
    write_sorted_within_partitions(df, out, order)
    assert "Exchange rangepartitioning" not in plan_of(df.sortWithinPartitions(*order))
    for f in data_files(out, ".parquet"):
        t = pq.read_table(f, columns=["CustomerId", "InvoiceDate"]).to_pandas()
        keys = [(c == c and c is not None, c if c == c else 0, d)
                for c, d in zip(t["CustomerId"], t["InvoiceDate"])]
        assert keys == sorted(keys)


def test_sorted_files_are_written_by_tasks_of_bounded_size(spark):
    setting = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    out = os.path.join(fresh("sorted"), "t")
    rows = spark.range(0, 200000, 1, 1).select("id", F.sha2(F.col("id").cast("string"), 256).alias("text"))
    previous = spark.conf.get(setting)
    spark.conf.set(setting, "1m")
    try:
        write_sorted_within_partitions(rows, out, [F.col("text")])
    finally:
        spark.conf.set(setting, previous)
    files = data_files(out, ".parquet")
    assert len(files) > 1 and spark.read.parquet(out).exceptAll(rows).count() == 0
    assert sum(pq.ParquetFile(f).metadata.num_rows for f in files) == 200000


def test_lines_are_dealt_out_before_repeats_are_removed(spark, sf0001):
    plan = plan_of(invoice.invoice_exact_dedup(spark, sf0001))
    assert plan.count("Exchange") == 1 and plan.rindex("Aggregate") < plan.index("Exchange")


def test_exam_csv_is_written_without_a_shuffle(spark, sf0001, monkeypatch):
    written = []

    def write(df, path, **options):
        written.append((plan_of(df), df.rdd.getNumPartitions(), options.get("single_file")))
        write_csv(df, path, **options)

    monkeypatch.setattr(exam, "write_csv", write)
    exam.exam_csv_roundtrip(spark, sf0001)
    (plan, partitions, shuffled), = written
    assert "Exchange" not in plan and partitions == 1 and not shuffled


def test_single_headed_csv_and_overwrite(spark, sf0001):
    out = os.path.join(fresh("csv"), "t")
    df = read_table(spark, sf0001, "exam_scores")
    write_csv(df, out, single_file=True)
    write_csv(df, out, single_file=True, mode="overwrite")
    files = data_files(out, ".csv")
    assert len(files) == 1
    with open(files[0]) as fh:
        assert fh.readline().strip() == ",".join(df.columns)


def test_partition_filter_prunes_folders(spark, sf001):
    out = os.path.join(fresh("byday"), "t")
    write_parquet(read_table(spark, sf001, "invoice_lines"), out, partition_by=["batch_date"])
    day = read_partitioned(spark, out, INVOICE_LINES, F.col("batch_date") == F.lit("2011-11-15").cast("date"))
    plan = plan_of(day)
    assert "PartitionFilters: [isnotnull(batch_date" in plan
    files = {r[0] for r in day.select(F.input_file_name()).distinct().collect()}
    assert files and all("batch_date=2011-11-15" in f for f in files)


def test_pushed_filters_and_pruned_columns(spark, sf001):
    df = read_table(spark, sf001, "invoice_lines", INVOICE_LINES)
    plan = plan_of(df.where(F.col("Quantity") > 10).select("InvoiceNo"))
    assert "PushedFilters: [IsNotNull(Quantity), GreaterThan(Quantity,10)]" in plan
    assert "ReadSchema: struct<InvoiceNo:string,Quantity:int>" in plan


def test_bucketed_join_moves_no_rows(spark, sf001):
    out = invoice.invoice_bucketed_join(spark, sf001)
    plan = plan_of(out)
    assert "Exchange" not in plan and "SortMergeJoin" in plan
    assert "Bucketed: true" in plan


def test_dictionary_lookup_does_not_shuffle_members(spark, sf001):
    people = read_table(spark, sf001, "people")
    statuses = read_table(spark, sf001, "spark_statuses")
    out = lookup_array(people, "spark_status", statuses, "id", "status", name="names")
    assert "hashpartitioning" not in plan_of(out) and "BroadcastNestedLoopJoin" in plan_of(out)


def test_dictionary_lookup_with_many_entries(spark):
    entries = spark.range(50_000).selectExpr("id", "concat('n', id) AS label")
    rows = spark.createDataFrame([([49_999, 7, 50_000],)], "codes array<long>")
    found = lookup_array(rows, "codes", entries, "id", "label", name="labels").first()
    assert found.labels == ["n49999", "n7", None]


def test_salted_plan_groups_by_key_and_salt(spark, sf001):
    plan = plan_of(invoice.invoice_spend_salted(spark, sf001))
    assert "pmod(xxhash64(" in plan and plan.count("HashAggregate") >= 4


def test_repartition_then_merge_keeps_customers_together(spark, sf001):
    df = read_table(spark, sf001, "invoice_lines")
    spread = df.repartition(40, "CustomerId").withColumn("p", F.spark_partition_id())
    per = spread.groupBy("CustomerId").agg(F.countDistinct("p").alias("k"))
    assert per.where("k > 1").isEmpty()
    merged = cluster_by_key(df, "CustomerId", 40, 5)
    plan = plan_of(merged)
    assert plan.count("Exchange hashpartitioning") == 1 and "Coalesce 5" in plan
    assert merged.rdd.getNumPartitions() == 5


def test_external_table_drop_keeps_files(spark, sf0001):
    folder = os.path.join(fresh("ext"), "t")
    write_csv(read_table(spark, sf0001, "route_counts").select(
        "DEST_COUNTRY_NAME", "ORIGIN_COUNTRY_NAME", "count"), folder)
    before = len(data_files(folder, ".csv"))
    out = route.external_route_table(spark, folder)
    assert len(data_files(folder, ".csv")) == before
    assert out.count() == read_table(spark, sf0001, "route_counts").count()


def test_permanent_view_cannot_read_temporary_view(spark, sf0001):
    temp = unique_name("tmp_routes")
    read_table(spark, sf0001, "route_counts").createOrReplaceTempView(temp)
    with pytest.raises(Exception):
        spark.sql(f"CREATE VIEW {unique_name('perm')} AS SELECT * FROM {temp}")


def test_view_scopes_are_dropped(spark, sf0001):
    before = {t.name for t in spark.catalog.listTables()}
    route.route_view_scopes(spark, sf0001).count()
    views = [t for t in spark.catalog.listTables() if t.name.startswith("domestic")]
    assert not views
    assert {t.name for t in spark.catalog.listTables()} >= before


def test_database_is_dropped_after_query(spark, sf0001):
    out = route.route_database_tables(spark, sf0001)
    assert out.count() > 0
    assert not [d for d in spark.catalog.listDatabases() if d.name.startswith("flights_db")]


def test_cached_cube_is_released(spark, sf0001):
    exam.exam_cube_cached_reuse(spark, sf0001).count()
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("exam_cube")]


def test_checkpoint_cuts_lineage(spark, sf0001):
    out = exam.exam_cube_checkpoint(spark, sf0001)
    plan = plan_of(out)
    assert "exam_scores" not in plan and "Scan parquet" not in plan


def test_top_destinations_sql_and_frames_agree(spark, sf001):
    df = read_table(spark, sf001, "route_counts")
    df.createOrReplaceTempView("routes_for_parity")
    text = route.TOP_DESTINATIONS_TEXT.format(view="routes_for_parity", n=5)
    via_sql = spark.sql(text, args={"year": 2015})
    assert via_sql.collect() == route.top_destinations(df, 2015, 5).collect()


def test_small_dimension_is_broadcast(spark, sf001):
    from tessera.operators.joins import cartesian
    pairs = cartesian(read_table(spark, sf001, "people"), read_table(spark, sf001, "spark_statuses"))
    assert "BroadcastNestedLoopJoin" in plan_of(pairs)


def test_cube_copies_cells_not_rows(spark, sf001):
    from tessera.operators.factors import cube_stats
    scores = read_table(spark, sf001, "exam_scores")
    plan = plan_of(cube_stats(scores, ["gender", "lunch"], "math_score"))
    assert "HashAggregate" in plan.split("Expand", 1)[1]


def test_one_report_file_per_factor(spark, sf0001):
    from tessera.apps import marginal_reports
    out = fresh("marginals")
    marginal_reports.run(spark, os.path.join(sf0001, "exam_scores.parquet"), out)
    folders = sorted(os.listdir(os.path.join(out, "by_factor")))
    folders = [f for f in folders if f.startswith("factor=")]
    assert len(folders) == 5
    for f in folders:
        assert len(data_files(os.path.join(out, "by_factor", f), ".csv")) == 1
