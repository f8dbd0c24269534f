"""Writing tables: observed row counts, whole and partial replacement."""

import os
import tempfile

from tradelens.sinks.writers import run_concurrently, write_counted, write_table, write_tables


def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_counted_write_returns_rows_written(spark):
    df = spark.range(0, 1234).selectExpr("id", "cast(id % 7 as int) as part")
    path = os.path.join(scratch(), "t")
    assert write_counted(df, path, ["part"], one_file_per_partition=True, dynamic=False) == 1234
    back = spark.read.parquet(path)
    assert back.count() == 1234
    # One file per partition value.
    assert len(back.inputFiles()) == 7


def test_whole_replace_drops_stale_partitions(spark):
    path = os.path.join(scratch(), "t")
    write_table(spark.range(0, 10).selectExpr("id", "cast(id % 3 as int) as part"), path, ["part"], dynamic=False)
    write_table(spark.range(0, 4).selectExpr("id", "0 as part"), path, ["part"], dynamic=False)
    assert sorted(r.id for r in spark.read.parquet(path).collect()) == [0, 1, 2, 3]


def test_dynamic_replace_keeps_untouched_partitions(spark):
    path = os.path.join(scratch(), "t")
    write_table(spark.range(0, 9).selectExpr("id", "cast(id % 3 as int) as part"), path, ["part"])
    write_table(spark.range(100, 101).selectExpr("id", "0 as part"), path, ["part"])
    got = sorted(r.id for r in spark.read.parquet(path).collect())
    assert got == [1, 2, 4, 5, 7, 8, 100]


def test_write_tables_lists_every_table_with_its_count(spark):
    tables = {"a": spark.range(5), "b": spark.range(0), "c": spark.range(17)}
    written = write_tables(tables, scratch())
    assert {name: count for name, (_, _, count) in written.items()} == {"a": 5, "b": 0, "c": 17}
    for name, (path, schema, _) in written.items():
        assert spark.read.schema(schema).parquet(path).count() == tables[name].count()


def test_run_concurrently_keeps_order():
    assert run_concurrently([lambda i=i: i * i for i in range(6)], parallel=3) == [0, 1, 4, 9, 16, 25]
