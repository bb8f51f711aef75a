"""Searches by id and by position that skip the stored files without the rows asked for."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from spokewise import jobs
from spokewise.sources.id_order import locate, read_ranges, write_in_id_order
from spokewise.sources.tables import append_rows, read_table, rows_with_ids
from tests.helpers import rows_of, scratch_dir


def rows_read(df) -> int:
    """Rows that the scan of ``df`` returned; whole row groups are skipped or read."""
    conf = df.sparkSession.conf
    adaptive = conf.get("spark.sql.adaptive.enabled")
    conf.set("spark.sql.adaptive.enabled", "false")
    try:
        df.collect()
        leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
        return sum(leaves.apply(i).metrics().apply("numOutputRows").value() for i in range(leaves.size()))
    finally:
        conf.set("spark.sql.adaptive.enabled", adaptive)


def test_a_search_for_few_new_ids_skips_row_groups(spark):
    """Random ids: each file spans the whole range, so only the Bloom filters can tell."""
    path = f"{scratch_dir()}/ids.parquet"
    # three files too large for a dictionary of ids
    append_rows(spark.range(0, 120_000, 1, 3).select(F.sha2(F.col("id").cast("string"), 256).alias("id")), path)
    stored = spark.read.parquet(path)
    absent = spark.range(200_000, 200_020).select(F.sha2(F.col("id").cast("string"), 256).alias("id"))
    one = spark.range(7, 8).select(F.sha2(F.col("id").cast("string"), 256).alias("id"))
    assert rows_read(stored) == 120_000
    assert rows_read(rows_with_ids(stored, absent)) == 0
    found = rows_with_ids(stored, one.unionByName(absent))
    assert 0 < rows_read(found) <= 40_000
    assert found.count() == 1


def test_more_ids_than_the_scan_can_search_for_keep_all_rows(spark):
    stored = spark.range(3000).select(F.col("id").cast("string"))
    assert rows_with_ids(stored, stored.limit(1001)).count() == 3000
    assert rows_with_ids(stored, stored.limit(1000)).count() == 1000
    assert rows_with_ids(stored, stored.limit(0)).count() == 0
    assert rows_with_ids(stored, spark.createDataFrame([(None,), ("5",)], "id string")).count() == 1


@pytest.mark.parametrize("page, page_size", [(1, 20), (200, 20), (3, 1999), (1, 100_000), (5000, 20)])
def test_deep_pages_equal_plain_pages(spark, sf_small, ordered_histories, page, page_size):
    deep = jobs.deep_page_histories(spark, sf_small, page, page_size, ordered_histories)
    assert deep.collect() == jobs.page_histories(spark, sf_small, page=page, page_size=page_size).collect()


def test_a_deep_page_reads_the_files_that_hold_it(spark, ordered_histories):
    histories, ranges = read_table(spark, ordered_histories, "histories"), read_ranges(spark, ordered_histories, "histories")
    total, files = histories.count(), ranges.count()
    assert files > 3
    condition, skipped = locate(ranges, total // 2, 1)
    largest = ranges.agg(F.max("n_rows")).first()[0]
    assert rows_read(histories.where(condition).select("id")) <= largest < total
    assert 0 <= skipped < largest


def test_positions_with_missing_and_repeated_ids(spark):
    ids = [None, None, "a", "b", "b", "b", "c", "d"]
    target = scratch_dir()
    write_in_id_order(spark.createDataFrame([(i,) for i in reversed(ids)], "id string"), target, "letters")
    table, ranges = spark.read.parquet(f"{target}/letters.parquet"), read_ranges(spark, target, "letters")
    for position in range(len(ids) + 2):
        for size in (1, 3, 20):
            condition, skipped = locate(ranges, position, size)
            found = table.where(condition).orderBy("id").offset(skipped).limit(size)
            assert [r.id for r in found.collect()] == ids[position:position + size]


def test_an_empty_table_has_empty_pages(spark):
    target = scratch_dir()
    write_in_id_order(spark.createDataFrame([], "id string"), target, "nothing")
    condition, _ = locate(read_ranges(spark, target, "nothing"), 0, 20)
    assert rows_of(spark.read.schema("id string").parquet(f"{target}/nothing.parquet").where(condition)) == []


@pytest.fixture(scope="module")
def ordered_histories(spark, sf_small) -> str:
    """The rentals in id order, in as many files as there are shuffle partitions."""
    target = scratch_dir()
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        jobs.store_histories_in_id_order(spark, sf_small, target)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    return target
