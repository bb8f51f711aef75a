"""Tables stored in id order, with the number of rows before each file.

Such files hold stretches of ids that don't overlap.  A page of the table is then found by its
position: the row counts say which files hold it, and the scan skips all others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokewise.sources.tables import FIND_IDS, table_path

RANGES_SCHEMA = "first_id string, last_id string, n_rows bigint, rows_before bigint"


def ranges_path(tables_dir: str, name: str) -> str:
    return table_path(tables_dir, f"{name}_id_ranges")


def write_in_id_order(df: DataFrame, tables_dir: str, name: str) -> None:
    """Write a table in id order, and beside it the ids and rows of each of its files.

    Rows with equal ids share a file; rows without an id come first.  Spark samples the ids to give
    files about equal sizes.  The running total sorts one row for each file, not the table.
    """
    path = table_path(tables_dir, name)
    (df.repartitionByRange("id").sortWithinPartitions("id")
     .write.mode("errorifexists").options(**FIND_IDS).parquet(path))
    files = (df.sparkSession.read.schema(df.schema).parquet(path).groupBy(F.col("_metadata.file_path").alias("file"))
             .agg(F.min("id").alias("first_id"), F.max("id").alias("last_id"), F.count("*").alias("n_rows")))
    before = Window.orderBy(F.asc_nulls_first("last_id")).rowsBetween(Window.unboundedPreceding, -1)
    (files.select("first_id", "last_id", "n_rows", F.coalesce(F.sum("n_rows").over(before), F.lit(0)).alias("rows_before"))
     .write.mode("errorifexists").parquet(ranges_path(tables_dir, name)))


def read_ranges(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.schema(RANGES_SCHEMA).parquet(ranges_path(tables_dir, name))


def locate(ranges: DataFrame, position: int, n_rows: int) -> tuple[Column, int]:
    """Where ``n_rows`` rows behind the first ``position`` rows of the table are.

    Returns a condition on ``id`` that keeps the files holding them, and how many of the rows that it
    keeps come before them.  Past the end of the table it keeps nothing.
    """
    found = (ranges.where((F.col("rows_before") < position + n_rows)
                          & (F.col("rows_before") + F.col("n_rows") > position))
             .agg(F.min("rows_before").alias("before"), F.min("first_id").alias("first"), F.max("last_id").alias("last"))
             .first())
    if found.before is None:
        return F.lit(False), 0
    stretch = F.col("id") <= F.lit(found.last)
    if found.before == 0:
        return stretch | F.col("id").isNull(), position
    return stretch & (F.col("id") >= F.lit(found.first)), position - found.before
