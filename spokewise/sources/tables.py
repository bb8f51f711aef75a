"""Parquet tables with declared schemas.

A table named ``t`` under a tables folder lives at ``<folder>/t.parquet`` (a file
or a folder of part files).  Reads always apply the declared schema, so no column
is inferred, added or dropped, and Catalyst can prune columns and push filters
into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.schema import schema_of

RETURN_MONTH = "return_month"

# Write options for a Bloom filter on the ids of each row group.  Searches for a few ids then skip
# the row groups without them, also where ids are random and every row group spans their whole range.
# One in 100,000 searches is wrong to find something, so 1,000 ids lead to 1% of the row groups at most.
# A filter takes about 3 bytes an id; the writer picks its size from ten candidates.
FIND_IDS = {
    "parquet.bloom.filter.enabled#id": "true",
    "parquet.bloom.filter.fpp#id": "0.00001",
    "parquet.bloom.filter.max.bytes": str(8 * 1024 * 1024),
    "parquet.bloom.filter.adaptive.enabled": "true",
    "parquet.bloom.filter.candidates.number#id": "10",
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema."""
    return spark.read.schema(schema_of(name)).parquet(table_path(tables_dir, name))


def read_path(spark: SparkSession, name: str, *paths: str) -> DataFrame:
    """Read one logical table stored in one or more Parquet locations."""
    return spark.read.schema(schema_of(name)).parquet(*paths)


def table_with_loads(spark: SparkSession, name: str, tables_dir: str, *load_dirs: str) -> DataFrame:
    """The stored rows of a table and the rows that loads have added in other folders, as one table."""
    paths = [table_path(folder, name) for folder in load_dirs]
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    loaded = [p for p in paths if hadoop(p).getFileSystem(conf).exists(hadoop(p))]
    return read_path(spark, name, table_path(tables_dir, name), *loaded)


def load_tables(spark: SparkSession, tables_dir: str, *names: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, tables_dir, name) for name in names}


def write_snapshot(df: DataFrame, path: str) -> str:
    """Write a table as a new snapshot at a location that must not exist yet.

    Parquet tables cannot be updated in place, so jobs that change rows write the
    whole new version elsewhere; reading and overwriting one path is never done.
    """
    df.write.mode("errorifexists").options(**FIND_IDS).parquet(path)
    return path


def write_by_return_month(histories: DataFrame, path: str) -> str:
    """Write the rental table with one folder for each month of return, and one for open rentals.

    :func:`read_table` reads it like any other; the month is then one more column, by which searches
    for a time of return skip all other months.  Adaptive execution sizes the files: it splits
    large months and puts small ones together.
    """
    month = F.trunc(F.col("return_date").cast("date"), "month")
    (histories.withColumn(RETURN_MONTH, month).hint("rebalance", RETURN_MONTH)
     .write.mode("errorifexists").partitionBy(RETURN_MONTH).parquet(path))
    return path


def append_rows(df: DataFrame, path: str) -> str:
    """Append rows to a table location as new part files."""
    df.write.mode("append").options(**FIND_IDS).parquet(path)
    return path


def rows_with_ids(stored: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``stored`` that may have one of ``ids`` (column ``id``); for few ids, only those that do.

    The scan looks for up to ``spark.sql.parquet.pushdown.inFilterThreshold`` ids in each row group's
    statistics and Bloom filter.  More ids than that are in most row groups anyway, so all rows return.
    """
    most = int(stored.sparkSession.conf.get("spark.sql.parquet.pushdown.inFilterThreshold"))
    few = [row.id for row in ids.where("id IS NOT NULL").select("id").distinct().limit(most + 1).collect()]
    return stored.where(F.col("id").isin(few)) if len(few) <= most else stored


# Reference SQL (DuckDB): the stored rental table, every column as stored.
SCAN_TABLE_SQL = "SELECT * FROM histories"

RETURN_MONTHS_SQL = """
SELECT CAST(date_trunc('month', return_date) AS DATE) AS return_month, count(*) AS rentals FROM histories GROUP BY ALL
"""
