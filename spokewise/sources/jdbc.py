"""Reading and writing the rental tables over JDBC.

Reads are split into parallel partitions on a numeric or timestamp column:
Spark issues one ``WHERE lower <= col < upper`` query per partition (NULLs go to
the first), so ``num_partitions`` also bounds the open connections.  Column
types are forced to the declared schema with ``customSchema``; zone-free
timestamps come back as ``TIMESTAMP_NTZ`` with ``preferTimestampNTZ``.

Writes append the five tables parents first, so a database that enforces the
references accepts every row, and then read each table back to confirm that
every row arrived, value for value (a distributed ``exceptAll`` both ways).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spokewise.schema import CREATE_ORDER, schema_of


def custom_schema(schema: T.StructType) -> str:
    """The ``customSchema`` option text forcing each column to its declared type."""
    return ", ".join(f"{f.name} {f.dataType.simpleString().upper()}" for f in schema.fields)


def partition_bounds(spark: SparkSession, url: str, table: str, column: str,
                     properties: dict[str, str]) -> tuple[object, object]:
    """(min, max) of ``column``, computed by the database in one small query."""
    query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties={**properties, "preferTimestampNTZ": "true"}).first()
    return row["LO"] if "LO" in row else row["lo"], row["HI"] if "HI" in row else row["hi"]


def read_table_jdbc(spark: SparkSession, url: str, name: str, partition_column: str,
                    num_partitions: int, properties: dict[str, str],
                    lower: object | None = None, upper: object | None = None) -> DataFrame:
    """Read one rental table in ``num_partitions`` parallel slices of ``partition_column``."""
    if lower is None or upper is None:
        lower, upper = partition_bounds(spark, url, name, partition_column, properties)
    schema = schema_of(name)
    reader = (spark.read.format("jdbc").option("url", url).option("dbtable", name)
              .option("partitionColumn", partition_column)
              .option("lowerBound", str(lower)).option("upperBound", str(upper))
              .option("numPartitions", str(num_partitions))
              .option("customSchema", custom_schema(schema))
              .option("preferTimestampNTZ", "true"))
    for key, value in properties.items():
        reader = reader.option(key, value)
    df = reader.load()
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def write_tables_jdbc(spark: SparkSession, tables: dict[str, DataFrame], url: str,
                      properties: dict[str, str]) -> DataFrame:
    """Append the five tables parents first, read each back and compare.

    Returns (table_name, rows_written, rows_read_back); a table whose rows do not
    come back value for value raises an error.
    """
    report = []
    for name in CREATE_ORDER:
        df = tables[name].select(*[f.name for f in schema_of(name).fields])
        written = df.count()
        df.write.jdbc(url, name, mode="append", properties=properties)
        back = (spark.read.option("customSchema", custom_schema(schema_of(name)))
                .option("preferTimestampNTZ", "true").jdbc(url, name, properties=properties)
                .select(*df.columns))
        back = back.select(*[F.col(f.name).cast(f.dataType) for f in schema_of(name).fields])
        read_back = back.count()
        if not (df.exceptAll(back).isEmpty() and back.exceptAll(df).isEmpty()):
            raise RuntimeError(f"table {name} did not read back value for value")
        report.append((name, written, read_back))
    return spark.createDataFrame(report, "table_name string, rows_written bigint, rows_read_back bigint")
