"""Changes to the small dimension tables and to the table catalog.

Statuses and stations receive generated ids: the current maximum id (0 for an
empty table) plus the rank of each new row in a caller-named order.  That rank
is a global ``row_number`` and so runs in one partition; this is meant for the
two small dimensions, never for the rental or payment tables, which bring their
own ids.  One writer at a time is assumed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokewise.schema import CREATE_ORDER, DROP_ORDER, schema_of
from spokewise.sources.tables import table_path

# The three standard status labels, in the order they are seeded.
STANDARD_STATUSES = ("Available", "Borrowed", "OutOfOrder")


def _next_ids(rows: DataFrame, existing: DataFrame, order_col: str) -> DataFrame:
    """Adds ``id`` = max(existing id, 0) + rank of the row by ``order_col``.

    The current maximum is one scalar, computed by a distributed aggregation.
    """
    top = existing.agg(F.coalesce(F.max("id"), F.lit(0)).cast("bigint")).first()[0]
    ranked = rows.withColumn("__rank", F.row_number().over(Window.orderBy(order_col)))
    return ranked.withColumn("id", (F.lit(int(top)) + F.col("__rank")).cast("bigint")).drop("__rank")


def append_statuses(new_names: DataFrame, bike_status: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accept status requests whose name is new ignoring case; returns (accepted, rejected).

    ``accepted`` is (req_seq, id, name) for the rows to append; ``rejected`` is
    (req_seq, name, reason).  A request clashing with a stored name, or with an
    earlier accepted request, is rejected.  Spaces and accents count.
    """
    req = new_names.where(F.col("target") == "bike_status").select("req_seq", "name")
    stored = bike_status.select(F.lower("name").alias("__folded")).distinct()
    folded = req.withColumn("__folded", F.lower("name"))
    fresh = folded.join(stored, "__folded", "left_anti")
    first = fresh.withColumn("__n", F.row_number().over(Window.partitionBy("__folded").orderBy("req_seq")))
    accepted = _next_ids(first.where(F.col("__n") == 1).select("req_seq", "name"), bike_status, "req_seq")
    rejected = (folded.join(accepted.select("req_seq"), "req_seq", "left_anti")
                .join(stored.withColumn("__stored", F.lit(True)), "__folded", "left")
                .select("req_seq", "name",
                        F.when(F.col("__stored"), F.lit("name already stored"))
                        .otherwise(F.lit("name requested earlier")).alias("reason")))
    return accepted.select("req_seq", "id", "name"), rejected


def append_stations(new_names: DataFrame, stations: DataFrame) -> DataFrame:
    """Every station request accepted (names may repeat), new ids, NULL location."""
    req = new_names.where(F.col("target") == "stations").select("req_seq", "name")
    return _next_ids(req, stations, "req_seq").select(
        "req_seq", "id", "name", F.lit(None).cast("string").alias("location"))


def seed_statuses(bike_status: DataFrame, seeds: tuple[str, ...] = STANDARD_STATUSES) -> DataFrame:
    """The status table after adding each seed whose name is not stored (ignoring case).

    Running it on its own output adds nothing.
    """
    spark = bike_status.sparkSession
    wanted = spark.createDataFrame([(i + 1, s) for i, s in enumerate(seeds)], "seq int, name string")
    stored = bike_status.select(F.lower("name").alias("__folded")).distinct()
    missing = (wanted.withColumn("__folded", F.lower("name")).join(stored, "__folded", "left_anti")
               .select("seq", "name"))
    added = _next_ids(missing, bike_status, "seq").select("id", "name")
    return bike_status.select("id", "name").unionByName(added)


def delete_statuses(bike_status: DataFrame, bikes: DataFrame, histories: DataFrame,
                    names: tuple[str, ...] = STANDARD_STATUSES) -> DataFrame:
    """(name, status_id, blockers, deleted) for each requested status name.

    A status is deleted only when no bike and no rental uses its id.  Usage is
    counted with one partial aggregation per table, so the large rental table is
    scanned once and never shuffled row by row.
    """
    spark = bike_status.sparkSession
    req = spark.createDataFrame([(n,) for n in names], "name string")
    matched = (req.withColumn("__folded", F.lower("name"))
               .join(bike_status.select(F.col("id").alias("status_id"), F.lower("name").alias("__folded")),
                     "__folded", "left"))
    usage = (bikes.groupBy("status_id").agg(F.count(F.lit(1)).alias("n"))
             .unionByName(histories.groupBy("status_id").agg(F.count(F.lit(1)).alias("n")))
             .groupBy("status_id").agg(F.sum("n").alias("blockers")))
    return (matched.join(usage, "status_id", "left")
            .select("name", "status_id", F.coalesce("blockers", F.lit(0)).cast("bigint").alias("blockers"),
                    (F.col("status_id").isNotNull() & F.coalesce(F.col("blockers") == 0, F.lit(True)))
                    .alias("deleted")))


def remaining_statuses(bike_status: DataFrame, outcome: DataFrame) -> DataFrame:
    """The status table without the rows :func:`delete_statuses` deleted."""
    gone = outcome.where("deleted").select(F.col("status_id").alias("id"))
    return bike_status.join(gone, "id", "left_anti")


def register_tables(spark: SparkSession, database: str, location: str, tables_dir: str) -> None:
    """Put the five stored tables into the catalog where they lie, parents first; copies nothing."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")
    for name in CREATE_ORDER:
        spark.catalog.createTable(f"{database}.{name}", path=table_path(tables_dir, name), source="parquet",
                                  schema=schema_of(name))


def drop_tables(spark: SparkSession, database: str) -> DataFrame:
    """Drop the five rental tables, children before parents; returns (step, table_name)."""
    steps = []
    for step, name in enumerate(DROP_ORDER, start=1):
        spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{name}`")
        if spark.catalog.tableExists(f"{database}.{name}"):
            raise RuntimeError(f"table {database}.{name} still exists")
        steps.append((step, name))
    return spark.createDataFrame(steps, "step bigint, table_name string")


# Reference SQL (DuckDB) for the dimension jobs on the standard requests.
APPEND_STATUSES_SQL = """
WITH req AS (SELECT req_seq, name FROM new_names WHERE target = 'bike_status'),
fresh AS (SELECT * FROM req WHERE lower(name) NOT IN (SELECT lower(name) FROM bike_status)),
firsts AS (SELECT * FROM fresh QUALIFY row_number() OVER (PARTITION BY lower(name) ORDER BY req_seq) = 1)
SELECT req_seq, CAST((SELECT coalesce(max(id), 0) FROM bike_status) + row_number() OVER (ORDER BY req_seq)
                     AS BIGINT) AS id, name
FROM firsts
"""

APPEND_STATIONS_SQL = """
SELECT req_seq, CAST((SELECT coalesce(max(id), 0) FROM stations) + row_number() OVER (ORDER BY req_seq)
                     AS BIGINT) AS id, name, CAST(NULL AS VARCHAR) AS location
FROM new_names WHERE target = 'stations'
"""

SEED_STATUSES_SQL = """
WITH seeds(seq, name) AS (VALUES (1, 'Available'), (2, 'Borrowed'), (3, 'OutOfOrder')),
missing AS (SELECT * FROM seeds WHERE lower(name) NOT IN (SELECT lower(name) FROM bike_status))
SELECT id, name FROM bike_status
UNION ALL
SELECT CAST((SELECT coalesce(max(id), 0) FROM bike_status) + row_number() OVER (ORDER BY seq) AS BIGINT), name
FROM missing
"""

DELETE_STATUSES_SQL = """
WITH req(name) AS (VALUES ('Available'), ('Borrowed'), ('OutOfOrder')),
matched AS (SELECT r.name, s.id AS status_id FROM req r LEFT JOIN bike_status s ON lower(s.name) = lower(r.name)),
used AS (SELECT status_id, count(*) AS n FROM (SELECT status_id FROM bikes UNION ALL SELECT status_id FROM histories)
         GROUP BY status_id)
SELECT m.name, m.status_id, CAST(coalesce(u.n, 0) AS BIGINT) AS blockers,
       (m.status_id IS NOT NULL AND coalesce(u.n, 0) = 0) AS deleted
FROM matched m LEFT JOIN used u ON u.status_id = m.status_id
"""
