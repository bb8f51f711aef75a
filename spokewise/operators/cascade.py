"""Key changes that cascade: renumbering stations or payments, deleting payment trees.

Parquet tables cannot be updated in place, so each job validates first, then
writes new snapshots of every table it changes into a target folder, and
returns the rows it changed.  A rejected request writes nothing.

Mappings are applied all at once (a swap of two ids works) by joining each
referencing column to the mapping.  The mapping is small next to the rental
table, so Spark broadcasts it when its size allows and the rental table streams
through without a shuffle; nullable reference columns use the NULL-spreading
join when a shuffle is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.operators.hierarchy import delete_blockers, removable_payments
from spokewise.operators.integrity import present_keys
from spokewise.operators.joins import left_join_nullable
from spokewise.session import stored
from spokewise.sources.tables import write_snapshot


def _applied_mapping(mapping: DataFrame, parent: DataFrame) -> DataFrame:
    """Mapping rows whose old id names an existing parent row (others are ignored)."""
    found = present_keys(mapping, "old_id", parent, "id")
    return mapping.join(found, "old_id", "left_semi").select("old_id", "new_id")


def mapping_problems(mapping: DataFrame, parent: DataFrame) -> DataFrame:
    """Reasons to reject a mapping: a repeated old id, or two rows ending on one id.

    After the mapping, the ids are the unmapped parent ids plus the applied new
    ids.  A clash is either two applied rows with the same new id, or an applied
    new id equal to a parent id that is not itself remapped.  Only the mapping is
    grouped; the parent table is only probed with the mapping's few distinct keys,
    so it is scanned but never shuffled.
    """
    repeated = (mapping.groupBy("old_id").count().where(F.col("count") > 1)
                .select(F.lit("repeated_old_id").alias("problem"), F.col("old_id").cast("string").alias("id")))
    applied = _applied_mapping(mapping, parent)
    twice = (applied.groupBy("new_id").count().where(F.col("count") > 1)
             .select(F.lit("duplicate_new_id").alias("problem"), F.col("new_id").cast("string").alias("id")))
    in_use = present_keys(applied, "new_id", parent, "id")
    taken = (in_use.join(applied.select(F.col("old_id").alias("new_id")), "new_id", "left_anti")
             .select(F.lit("new_id_in_use").alias("problem"), F.col("new_id").cast("string").alias("id")))
    return repeated.unionByName(twice).unionByName(taken)


def _remap(df: DataFrame, column: str, applied: DataFrame, spread_by: str) -> DataFrame:
    """Adds ``__new_<column>``: the mapped value where the mapping applies, else the value."""
    m = applied.select(F.col("old_id").alias("__old"), F.col("new_id").alias("__new"))
    joined = left_join_nullable(df, m, column, "__old", spread_by=spread_by)
    return joined.withColumn(f"__new_{column}", F.coalesce(F.col("__new"), F.col(column))).drop("__new")


def rekey_stations(mapping: DataFrame, stations: DataFrame, bikes: DataFrame, histories: DataFrame,
                   target_dir: str | None = None) -> DataFrame:
    """Renumber stations and carry the new ids into bikes and rentals, all at once.

    Returns one row per changed value (table_name, row_id, old_station_id,
    new_station_id), or no rows when the mapping is rejected.  With
    ``target_dir`` the new stations, bikes and histories are written there.
    """
    spark = mapping.sparkSession
    schema = "table_name string, row_id string, old_station_id bigint, new_station_id bigint"
    if not mapping_problems(mapping, stations).isEmpty():
        return spark.createDataFrame([], schema)
    applied = _applied_mapping(mapping, stations)
    new_st = _remap(stations, "id", applied, spread_by="id")
    new_bikes = _remap(bikes, "station_id", applied, spread_by="id")
    new_hist = _remap(histories, "station_id", applied, spread_by="id")
    if target_dir:
        write_snapshot(new_st.withColumn("id", F.col("__new_id")).select(*stations.columns),
                       f"{target_dir}/stations.parquet")
        write_snapshot(new_bikes.withColumn("station_id", F.col("__new_station_id")).select(*bikes.columns),
                       f"{target_dir}/bikes.parquet")
        write_snapshot(new_hist.withColumn("station_id", F.col("__new_station_id"))
                       .select(*histories.columns), f"{target_dir}/histories.parquet")
    parts = [
        new_st.where(F.col("id") != F.col("__new_id")).select(
            F.lit("stations").alias("table_name"), F.col("id").cast("string").alias("row_id"),
            F.col("id").alias("old_station_id"), F.col("__new_id").alias("new_station_id")),
        new_bikes.where(F.col("station_id") != F.col("__new_station_id")).select(
            F.lit("bikes").alias("table_name"), F.col("id").alias("row_id"),
            F.col("station_id").alias("old_station_id"), F.col("__new_station_id").alias("new_station_id")),
        new_hist.where(F.col("station_id") != F.col("__new_station_id")).select(
            F.lit("histories").alias("table_name"), F.col("id").alias("row_id"),
            F.col("station_id").alias("old_station_id"), F.col("__new_station_id").alias("new_station_id")),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def rekey_payments(mapping: DataFrame, payments: DataFrame, histories: DataFrame,
                   target_dir: str | None = None) -> DataFrame:
    """Renumber payments and carry the new ids into parent links and rental links.

    Returns (table_name, column_name, row_id, old_value, new_value) per changed
    value, or no rows when the mapping is rejected.
    """
    spark = mapping.sparkSession
    schema = "table_name string, column_name string, row_id string, old_value string, new_value string"
    if not mapping_problems(mapping, payments).isEmpty():
        return spark.createDataFrame([], schema)
    applied = _applied_mapping(mapping, payments)
    p = _remap(_remap(payments, "id", applied, spread_by="id"), "parent_id", applied, spread_by="id")
    h = _remap(histories, "payment_id", applied, spread_by="id")
    if target_dir:
        write_snapshot(p.withColumns({"id": F.col("__new_id"), "parent_id": F.col("__new_parent_id")})
                       .select(*payments.columns), f"{target_dir}/payments.parquet")
        write_snapshot(h.withColumn("payment_id", F.col("__new_payment_id")).select(*histories.columns),
                       f"{target_dir}/histories.parquet")

    def changes(df: DataFrame, table: str, column: str) -> DataFrame:
        return df.where(F.col(column) != F.col(f"__new_{column}")).select(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
            F.col("id").alias("row_id"), F.col(column).alias("old_value"),
            F.col(f"__new_{column}").alias("new_value"))

    return (changes(p, "payments", "id").unionByName(changes(p, "payments", "parent_id"))
            .unionByName(changes(h, "histories", "payment_id")))


def check_delete_blockers(deletes: DataFrame, payments: DataFrame, histories: DataFrame) -> DataFrame:
    """Rentals pointing into the tree of each requested payment deletion."""
    requested = deletes.select(F.col("payment_id").alias("request"))
    return delete_blockers(requested, payments, histories).select(
        F.col("request").alias("payment_id"), F.col("member").alias("blocked_payment_id"), "history_id")


def cascade_delete_payments(deletes: DataFrame, payments: DataFrame, histories: DataFrame,
                            target_dir: str | None = None) -> DataFrame:
    """Delete requested payments with every payment below them, unless a rental uses the tree.

    Returns the removed payment ids.  With ``target_dir`` the remaining payments
    are written there as the new payments table; blocked requests remove nothing.
    """
    requested = deletes.select(F.col("payment_id").alias("request"))
    removed = stored(removable_payments(requested, payments, histories), "removed-payments")
    if target_dir:
        keep = payments.join(removed.select(F.col("payment_id").alias("id")), "id", "left_anti")
        write_snapshot(keep.select(*payments.columns), f"{target_dir}/payments.parquet")
    return removed


CHECK_DELETE_BLOCKERS_SQL = """
WITH RECURSIVE closure(request, member) AS (
  SELECT DISTINCT d.payment_id, d.payment_id
  FROM payment_deletes d JOIN payments p ON p.id = d.payment_id
  UNION
  SELECT c.request, p.id FROM closure c JOIN payments p ON p.parent_id = c.member
)
SELECT c.request AS payment_id, c.member AS blocked_payment_id, h.id AS history_id
FROM closure c JOIN histories h ON h.payment_id = c.member
"""

CASCADE_DELETE_PAYMENTS_SQL = """
WITH RECURSIVE closure(request, member) AS (
  SELECT DISTINCT d.payment_id, d.payment_id
  FROM payment_deletes d JOIN payments p ON p.id = d.payment_id
  UNION
  SELECT c.request, p.id FROM closure c JOIN payments p ON p.parent_id = c.member
),
blocked AS (
  SELECT DISTINCT c.request FROM closure c JOIN histories h ON h.payment_id = c.member
)
SELECT DISTINCT member AS payment_id FROM closure
WHERE request NOT IN (SELECT request FROM blocked)
"""

CASCADE_REKEY_SQL = """
WITH m AS (SELECT old_id, new_id FROM station_rekeys),
rejected AS (
  SELECT 1 AS x FROM m GROUP BY old_id HAVING count(*) > 1
  UNION ALL
  SELECT 1 FROM (SELECT coalesce(m.new_id, s.id) AS nid FROM stations s LEFT JOIN m ON m.old_id = s.id)
  GROUP BY nid HAVING count(*) > 1
),
applied AS (SELECT * FROM m WHERE old_id IN (SELECT id FROM stations) AND NOT EXISTS (SELECT 1 FROM rejected))
SELECT 'stations' AS table_name, CAST(s.id AS VARCHAR) AS row_id, s.id AS old_station_id, a.new_id AS new_station_id
FROM stations s JOIN applied a ON a.old_id = s.id WHERE a.new_id <> s.id
UNION ALL
SELECT 'bikes', b.id, b.station_id, a.new_id FROM bikes b JOIN applied a ON a.old_id = b.station_id
WHERE a.new_id <> b.station_id
UNION ALL
SELECT 'histories', h.id, h.station_id, a.new_id FROM histories h JOIN applied a ON a.old_id = h.station_id
WHERE a.new_id <> h.station_id
"""

REKEY_PAYMENTS_SQL = """
WITH m AS (SELECT old_id, new_id FROM payment_rekeys),
rejected AS (
  SELECT 1 AS x FROM m GROUP BY old_id HAVING count(*) > 1
  UNION ALL
  SELECT 1 FROM (SELECT coalesce(m.new_id, p.id) AS nid FROM payments p LEFT JOIN m ON m.old_id = p.id)
  GROUP BY nid HAVING count(*) > 1
),
applied AS (SELECT * FROM m WHERE old_id IN (SELECT id FROM payments) AND NOT EXISTS (SELECT 1 FROM rejected))
SELECT 'payments' AS table_name, 'id' AS column_name, p.id AS row_id, p.id AS old_value, a.new_id AS new_value
FROM payments p JOIN applied a ON a.old_id = p.id WHERE a.new_id <> p.id
UNION ALL
SELECT 'payments', 'parent_id', p.id, p.parent_id, a.new_id FROM payments p JOIN applied a ON a.old_id = p.parent_id
WHERE a.new_id <> p.parent_id
UNION ALL
SELECT 'histories', 'payment_id', h.id, h.payment_id, a.new_id FROM histories h
JOIN applied a ON a.old_id = h.payment_id WHERE a.new_id <> h.payment_id
"""
