"""Splits the rental tables into rows that obey the declared rules and rows to quarantine.

A row is at fault itself when a text is too long, when a status repeats the name of one with a lower
id, or when it refers to a row that does not exist.  Rows that refer to a quarantined row
follow it, at any depth, so the rows kept never point at one that is gone.

Tables are judged parents first.  References to statuses and stations are looked up in the scan
that checks the lengths; the others take one anti-join with the parent rows kept so far.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.operators.hierarchy import payments_below
from spokewise.operators.integrity import DIMENSIONS, orphans
from spokewise.schema import CREATE_ORDER, TABLES, TEXT_LIMIT, foreign_keys_of
from spokewise.session import stored


def quarantined_rows(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """(id, own_fault) of the rows to quarantine, by table.

    ``own_fault`` is false for rows that only refer to a quarantined one.  Ids must be filled and unique.
    """
    found: dict[str, DataFrame] = {}
    for name in CREATE_ORDER:
        rows = _unsound(name, tables, found).groupBy("id").agg(F.max("own_fault").alias("own_fault"))
        found[name] = stored(rows, f"quarantine-{name}")
        if name == "payments":
            below = payments_below(found[name].select(F.lit("all").alias("request"), F.col("id").alias("member")), tables[name])
            found[name] = stored(below.select(F.col("member").alias("id")).join(found[name], "id", "left")
                                 .select("id", F.coalesce("own_fault", F.lit(False)).alias("own_fault")), f"quarantine-{name}")
    return found


def _unsound(name: str, tables: dict[str, DataFrame], found: dict[str, DataFrame]) -> DataFrame:
    """(id, own_fault) for each rule that a row breaks and each quarantined row it refers to."""
    rows = tables[name]
    own = [F.char_length(c) > TEXT_LIMIT for c in TABLES[name].text_columns]
    follows = [F.lit(False)]
    if name == "bike_status":
        first = rows.groupBy(F.lower("name").alias("__name")).agg(F.min("id").alias("__first"))
        rows = rows.join(first, F.lower("name") == F.col("__name"), "left")
        own.append(F.col("id") > F.col("__first"))
    large = []
    for fk in foreign_keys_of(name):
        if fk.parent not in DIMENSIONS:
            large.append(fk)
            continue
        known, bad = f"__known_{fk.column}", f"__bad_{fk.column}"
        parents = (tables[fk.parent].select("id").join(found[fk.parent].select("id", F.lit(True).alias(bad)), "id", "left")
                   .withColumnRenamed("id", known))
        rows = rows.join(parents, F.col(fk.column) == F.col(known), "left")
        own.append(F.col(fk.column).isNotNull() & F.col(known).isNull())
        follows.append(F.col(bad))
    own_fault = F.coalesce(reduce(or_, own), F.lit(False))
    parts = [rows.where(own_fault | reduce(or_, follows)).select("id", own_fault.alias("own_fault"))]
    for fk in large:
        child = tables[name].select("id", F.col(fk.column).alias("__parent"))
        if fk.parent == name:       # who refers to a quarantined row of the same table is found afterwards
            parts.append(orphans(child, "__parent", tables[name]).select("id", F.lit(True).alias("own_fault")))
            continue
        kept = tables[fk.parent].select("id").join(found[fk.parent], "id", "left_anti")
        gone = found[fk.parent].select(F.col("id").alias("__parent"), F.lit(False).alias("__missing"))
        parts.append(orphans(child, "__parent", kept).join(gone, "__parent", "left")
                     .select("id", F.coalesce("__missing", F.lit(True)).alias("own_fault")))
    return reduce(DataFrame.unionByName, parts)


# Reference SQL (DuckDB): all references in one list, followed from the faulty rows.
def _quarantine_sql() -> str:
    links = [f"SELECT '{fk.table}' AS table_name, CAST(id AS VARCHAR) AS row_id, '{fk.parent}' AS parent, "
             f"CAST({fk.column} AS VARCHAR) AS parent_id FROM {fk.table} WHERE {fk.column} IS NOT NULL"
             for name in TABLES for fk in foreign_keys_of(name)]
    ids = [f"SELECT '{name}' AS table_name, CAST(id AS VARCHAR) AS row_id FROM {name}" for name in TABLES]
    long = [f"SELECT '{name}', CAST(id AS VARCHAR) FROM {name} WHERE "
            + " OR ".join(f"length({c}) > {TEXT_LIMIT}" for c in rules.text_columns) for name, rules in TABLES.items()]
    union = "\n  UNION ALL ".join
    return f"""
WITH RECURSIVE links AS ({union(links)}),
ids AS ({union(ids)}),
faulty(table_name, row_id) AS (
  {union(long)}
  UNION ALL SELECT 'bike_status', CAST(s.id AS VARCHAR) FROM bike_status s
    WHERE EXISTS (SELECT 1 FROM bike_status t WHERE lower(t.name) = lower(s.name) AND t.id < s.id)
  UNION ALL SELECT l.table_name, l.row_id FROM links l LEFT JOIN ids i ON i.table_name = l.parent AND i.row_id = l.parent_id
    WHERE i.row_id IS NULL
),
gone(table_name, row_id) AS (
  SELECT table_name, row_id FROM faulty
  UNION
  SELECT l.table_name, l.row_id FROM gone g JOIN links l ON l.parent = g.table_name AND l.parent_id = g.row_id
)
SELECT g.table_name, g.row_id, f.row_id IS NOT NULL AS own_fault
FROM gone g LEFT JOIN (SELECT DISTINCT * FROM faulty) f ON f.table_name = g.table_name AND f.row_id = g.row_id
"""


EXPORT_VALID_TABLES_SQL = _quarantine_sql()
