"""Integrity checks for the rules the rental tables declare but Parquet cannot enforce.

Rules: ``primary_key`` / ``repeated`` / ``stored`` (ids), ``unique_name`` (status
names ignoring case), ``required`` (NOT NULL), ``length`` (VARCHAR(255), counted
in Unicode characters) and ``foreign_key`` (a non-NULL reference that names no
parent row; NULL passes).

Plan shape:
* ``required`` and ``length`` for all columns are tested in one scan: one array of
  conditional structs per row, exploded to the failures only.
* A reference check first reduces the child side to its distinct keys and joins
  those to the parent's key column.  When the keys are few (an arriving batch, a
  small dimension) Spark broadcasts them and streams the large parent once
  without shuffling it; otherwise it is a sort-merge join on the key.  NULL keys
  are removed before any join, so they never pile up in one partition.
* Id uniqueness is a ``groupBy(id)`` with map-side partial counts, so a hot id
  costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokewise.schema import FOREIGN_KEYS, TABLES, TEXT_LIMIT, ForeignKey

VIOLATION_COLUMNS = ("table_name", "batch_id", "rule", "column_name", "row_id")


def _violation(rule: str, column: str, cond: Column, length: Column | None = None) -> Column:
    return F.when(cond, F.struct(F.lit(rule).alias("rule"), F.lit(column).alias("column_name"),
                                 (length if length is not None else F.lit(None).cast("bigint"))
                                 .alias("length")))


def row_rule_violations(df: DataFrame, *, id_col: str, required: tuple[str, ...] = (),
                        text_columns: tuple[str, ...] = (), keep: tuple[str, ...] = ()) -> DataFrame:
    """``required`` and ``length`` failures of every row, in one pass.

    Returns ``keep`` columns, ``row_id`` (the id as text), ``rule``, ``column_name``
    and ``length`` (the character count for ``length`` failures, else NULL).
    """
    checks = [_violation("required", c, F.col(c).isNull()) for c in required]
    checks += [_violation("length", c, F.char_length(c) > TEXT_LIMIT, F.char_length(c).cast("bigint"))
               for c in text_columns]
    if not checks:
        raise ValueError("no rule to check")
    failures = F.filter(F.array(*checks), lambda v: v.isNotNull())
    return (df.select(*keep, F.col(id_col).cast("string").alias("row_id"),
                      F.explode(failures).alias("v"))
            .select(*keep, "row_id", "v.rule", "v.column_name", "v.length"))


def present_keys(keys: DataFrame, key_col: str, parent: DataFrame, parent_col: str = "id") -> DataFrame:
    """Non-NULL values of ``keys[key_col]`` that equal some parent key exactly.

    The keys are made distinct first, so when they are few Spark broadcasts them
    and streams the parent without shuffling it.  A key may appear more than once
    in the result if the parent repeats it; callers only semi- or anti-join it.
    """
    k = keys.select(F.col(key_col).alias("__key")).where(F.col("__key").isNotNull()).distinct()
    p = parent.select(F.col(parent_col).alias("__key"))
    return k.join(p, "__key", "inner").withColumnRenamed("__key", key_col)


def orphans(child: DataFrame, column: str, parent: DataFrame, parent_col: str = "id",
            few_keys: bool = False) -> DataFrame:
    """Rows of ``child`` whose non-NULL ``column`` names no parent row.

    ``few_keys`` suits a small child (an arriving batch) checked against a large
    parent: the child's distinct keys are looked up in the parent first.  Else a
    plain anti-join runs, which Spark broadcasts for a small parent and turns
    into one sort-merge join when both sides are large.
    """
    present = child.where(F.col(column).isNotNull())
    if few_keys:
        return present.join(present_keys(child, column, parent, parent_col), column, "left_anti")
    p = parent.select(F.col(parent_col).alias(column)).where(F.col(column).isNotNull())
    return present.join(p, column, "left_anti")


# ---------------------------------------------------------------- stored tables

# Parents so small that Spark broadcasts their ids: all references to them take one scan.
DIMENSIONS = ("bike_status", "stations")


def with_missing_flags(child: DataFrame, keys: list[ForeignKey], parents: dict[str, DataFrame]) -> DataFrame:
    """Adds ``__missing_<column>`` for each key: a non-NULL reference that names no parent row."""
    for fk in keys:
        ids = parents[fk.parent].select(F.col(fk.parent_column).alias("__id")).distinct().withColumn("__found", F.lit(True))
        child = (child.join(ids, F.col(fk.column) == F.col("__id"), "left")
                 .withColumn(f"__missing_{fk.column}", F.col(fk.column).isNotNull() & F.col("__found").isNull())
                 .drop("__id", "__found"))
    return child

def check_foreign_keys(tables: dict[str, DataFrame],
                       keys: tuple[ForeignKey, ...] = FOREIGN_KEYS) -> DataFrame:
    """One row per (table_name, column_name, row_id) whose reference names no parent."""
    parts = []
    for name in dict.fromkeys(fk.table for fk in keys):
        small = [fk for fk in keys if fk.table == name and fk.parent in DIMENSIONS]
        if small:
            flagged = with_missing_flags(tables[name], small, tables)
            bad = F.filter(F.array(*[F.struct(F.lit(fk.column).alias("column_name"),
                                              F.when(F.col(f"__missing_{fk.column}"), F.col(fk.column)).cast("string")
                                              .alias("value")) for fk in small]), lambda x: x["value"].isNotNull())
            parts.append(flagged.select(F.lit(name).alias("table_name"), F.col("id").cast("string").alias("row_id"),
                                        F.explode(bad).alias("bad"))
                         .select("table_name", "bad.column_name", "row_id", "bad.value"))
    for fk in (fk for fk in keys if fk.parent not in DIMENSIONS):
        child = tables[fk.table].select(F.col("id").alias("__row"), F.col(fk.column))
        bad = orphans(child, fk.column, tables[fk.parent], fk.parent_column)
        parts.append(bad.select(F.lit(fk.table).alias("table_name"), F.lit(fk.column).alias("column_name"),
                                F.col("__row").cast("string").alias("row_id"),
                                F.col(fk.column).cast("string").alias("value")))
    return _union_all(parts).distinct()


def check_lengths(tables: dict[str, DataFrame]) -> DataFrame:
    """Stored text values longer than 255 characters, one row per table, column and row."""
    parts = []
    for name, rules in TABLES.items():
        v = row_rule_violations(tables[name], id_col=rules.key, text_columns=rules.text_columns)
        parts.append(v.select(F.lit(name).alias("table_name"), "column_name", "row_id", "length"))
    return _union_all(parts).distinct()


def integrity_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Violation counts for every declared rule of the five tables, zero counts included."""
    parts = []
    for name, rules in TABLES.items():
        df = tables[name]
        # one pass per table counts NULLs, lengths and references to the small parents;
        # only the ids are grouped, for the key rule
        small = [fk for fk in FOREIGN_KEYS if fk.table == name and fk.parent in DIMENSIONS]
        checks = {f"required|{c}": F.col(c).isNull() for c in rules.required}
        checks |= {f"length|{c}": F.char_length(c) > TEXT_LIMIT for c in rules.text_columns}
        checks |= {f"foreign_key|{fk.column}": F.col(f"__missing_{fk.column}") for fk in small}
        totals = with_missing_flags(df, small, tables).agg(*[F.count_if(cond).alias(a) for a, cond in checks.items()])
        repeated = (df.groupBy(rules.key).agg(F.count(F.lit(1)).alias("__n"))
                    .where(F.col(rules.key).isNull() | (F.col("__n") > 1)))
        parts.append(repeated.agg(F.coalesce(F.sum("__n"), F.lit(0)).alias("violations")).select(
            F.lit(name).alias("table_name"), F.lit("primary_key").alias("rule"), F.lit(rules.key).alias("column_name"),
            "violations"))
        stack = ", ".join(f"'{a.split('|')[0]}', '{a.split('|')[1]}', CAST(`{a}` AS BIGINT)"
                          for a in totals.columns)
        parts.append(totals.selectExpr(
            f"stack({len(totals.columns)}, {stack}) AS (rule, column_name, violations)")
            .select(F.lit(name).alias("table_name"), "rule", "column_name", "violations"))
    names = tables["bike_status"].groupBy(F.lower("name").alias("n")).count()
    un = names.agg(F.coalesce(F.sum(F.when(F.col("n").isNotNull() & (F.col("count") > 1),
                                           F.col("count"))), F.lit(0)).alias("violations"))
    parts.append(un.select(F.lit("bike_status").alias("table_name"), F.lit("unique_name").alias("rule"),
                           F.lit("name").alias("column_name"), "violations"))
    for fk in (fk for fk in FOREIGN_KEYS if fk.parent not in DIMENSIONS):
        child = tables[fk.table].select(F.col(fk.column))
        bad = orphans(child, fk.column, tables[fk.parent], fk.parent_column)
        parts.append(bad.agg(F.count(F.lit(1)).alias("violations"))
                     .select(F.lit(fk.table).alias("table_name"), F.lit("foreign_key").alias("rule"),
                             F.lit(fk.column).alias("column_name"), "violations"))
    return _union_all(parts).select("table_name", "rule", "column_name",
                                    F.col("violations").cast("bigint").alias("violations"))


def restrict_blockers(tables: dict[str, DataFrame], parent: str, keys: DataFrame,
                      key_col: str = "id") -> DataFrame:
    """Rows that still reference parent keys about to be deleted.

    Every declared reference into ``parent`` restricts deletes except the
    payments' own parent link, which cascades.  ``keys`` holds the parent ids to
    delete in ``key_col``; the result is (table_name, column_name, row_id, value),
    one row per blocking child row.  The keys are few next to the child tables,
    so Spark broadcasts them and streams each child table once.
    """
    wanted = keys.select(F.col(key_col).alias("__key")).where(F.col("__key").isNotNull()).distinct()
    parts = []
    for fk in FOREIGN_KEYS:
        if fk.parent != parent or fk.table == fk.parent:
            continue
        child = tables[fk.table].select(F.col("id").alias("__row"), F.col(fk.column).alias("__key"))
        parts.append(child.join(wanted, "__key", "left_semi").select(
            F.lit(fk.table).alias("table_name"), F.lit(fk.column).alias("column_name"),
            F.col("__row").cast("string").alias("row_id"), F.col("__key").cast("string").alias("value")))
    if not parts:
        raise ValueError(f"nothing references {parent}")
    return _union_all(parts)


# ---------------------------------------------------------------- status names

def check_unique_names(bike_status: DataFrame, new_names: DataFrame) -> DataFrame:
    """Stored statuses and requested status names that clash ignoring case."""
    stored = bike_status.select(F.lit("bike_status").alias("table_name"),
                                F.col("id").cast("string").alias("row_id"), "name")
    requested = (new_names.where(F.col("target") == "bike_status")
                 .select(F.lit("new_names").alias("table_name"),
                         F.col("req_seq").cast("string").alias("row_id"), "name"))
    rows = stored.unionByName(requested).withColumn("__folded", F.lower("name"))
    clashing = (rows.where(F.col("__folded").isNotNull()).groupBy("__folded").count()
                .where(F.col("count") > 1).select("__folded"))
    return (rows.join(clashing, "__folded", "left_semi")
            .select("table_name", F.lit("unique_name").alias("rule"), F.lit("name").alias("column_name"),
                    "row_id", "name"))


# ---------------------------------------------------------------- arriving batches

def batch_violations(batch: DataFrame, table: str, stored: DataFrame,
                     parents: dict[str, DataFrame]) -> DataFrame:
    """Every rule violation of arriving rows (stored-table column names plus ``batch_id``).

    Exact copies within a file count once.  Returns distinct
    ``(batch_id, rule, column_name, row_id)``.
    """
    rules = TABLES[table]
    rows = batch.distinct()
    parts = [row_rule_violations(rows, id_col="id", required=rules.required,
                                 text_columns=rules.text_columns, keep=("batch_id",))
             .select("batch_id", "rule", "column_name", "row_id")]
    for fk in TABLES_FKS[table]:
        bad = orphans(rows.select("batch_id", "id", fk.column), fk.column, parents[fk.parent],
                      fk.parent_column, few_keys=True)
        parts.append(bad.select("batch_id", F.lit("foreign_key").alias("rule"),
                                F.lit(fk.column).alias("column_name"), F.col("id").alias("row_id")))
    parts.append(repeated_ids(rows).select("batch_id", F.lit("repeated").alias("rule"),
                                           F.lit("id").alias("column_name"), F.col("id").alias("row_id")))
    parts.append(stored_ids(rows, stored).select("batch_id", F.lit("stored").alias("rule"),
                                                 F.lit("id").alias("column_name"),
                                                 F.col("id").alias("row_id")))
    return _union_all(parts).distinct()


def repeated_ids(rows: DataFrame) -> DataFrame:
    """(batch_id, id) where two different rows of one file share a non-NULL id.

    ``rows`` must already hold each exact copy once.
    """
    return (rows.where(F.col("id").isNotNull()).groupBy("batch_id", "id").count()
            .where(F.col("count") > 1).select("batch_id", "id"))


def stored_ids(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """Distinct (batch_id, id) whose non-NULL id is already in the stored table."""
    keys = rows.select("batch_id", "id").where(F.col("id").isNotNull()).distinct()
    found = present_keys(keys, "id", stored, "id")
    return keys.join(found, "id", "left_semi").select("batch_id", "id")


def check_required(batches: dict[str, tuple[str, DataFrame]]) -> DataFrame:
    """NULLs in required columns of arriving files.

    ``batches`` maps an output table name to (stored table name, batch rows in
    stored-table column names with ``batch_id``).
    """
    parts = []
    for out_name, (table, rows) in batches.items():
        v = row_rule_violations(rows.distinct(), id_col="id", required=TABLES[table].required,
                                keep=("batch_id",))
        parts.append(v.select(F.lit(out_name).alias("table_name"), "batch_id", "rule", "column_name", "row_id"))
    return _union_all(parts).distinct()


def check_primary_keys(batches: dict[str, tuple[DataFrame, DataFrame]]) -> DataFrame:
    """Ids repeated within a file or already stored.

    ``batches`` maps an output table name to (batch rows with ``batch_id`` and
    ``id``, stored table).
    """
    parts = []
    for out_name, (rows, stored) in batches.items():
        rows = rows.distinct()
        for rule, found in (("repeated", repeated_ids(rows)), ("stored", stored_ids(rows, stored))):
            parts.append(found.select(F.lit(out_name).alias("table_name"), "batch_id",
                                      F.lit(rule).alias("rule"), F.lit("id").alias("column_name"),
                                      F.col("id").alias("row_id")))
    return _union_all(parts).distinct()


TABLES_FKS = {name: tuple(fk for fk in FOREIGN_KEYS if fk.table == name and fk.parent != name)
              for name in TABLES}


def _union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


CHECK_FOREIGN_KEYS_SQL = """
SELECT 'bikes' AS table_name, 'status_id' AS column_name, id AS row_id, CAST(status_id AS VARCHAR) AS value
FROM bikes WHERE status_id IS NOT NULL AND status_id NOT IN (SELECT id FROM bike_status WHERE id IS NOT NULL)
UNION
SELECT 'bikes', 'station_id', id, CAST(station_id AS VARCHAR)
FROM bikes WHERE station_id IS NOT NULL AND station_id NOT IN (SELECT id FROM stations WHERE id IS NOT NULL)
UNION
SELECT 'payments', 'parent_id', id, parent_id
FROM payments WHERE parent_id IS NOT NULL AND parent_id NOT IN (SELECT id FROM payments WHERE id IS NOT NULL)
UNION
SELECT 'histories', 'status_id', id, CAST(status_id AS VARCHAR)
FROM histories WHERE status_id IS NOT NULL AND status_id NOT IN (SELECT id FROM bike_status WHERE id IS NOT NULL)
UNION
SELECT 'histories', 'station_id', id, CAST(station_id AS VARCHAR)
FROM histories WHERE station_id IS NOT NULL AND station_id NOT IN (SELECT id FROM stations WHERE id IS NOT NULL)
UNION
SELECT 'histories', 'bike_id', id, bike_id
FROM histories WHERE bike_id IS NOT NULL AND bike_id NOT IN (SELECT id FROM bikes WHERE id IS NOT NULL)
UNION
SELECT 'histories', 'payment_id', id, payment_id
FROM histories WHERE payment_id IS NOT NULL AND payment_id NOT IN (SELECT id FROM payments WHERE id IS NOT NULL)
"""


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Written row by row from the declared rules, independently of the plans above.

def _length_sql() -> str:
    parts = []
    for name, rules in TABLES.items():
        for c in rules.text_columns:
            parts.append(f"SELECT '{name}' AS table_name, '{c}' AS column_name, "
                         f"CAST({rules.key} AS VARCHAR) AS row_id, CAST(length({c}) AS BIGINT) AS length "
                         f"FROM {name} WHERE length({c}) > {TEXT_LIMIT}")
    return "\nUNION\n".join(parts)


def _audit_sql() -> str:
    parts = []
    for name, rules in TABLES.items():
        k = rules.key
        parts.append(f"SELECT '{name}', 'primary_key', '{k}', (SELECT count(*) FROM {name} WHERE {k} IS NULL "
                     f"OR {k} IN (SELECT {k} FROM {name} GROUP BY {k} HAVING count(*) > 1))")
        for c in rules.required:
            parts.append(f"SELECT '{name}', 'required', '{c}', (SELECT count(*) FROM {name} WHERE {c} IS NULL)")
        for c in rules.text_columns:
            parts.append(f"SELECT '{name}', 'length', '{c}', "
                         f"(SELECT count(*) FROM {name} WHERE length({c}) > {TEXT_LIMIT})")
    parts.append("SELECT 'bike_status', 'unique_name', 'name', (SELECT count(*) FROM bike_status WHERE lower(name) "
                 "IN (SELECT lower(name) FROM bike_status GROUP BY lower(name) HAVING count(*) > 1))")
    for fk in FOREIGN_KEYS:
        parts.append(f"SELECT '{fk.table}', 'foreign_key', '{fk.column}', (SELECT count(*) FROM {fk.table} "
                     f"WHERE {fk.column} IS NOT NULL AND {fk.column} NOT IN "
                     f"(SELECT {fk.parent_column} FROM {fk.parent} WHERE {fk.parent_column} IS NOT NULL))")
    body = "\nUNION ALL\n".join(parts)
    return f"SELECT col0 AS table_name, col1 AS rule, col2 AS column_name, CAST(col3 AS BIGINT) AS violations " \
           f"FROM ({body}) AS t(col0, col1, col2, col3)"


def _batch_sql(source: str, required: tuple[str, ...], text: tuple[str, ...],
               fks: tuple[ForeignKey, ...], stored: str) -> str:
    rows = f"(SELECT DISTINCT * FROM {source})"
    parts = [f"SELECT batch_id, 'required' AS rule, '{c}' AS column_name, id AS row_id FROM {rows} "
             f"WHERE {c} IS NULL" for c in required]
    parts += [f"SELECT batch_id, 'length', '{c}', id FROM {rows} WHERE length({c}) > {TEXT_LIMIT}" for c in text]
    parts += [f"SELECT batch_id, 'foreign_key', '{fk.column}', id FROM {rows} WHERE {fk.column} IS NOT NULL "
              f"AND {fk.column} NOT IN (SELECT id FROM {fk.parent} WHERE id IS NOT NULL)" for fk in fks]
    parts.append(f"SELECT batch_id, 'repeated', 'id', id FROM {rows} WHERE id IS NOT NULL "
                 f"GROUP BY batch_id, id HAVING count(*) > 1")
    parts.append(f"SELECT batch_id, 'stored', 'id', id FROM {rows} WHERE id IN (SELECT id FROM {stored})")
    return "\nUNION\n".join(parts)


BIKE_BATCH_AS_BIKES_SQL = """(SELECT BatchId AS batch_id, Id AS id, KeyBarcode AS key_barcode,
  ReferenceId AS reference_id, LicensePlate AS license_plate, LotNo AS lot_no, Remark AS remark,
  Detail AS detail, ArrivalDate AS arrival_date, CreatedAt AS created_at, UpdatedAt AS updated_at,
  StatusId AS status_id, StationId AS station_id FROM bike_batch)"""

CHECK_LENGTHS_SQL = _length_sql()

INTEGRITY_AUDIT_SQL = _audit_sql()

VALIDATE_HISTORY_BATCH_SQL = _batch_sql("history_batch", TABLES["histories"].required,
                                        TABLES["histories"].text_columns, TABLES_FKS["histories"], "histories")

VALIDATE_BIKE_BATCH_SQL = _batch_sql(BIKE_BATCH_AS_BIKES_SQL, TABLES["bikes"].required,
                                     TABLES["bikes"].text_columns, TABLES_FKS["bikes"], "bikes")

CHECK_REQUIRED_SQL = "\nUNION\n".join(
    [f"SELECT 'history_batch' AS table_name, batch_id, 'required' AS rule, '{c}' AS column_name, id AS row_id "
     f"FROM history_batch WHERE {c} IS NULL" for c in TABLES["histories"].required]
    + [f"SELECT 'bike_batch', batch_id, 'required', '{c}', id FROM {BIKE_BATCH_AS_BIKES_SQL} WHERE {c} IS NULL"
       for c in TABLES["bikes"].required])

CHECK_PRIMARY_KEYS_SQL = f"""
SELECT 'history_batch' AS table_name, batch_id, 'repeated' AS rule, 'id' AS column_name, id AS row_id
FROM (SELECT DISTINCT * FROM history_batch) WHERE id IS NOT NULL GROUP BY batch_id, id HAVING count(*) > 1
UNION
SELECT 'history_batch', batch_id, 'stored', 'id', id FROM history_batch WHERE id IN (SELECT id FROM histories)
UNION
SELECT 'bike_batch', batch_id, 'repeated', 'id', id
FROM (SELECT DISTINCT * FROM {BIKE_BATCH_AS_BIKES_SQL}) WHERE id IS NOT NULL GROUP BY batch_id, id HAVING count(*) > 1
UNION
SELECT 'bike_batch', BatchId, 'stored', 'id', Id FROM bike_batch WHERE Id IN (SELECT id FROM bikes)
"""

CHECK_UNIQUE_NAMES_SQL = """
WITH named AS (
  SELECT 'bike_status' AS table_name, CAST(id AS VARCHAR) AS row_id, name FROM bike_status
  UNION ALL
  SELECT 'new_names', CAST(req_seq AS VARCHAR), name FROM new_names WHERE target = 'bike_status'
)
SELECT table_name, 'unique_name' AS rule, 'name' AS column_name, row_id, name FROM named
WHERE lower(name) IN (SELECT lower(name) FROM named GROUP BY lower(name) HAVING count(*) > 1)
"""
