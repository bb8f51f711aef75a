"""Validated loads of arriving files into the bike and rental tables.

Arriving rows come in files (``batch_id``) meant to load in ascending order.  A
file loads whole or not at all: any violation of the table's rules rejects it.
Exact copies of a row inside a file count once.

Most rules look at one file only (required columns, text lengths, references,
ids repeated inside the file, ids already stored), so they are checked for all
files at once, set-based.  One rule depends on order: a file is also rejected
when one of its ids was loaded by an *earlier accepted* file.  Instead of one
Spark job per file, :func:`decide_files` settles that rule with a short loop
over the (small) set of pairs of files that share an id: each step, a
file whose shared ids are all first claimed by itself is accepted, and a file
sharing an id with an earlier accepted file is rejected.  Several steps run
between two writes, and settled files and ids leave the working set.

The merge (upsert) path keeps the newest version of each rental by
``updated_at``; only rentals touched by arriving files are regrouped, the rest of
the table passes through untouched.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokewise.functions.audit import stamp_audit_times
from spokewise.operators.integrity import batch_violations
from spokewise.schema import TABLES
from spokewise.session import stored as write_and_read
from spokewise.sources.tables import FIND_IDS, append_rows, rows_with_ids

REPORT_SCHEMA = "batch_id bigint, accepted boolean, rows_added bigint"


# Decision steps between two writes.  Each step settles at least one file of every chain
# of files that share ids.
STEPS_PER_WRITE = 8


def _keep(df: DataFrame) -> DataFrame:
    """A result that several later steps read, written to the scratch folder."""
    return write_and_read(df, "load")


def _decide_step(claims: DataFrame) -> DataFrame:
    """One step over ``claims`` (batch_id, id, status): files A(ccepted), R(ejected) or U(ndecided).

    An undecided file is rejected if an earlier accepted file has one of its ids, and
    accepted if no earlier file that may still load has any of them.  The windows hold the files that
    share ids with one file.
    """
    by_id, by_file = Window.partitionBy("id"), Window.partitionBy("batch_id")
    status, batch = F.col("status"), F.col("batch_id")
    return (claims
            .withColumn("__live", F.min(F.when(status != "R", batch)).over(by_id))
            .withColumn("__accepted", F.min(F.when(status == "A", batch)).over(by_id))
            .withColumn("__hit", F.coalesce(F.max(F.col("__accepted") < batch).over(by_file), F.lit(False)))
            .withColumn("__first", F.min(F.coalesce(F.col("__live") == batch, F.lit(False))).over(by_file))
            .select("batch_id", "id", F.when(status != "U", status).when(F.col("__hit"), "R")
                    .when(F.col("__first"), "A").otherwise("U").alias("status")))


def _file_pairs(shared: DataFrame) -> DataFrame:
    """Claims on one id for each two files that share any of ``shared`` (batch_id, id).

    However many ids two files share, one is enough to tell that they exclude each other.  A huge file
    that is delivered twice thus takes two rows, and its ids are compared in as many tasks as they fill.
    """
    pairs = (shared.withColumnRenamed("batch_id", "first").join(shared.withColumnRenamed("batch_id", "second"), "id")
             .where(F.col("first") < F.col("second")).select("first", "second").distinct())
    return pairs.select(F.explode(F.array("first", "second")).alias("batch_id"),
                        F.concat_ws("-", "first", "second").alias("id"), F.lit("U").alias("status"))


def decide_files(files: DataFrame, rejected: DataFrame, ids: DataFrame) -> DataFrame:
    """(batch_id, accepted) for every file, applying files in ascending order.

    ``files``: distinct batch_id.  ``rejected``: batch_id of files failing any
    order-free rule.  ``ids``: distinct (batch_id, id) of non-NULL ids.  A file
    not rejected outright is accepted unless it shares an id with an earlier
    accepted file.
    """
    rejected = rejected.select("batch_id").distinct()
    open_ids = ids.join(rejected, "batch_id", "left_anti")
    shared = open_ids.groupBy("id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).select("id")
    claims = _keep(_file_pairs(open_ids.join(shared, "id", "left_semi")))
    late = [rejected]
    while not claims.isEmpty():
        for _ in range(STEPS_PER_WRITE):
            claims = _decide_step(claims)
        claims = _keep(claims)
        late.append(claims.where(F.col("status") == "R").select("batch_id").distinct())
        # only ids that an undecided file claims matter from here on, and no rejected file
        waiting = claims.where(F.col("status") == "U").select("id").distinct()
        claims = claims.where(F.col("status") != "R").join(waiting, "id", "left_semi")
    gone = late[0]
    for part in late[1:]:
        gone = gone.unionByName(part)
    return (files.select("batch_id").distinct()
            .join(gone.distinct().withColumn("__bad", F.lit(True)), "batch_id", "left")
            .select("batch_id", F.col("__bad").isNull().alias("accepted")))


def _load(batch: DataFrame, table: str, stored: DataFrame, parents: dict[str, DataFrame],
          now: dt.datetime, target_path: str | None, violations_path: str | None,
          table_label: str, mode: str = "append") -> DataFrame:
    rows = _keep(batch.distinct())
    violations = _keep(batch_violations(rows, table, rows_with_ids(stored, rows), parents))
    files = rows.select("batch_id").distinct()
    ids = rows.where(F.col("id").isNotNull()).select("batch_id", "id").distinct()
    decisions = _keep(decide_files(files, violations.select("batch_id"), ids))
    accepted = rows.join(decisions.where("accepted").select("batch_id"), "batch_id", "left_semi")
    to_add = stamp_audit_times(accepted, now).select(*[f.name for f in TABLES[table].schema.fields])
    if target_path:
        to_add.write.mode(mode).options(**FIND_IDS).parquet(target_path)
    if violations_path:
        # ids of files rejected only because an earlier accepted file loaded them
        loaded = (ids.join(decisions.where("accepted").select("batch_id"), "batch_id", "left_semi")
                  .select("id", F.col("batch_id").alias("loaded_by")))
        late = (ids.join(decisions.where(~F.col("accepted")).select("batch_id"), "batch_id", "left_semi")
                .join(violations.select("batch_id").distinct(), "batch_id", "left_anti")
                .join(loaded, "id", "inner").where(F.col("loaded_by") < F.col("batch_id"))
                .select("batch_id", F.lit("stored").alias("rule"), F.lit("id").alias("column_name"),
                        F.col("id").alias("row_id")).distinct())
        (violations.unionByName(late.select(*violations.columns))
         .select(F.lit(table_label).alias("table_name"), "batch_id", "rule", "column_name", "row_id")
         .write.mode(mode).parquet(violations_path))
    counts = accepted.groupBy("batch_id").agg(F.count(F.lit(1)).alias("n"))
    report = _keep(decisions.join(counts, "batch_id", "left")
                   .select("batch_id", "accepted",
                           F.when(F.col("accepted"), F.coalesce("n", F.lit(0))).otherwise(F.lit(0))
                           .cast("bigint").alias("rows_added")))
    return report


def ingest_histories(batch: DataFrame, histories: DataFrame, bikes: DataFrame, bike_status: DataFrame,
                     stations: DataFrame, payments: DataFrame, now: dt.datetime,
                     target_path: str | None = None, violations_path: str | None = None,
                     mode: str = "append") -> DataFrame:
    """Load arriving rental files: validate each whole, stamp audit times, append the passing ones.

    Returns one row per file: (batch_id, accepted, rows_added).  Accepted rows are
    written to ``target_path`` (appended, or with ``mode="overwrite"`` replacing a
    folder of their own); violations (table, rule, column, row id) go to
    ``violations_path``.  ``histories`` only needs the stored ``id`` column.  Bikes
    are not touched.
    """
    parents = {"bikes": bikes, "bike_status": bike_status, "stations": stations, "payments": payments}
    return _load(batch, "histories", histories, parents, now, target_path, violations_path,
                 "history_batch", mode)


def ingest_bikes(batch: DataFrame, bikes: DataFrame, bike_status: DataFrame, stations: DataFrame,
                 now: dt.datetime, target_path: str | None = None,
                 violations_path: str | None = None) -> DataFrame:
    """Load arriving bike files (already mapped to the bike table's names)."""
    parents = {"bike_status": bike_status, "stations": stations}
    return _load(batch, "bikes", bikes, parents, now, target_path, violations_path, "bike_batch")


def merge_histories(batch: DataFrame, histories: DataFrame, bikes: DataFrame, bike_status: DataFrame,
                    stations: DataFrame, payments: DataFrame) -> DataFrame:
    """Upsert arriving rental files; returns the rental table after all files.

    A file is rejected whole on any rule except 'stored' (a stored id is an update
    here).  In accepted files a new id is inserted; a present id is replaced by a
    version with a later ``updated_at`` (or when the present one is NULL); a NULL
    or not-later ``updated_at`` is ignored.  Applied in file order, this keeps the
    version with the greatest non-NULL ``updated_at``, the earliest among equals,
    or the earliest version when none has one.
    """
    parents = {"bikes": bikes, "bike_status": bike_status, "stations": stations, "payments": payments}
    columns = [f.name for f in TABLES["histories"].schema.fields]
    rows = _keep(batch.distinct())
    bad = (batch_violations(rows, "histories", histories, parents)
           .where(F.col("rule") != "stored").select("batch_id").distinct())
    versions = rows.join(bad, "batch_id", "left_anti")
    touched = versions.select("id").distinct()
    untouched = histories.join(touched, "id", "left_anti").select(*columns)
    candidates = (histories.join(touched, "id", "left_semi").withColumn("batch_id", F.lit(None).cast("bigint"))
                  .select("batch_id", *columns)
                  .unionByName(versions.select("batch_id", *columns)))
    # order: a non-NULL updated_at first, then the latest, then the earliest arrival (stored first)
    rank = F.struct(F.col("updated_at").isNotNull().alias("has_u"), F.col("updated_at").alias("u"),
                    (-F.coalesce(F.col("batch_id"), F.lit(-(2 ** 62)))).alias("earliest"))
    winners = (candidates.groupBy("id")
               .agg(F.max_by(F.struct(*[F.col(c) for c in columns if c != "id"]), rank).alias("w"))
               .select("id", *[F.col(f"w.{c}").alias(c) for c in columns if c != "id"]))
    return untouched.unionByName(winners.select(*columns))


def _append_one(rows: DataFrame, table: str, stored: DataFrame, parents: dict[str, DataFrame],
                now: dt.datetime, target_path: str | None) -> tuple[DataFrame, DataFrame]:
    one = rows.withColumn("batch_id", F.lit(0).cast("bigint"))
    violations = _keep(batch_violations(one, table, rows_with_ids(stored, one), parents).drop("batch_id"))
    if not violations.isEmpty():
        return rows.select("id").where(F.lit(False)), violations
    added = stamp_audit_times(one.distinct(), now).select(*[f.name for f in TABLES[table].schema.fields])
    if target_path:
        append_rows(added, target_path)
    return added.select("id"), violations


def append_bikes(new_bikes: DataFrame, bikes: DataFrame, bike_status: DataFrame, stations: DataFrame,
                 now: dt.datetime, target_path: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Add bikes with caller-supplied ids, all or none; returns (added ids, violations).

    The rows are checked as one set against every rule (keys, required columns,
    lengths, references); any violation adds nothing.  Missing audit times get ``now``.
    """
    return _append_one(new_bikes, "bikes", bikes, {"bike_status": bike_status, "stations": stations},
                       now, target_path)


def append_histories(new_rentals: DataFrame, histories: DataFrame, bikes: DataFrame,
                     bike_status: DataFrame, stations: DataFrame, payments: DataFrame,
                     now: dt.datetime, target_path: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Add rentals with caller-supplied ids, all or none; returns (added ids, violations).

    The bike's own status is left as it is.
    """
    parents = {"bikes": bikes, "bike_status": bike_status, "stations": stations, "payments": payments}
    return _append_one(new_rentals, "histories", histories, parents, now, target_path)
