"""Fine rollups over the payment hierarchy's first level.

A payment is a base fine or an adjustment whose ``parent_id`` names another
payment.  The rollups add each payment's own fines to the sums of its *direct*
children only; a grandchild adds to its own parent's row, so summing a rollup can
count a fine twice.  A payment naming itself as parent is its own child.

Plan shape: the children are summed by ``parent_id`` first (partial aggregation
runs map-side, so even a parent holding a third of all adjustments ships one
partial row per task), and only then joined to their parents.  The join side that
comes out of the aggregation is already hash-partitioned on the key, so the join
adds one shuffle of the parents and none of the children.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.functions.fines import default_fine, sum_or_zero, wide_default


def child_sums(payments: DataFrame) -> DataFrame:
    """(parent_id, child_overtime_fine, child_defect_fine) for every parent_id used.

    Includes parent ids that name no payment; join to ``payments`` to drop them.
    """
    return (payments.where(F.col("parent_id").isNotNull())
            .groupBy("parent_id")
            .agg(sum_or_zero("overtime_fine").alias("child_overtime_fine"),
                 sum_or_zero("defect_fine").alias("child_defect_fine")))


def default_fines(payments: DataFrame) -> DataFrame:
    """Every payment with a missing overtime or defect fine read as zero."""
    return payments.select(F.col("id").alias("payment_id"),
                           default_fine("overtime_fine").alias("overtime_fine"),
                           default_fine("defect_fine").alias("defect_fine"))


def payment_children(payments: DataFrame) -> DataFrame:
    """Each payment paired with each direct child, both sides' stored fines."""
    p = payments.select(F.col("id").alias("parent_id"),
                        F.col("overtime_fine").alias("parent_overtime_fine"),
                        F.col("defect_fine").alias("parent_defect_fine"))
    c = payments.where(F.col("parent_id").isNotNull()).select(
        F.col("id").alias("child_id"), F.col("parent_id"),
        F.col("overtime_fine").alias("child_overtime_fine"),
        F.col("defect_fine").alias("child_defect_fine"))
    return (p.join(c, "parent_id", "inner")
            .select("parent_id", "child_id", "parent_overtime_fine", "parent_defect_fine",
                    "child_overtime_fine", "child_defect_fine"))


def base_fines(payments: DataFrame) -> DataFrame:
    """Own fines (NULL as 0) of each payment with at least one child."""
    parents = payments.where(F.col("parent_id").isNotNull()).select(F.col("parent_id").alias("id")).distinct()
    return (payments.join(parents, "id", "left_semi")
            .select(F.col("id").alias("payment_id"),
                    default_fine("overtime_fine").alias("base_overtime_fine"),
                    default_fine("defect_fine").alias("base_defect_fine")))


def child_fines(payments: DataFrame) -> DataFrame:
    """Sums of the direct children's fines for each existing payment that has children."""
    sums = child_sums(payments).withColumnRenamed("parent_id", "payment_id")
    existing = payments.select(F.col("id").alias("payment_id"))
    return sums.join(existing, "payment_id", "left_semi")


def _rollup(payments: DataFrame, how: str, only: DataFrame | None = None) -> DataFrame:
    own_rows, kid_rows = payments, payments
    if only is not None:
        # restrict both sides to the wanted payments with semi-joins against the
        # (small) key set, so the payment table is scanned but never shuffled
        keys = only.select(F.col("payment_id").alias("__key")).where(F.col("__key").isNotNull()).distinct()
        own_rows = payments.join(keys, payments["id"] == keys["__key"], "left_semi")
        kid_rows = payments.join(keys, payments["parent_id"] == keys["__key"], "left_semi")
    own = own_rows.select(F.col("id").alias("payment_id"), "overtime_fine", "defect_fine")
    sums = child_sums(kid_rows).withColumnRenamed("parent_id", "payment_id")
    joined = own.join(sums, "payment_id", how)
    return joined.select(
        "payment_id",
        (wide_default("overtime_fine") + F.coalesce("child_overtime_fine", F.lit(0).cast("bigint")))
        .alias("overtime_fine"),
        (wide_default("defect_fine") + F.coalesce("child_defect_fine", F.lit(0).cast("bigint")))
        .alias("defect_fine"))


def fine_rollup(payments: DataFrame) -> DataFrame:
    """Own fines plus direct children's, overtime and defect kept apart.

    Only payments with at least one child get a row; sums are exact BIGINTs.
    """
    return _rollup(payments, "inner")


def fine_rollup_with_childless(payments: DataFrame) -> DataFrame:
    """As :func:`fine_rollup`, but every payment gets a row (childless: own fines)."""
    return _rollup(payments, "left")


def fine_totals(payments: DataFrame, only: DataFrame | None = None) -> DataFrame:
    """One total (both own fines plus both children's sums) per payment with children.

    ``only`` (a DataFrame with a ``payment_id`` column) limits the work to those
    payments, for callers that need a few totals out of a large table.
    """
    r = _rollup(payments, "inner", only)
    return r.select("payment_id", (F.col("overtime_fine") + F.col("defect_fine")).alias("total_fine"))


# Reference SQL (DuckDB) for the rollups: a payment's own fines, plus a separate sum for each parent.
_ROLLUP_SQL = """
SELECT p.id AS payment_id,
       CAST(coalesce(p.overtime_fine, 0) + coalesce(c.overtime, 0) AS BIGINT) AS overtime_fine,
       CAST(coalesce(p.defect_fine, 0) + coalesce(c.defect, 0) AS BIGINT) AS defect_fine
FROM payments p {join} JOIN (
  SELECT parent_id, sum(overtime_fine) AS overtime, sum(defect_fine) AS defect
  FROM payments GROUP BY parent_id
) c ON c.parent_id = p.id
"""

FINE_ROLLUP_SQL = _ROLLUP_SQL.format(join="")

FINE_ROLLUP_WITH_CHILDLESS_SQL = _ROLLUP_SQL.format(join="LEFT")

FINE_TOTALS_SQL = f"SELECT payment_id, overtime_fine + defect_fine AS total_fine FROM ({FINE_ROLLUP_SQL})"

BASE_FINES_SQL = """
SELECT id AS payment_id, coalesce(overtime_fine, 0) AS base_overtime_fine,
       coalesce(defect_fine, 0) AS base_defect_fine
FROM payments p
WHERE EXISTS (SELECT 1 FROM payments c WHERE c.parent_id = p.id)
"""

CHILD_FINES_SQL = """
SELECT p.id AS payment_id,
       CAST(coalesce(sum(c.overtime_fine), 0) AS BIGINT) AS child_overtime_fine,
       CAST(coalesce(sum(c.defect_fine), 0) AS BIGINT) AS child_defect_fine
FROM payments p JOIN payments c ON p.id = c.parent_id
GROUP BY p.id
"""

DEFAULT_FINES_SQL = """
SELECT id AS payment_id, coalesce(overtime_fine, 0) AS overtime_fine, coalesce(defect_fine, 0) AS defect_fine
FROM payments
"""

PAYMENT_CHILDREN_SQL = """
SELECT p.id AS parent_id, c.id AS child_id,
       p.overtime_fine AS parent_overtime_fine, p.defect_fine AS parent_defect_fine,
       c.overtime_fine AS child_overtime_fine, c.defect_fine AS child_defect_fine
FROM payments p JOIN payments c ON p.id = c.parent_id
"""
