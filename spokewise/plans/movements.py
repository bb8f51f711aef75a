"""Where bikes are over time: hours lent, demand at stations, transfers between them, students who come back.

Rentals of one bike can be very many (popular bikes), and so can those of one station.  Sums and
neighbours in time are therefore found within months or days first, then between these, so that
no task needs all rentals of a bike or station.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from spokewise.functions.fines import wide_default
from spokewise.operators.hierarchy import payments_below
from spokewise.sources.tables import write_snapshot


def month_of(time: Column) -> Column:
    return F.trunc(time.cast("date"), "month")


def lent_by_month(histories: DataFrame, now: dt.datetime) -> DataFrame:
    """bike_id, station_id, month, start and end of every rental, in one row for each month it touches.

    An open rental lasts until ``now``, unless its bike has been lent again later: then its return
    was never recorded and it is left out, like rentals that don't end after they start.
    """
    timed = histories.where(F.col("borrow_date").isNotNull()).select("bike_id", "station_id", "borrow_date", "return_date")
    last = timed.groupBy("bike_id").agg(F.max("borrow_date").alias("last_borrowed"))
    still_out = (timed.where(F.col("return_date").isNull()).join(last, "bike_id").where("borrow_date = last_borrowed")
                 .select("bike_id", "station_id", "borrow_date", F.lit(now).cast("timestamp_ntz").alias("return_date")))
    month_start = F.col("month").cast("timestamp_ntz")
    month_end = F.add_months("month", 1).cast("timestamp_ntz")
    return (timed.where(F.col("return_date").isNotNull()).unionByName(still_out).where("return_date > borrow_date")
            .withColumn("month", F.explode(F.sequence(month_of(F.col("borrow_date")), month_of(F.col("return_date")),
                                                      F.expr("INTERVAL 1 MONTH"))))
            .select("bike_id", "station_id", "month", F.greatest("borrow_date", month_start).alias("start"),
                    F.least("return_date", month_end).alias("end"))
            .where(F.col("end") > F.col("start")))


def _new_time(pieces: DataFrame, *key: str) -> DataFrame:
    """``pieces`` of each ``key`` cut so that none overlaps an earlier one; those within earlier ones go."""
    earlier = W.partitionBy(*key).orderBy("start", "end").rowsBetween(W.unboundedPreceding, -1)
    return (pieces.withColumn("start", F.greatest("start", F.max("end").over(earlier)))
            .where(F.col("end") > F.col("start")))


def bike_utilisation(bikes: DataFrame, histories: DataFrame, now: dt.datetime) -> DataFrame:
    """Hours that each bike was lent per month; time shared by several rentals counts once.

    A bike that was never lent has one row without a month.
    """
    lent = (_new_time(lent_by_month(histories, now), "bike_id", "month")
            .groupBy("bike_id", "month").agg(F.sum(F.col("end") - F.col("start")).alias("time")))
    microseconds = sum((F.extract(F.lit(unit), "time").cast("decimal(12,6)") * n).cast("bigint") for unit, n in (
        ("DAY", 86_400_000_000), ("HOUR", 3_600_000_000), ("MINUTE", 60_000_000), ("SECOND", 1_000_000)))
    return (bikes.select(F.col("id").alias("bike_id")).join(lent, "bike_id", "left")
            .select("bike_id", "month", F.coalesce(microseconds / 3.6e9, F.lit(0.0)).alias("hours")))


def station_peak_demand(histories: DataFrame, now: dt.datetime) -> DataFrame:
    """The most different bikes that each station had out at one moment of each month, and when first.

    Rentals without a station form a group of their own.
    """
    pieces = _new_time(lent_by_month(histories, now), "station_id", "bike_id", "month")
    changes = (pieces.select("station_id", "month", F.col("start").alias("at"), F.lit(1).alias("change"))
               .unionByName(pieces.select("station_id", "month", F.col("end").alias("at"), F.lit(-1).alias("change")))
               .groupBy("station_id", "month", "at").agg(F.sum("change").alias("change"))
               .withColumn("day", F.col("at").cast("date")))
    days = changes.groupBy("station_id", "month", "day").agg(F.sum("change").alias("change"))
    before = W.partitionBy("station_id", "month").orderBy("day").rowsBetween(W.unboundedPreceding, -1)
    days = days.select(F.col("station_id").alias("s"), F.col("month").alias("m"), F.col("day").alias("d"),
                       F.coalesce(F.sum("change").over(before), F.lit(0)).alias("at_dawn"))
    within = W.partitionBy("station_id", "month", "day").orderBy("at").rowsBetween(W.unboundedPreceding, 0)
    out = (changes.withColumn("so_far", F.sum("change").over(within))
           .join(days, F.col("station_id").eqNullSafe(F.col("s")) & (F.col("month") == F.col("m")) & (F.col("day") == F.col("d")))
           .withColumn("bikes", F.col("at_dawn") + F.col("so_far")))
    return (out.groupBy("station_id", "month").agg(F.min(F.struct((-F.col("bikes")).alias("less"), "at")).alias("peak"))
            .select("station_id", "month", (-F.col("peak.less")).alias("peak_bikes"), F.col("peak.at").alias("peak_at")))


def bike_transfers(histories: DataFrame) -> DataFrame:
    """How often a bike lent at one station was next lent at another, and how many bikes were.

    Rentals without a station count as lent at a station of their own.
    """
    lent = (histories.where(F.col("borrow_date").isNotNull())
            .select("bike_id", month_of(F.col("borrow_date")).alias("month"), F.struct("borrow_date", "id", "station_id").alias("rental")))
    following = F.lead("first").over(W.partitionBy("bike_id").orderBy("month"))
    months = (lent.groupBy("bike_id", "month").agg(F.min("rental").alias("first"))
              .select("bike_id", "month", following.alias("later")))
    pairs = (lent.withColumn("next", F.lead("rental").over(W.partitionBy("bike_id", "month").orderBy("rental")))
             .join(months, ["bike_id", "month"]).withColumn("next", F.coalesce("next", "later")).where("next IS NOT NULL"))
    return (pairs.groupBy(F.col("rental.station_id").alias("from_station_id"), F.col("next.station_id").alias("to_station_id"), "bike_id")
            .agg(F.count("*").alias("n"))
            .groupBy("from_station_id", "to_station_id").agg(F.sum("n").alias("transfers"), F.count("*").alias("bikes")))


def student_retention(histories: DataFrame) -> DataFrame:
    """How many students of each first month rent in each later month, beside the size of their cohort."""
    active = (histories.where(F.col("borrow_date").isNotNull() & F.col("student_id").isNotNull())
              .select("student_id", month_of(F.col("borrow_date")).alias("month")).distinct())
    counts = (active.withColumn("cohort", F.min("month").over(W.partitionBy("student_id")))
              .groupBy("cohort", "month").agg(F.count("*").alias("students")))
    return counts.select("cohort", "month", "students", F.max("students").over(W.partitionBy("cohort")).alias("cohort_size"))


def refresh_bike_status(bikes: DataFrame, histories: DataFrame, bike_status: DataFrame,
                        target_dir: str | None = None) -> DataFrame:
    """Gives each bike the status of its latest rental, if that is newer than the bike's own.

    Returns every bike's old and new status and the rental it came from.  With ``target_dir`` the
    bikes are written there as a new snapshot; only status and updated time change.
    """
    latest = (histories.where(F.col("borrow_date").isNotNull()).groupBy("bike_id")
              .agg(F.max(F.struct("borrow_date", "id", "status_id", "updated_at")).alias("rental"))
              .select(F.col("bike_id").alias("id"), "rental"))
    known = bike_status.select(F.col("id").alias("known_id")).distinct()
    newer = F.col("known_id").isNotNull() & F.col("rental.updated_at").isNotNull() & (
        F.col("updated_at").isNull() | (F.col("rental.updated_at") > F.col("updated_at")))
    matched = (bikes.join(latest, "id", "left").join(known, F.col("rental.status_id") == F.col("known_id"), "left")
               .withColumn("newer", newer).withColumn("old_status_id", F.col("status_id"))
               .withColumns({c: F.when(F.col("newer"), F.col(f"rental.{c}")).otherwise(F.col(c)) for c in ("status_id", "updated_at")}))
    if target_dir:
        write_snapshot(matched.select(*bikes.columns), f"{target_dir}/bikes.parquet")
    return matched.select(F.col("id").alias("bike_id"), "old_status_id", "status_id", "updated_at",
                          F.when(F.col("newer"), F.col("rental.id")).alias("history_id"))


def misassigned_fines(payments: DataFrame, histories: DataFrame) -> DataFrame:
    """Payments that no student or several students are charged for, by the payment or any above it."""
    named = histories.select(F.col("student_id").alias("request"), F.col("payment_id").alias("member"))
    charged = payments_below(named, payments).groupBy(F.col("member").alias("id")).agg(F.count("*").alias("n"))
    fines = [wide_default(c).alias(c) for c in ("overtime_fine", "defect_fine")]
    return (payments.join(charged, "id", "left").withColumn("students", F.coalesce("n", F.lit(0))).where("students <> 1")
            .select(F.col("id").alias("payment_id"), "parent_id", "students", *fines)
            .withColumn("total_fine", F.col("overtime_fine") + F.col("defect_fine")))


# Reference SQL (DuckDB).  Rentals are cut at the ends of months, as above, but bikes out are counted at every start.
_PIECES_SQL = """
lent AS (
  SELECT bike_id, station_id, borrow_date AS s, coalesce(return_date, TIMESTAMP '2027-01-01') AS e FROM histories h
  WHERE borrow_date IS NOT NULL AND (return_date IS NOT NULL OR borrow_date = (
    SELECT max(l.borrow_date) FROM histories l WHERE l.bike_id = h.bike_id))
),
months AS (SELECT unnest(generate_series(TIMESTAMP '2015-01-01', TIMESTAMP '2035-01-01', INTERVAL 1 MONTH)) AS m),
pieces AS (
  SELECT bike_id, station_id, CAST(m AS DATE) AS month, greatest(s, m) AS s, least(e, m + INTERVAL 1 MONTH) AS e
  FROM lent JOIN months ON s < m + INTERVAL 1 MONTH AND e > m WHERE s < e
)"""

BIKE_UTILISATION_SQL = f"""
WITH {_PIECES_SQL},
fresh AS (
  SELECT bike_id, month, e, greatest(s, coalesce(max(e) OVER (
    PARTITION BY bike_id, month ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), s)) AS s FROM pieces
),
hours AS (SELECT bike_id, month, sum(epoch_us(e) - epoch_us(s)) / 3600e6 AS hours FROM fresh WHERE e > s GROUP BY ALL)
SELECT b.id AS bike_id, month, coalesce(hours, 0) AS hours FROM bikes b LEFT JOIN hours ON bike_id = b.id
"""

STATION_PEAK_DEMAND_SQL = f"""
WITH {_PIECES_SQL},
counts AS (
  SELECT a.station_id, a.month, a.s AS peak_at, count(DISTINCT b.bike_id) AS n
  FROM (SELECT DISTINCT station_id, month, s FROM pieces) a JOIN pieces b
    ON b.station_id IS NOT DISTINCT FROM a.station_id AND b.month = a.month AND b.s <= a.s AND b.e > a.s
  GROUP BY ALL
)
SELECT station_id, month, n AS peak_bikes, peak_at FROM counts
QUALIFY row_number() OVER (PARTITION BY station_id, month ORDER BY n DESC, peak_at) = 1
"""

BIKE_TRANSFERS_SQL = """
WITH pairs AS (
  SELECT bike_id, station_id AS a, lead(station_id) OVER w AS b, lead(id) OVER w AS following FROM histories
  WHERE borrow_date IS NOT NULL WINDOW w AS (PARTITION BY bike_id ORDER BY borrow_date, id, station_id NULLS FIRST)
)
SELECT a AS from_station_id, b AS to_station_id, count(*) AS transfers, count(DISTINCT bike_id) AS bikes
FROM pairs WHERE following IS NOT NULL GROUP BY a, b
"""

STUDENT_RETENTION_SQL = """
WITH active AS (SELECT DISTINCT student_id, CAST(date_trunc('month', borrow_date) AS DATE) AS month FROM histories
                WHERE borrow_date IS NOT NULL),
cohorts AS (SELECT student_id, min(month) AS cohort FROM active GROUP BY student_id),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM cohorts GROUP BY cohort)
SELECT c.cohort, a.month, count(*) AS students, any_value(s.cohort_size) AS cohort_size
FROM active a JOIN cohorts c ON c.student_id = a.student_id JOIN sizes s ON s.cohort = c.cohort GROUP BY c.cohort, a.month
"""

REFRESH_BIKE_STATUS_SQL = """
WITH latest AS (
  SELECT * FROM histories WHERE borrow_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY bike_id ORDER BY borrow_date DESC, id DESC) = 1
),
taken AS (
  SELECT b.id, h.id AS history_id, h.status_id, h.updated_at FROM bikes b JOIN latest h ON h.bike_id = b.id
  WHERE h.status_id IN (SELECT id FROM bike_status) AND h.updated_at IS NOT NULL
    AND (b.updated_at IS NULL OR h.updated_at > b.updated_at)
)
SELECT b.id AS bike_id, b.status_id AS old_status_id, coalesce(t.status_id, b.status_id) AS status_id,
       coalesce(t.updated_at, b.updated_at) AS updated_at, t.history_id
FROM bikes b LEFT JOIN taken t ON t.id = b.id
"""

MISASSIGNED_FINES_SQL = """
WITH RECURSIVE charged(student, id) AS (
  SELECT DISTINCT h.student_id, p.id FROM histories h JOIN payments p ON p.id = h.payment_id
  UNION
  SELECT c.student, p.id FROM charged c JOIN payments p ON p.parent_id = c.id
),
counts AS (SELECT id, count(DISTINCT student) AS n FROM charged GROUP BY id)
SELECT p.id AS payment_id, p.parent_id, coalesce(n, 0) AS students, CAST(coalesce(overtime_fine, 0) AS BIGINT) AS overtime_fine,
       CAST(coalesce(defect_fine, 0) AS BIGINT) AS defect_fine,
       CAST(coalesce(overtime_fine, 0) AS BIGINT) + coalesce(defect_fine, 0) AS total_fine
FROM payments p LEFT JOIN counts c ON c.id = p.id WHERE coalesce(n, 0) <> 1
"""
