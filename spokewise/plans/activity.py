"""Reports on how bikes, stations and payments are used."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokewise.functions.fines import sum_or_zero
from spokewise.operators.hierarchy import payments_below


def status_usage(bike_status: DataFrame, bikes: DataFrame, histories: DataFrame) -> DataFrame:
    """Bikes and rentals per status label; a label can be deleted when it has no blockers."""
    used = (bikes.groupBy("status_id").agg(F.count(F.lit(1)).alias("bikes"), F.lit(0).alias("rentals"))
            .unionByName(histories.groupBy("status_id").agg(F.lit(0).alias("bikes"), F.count(F.lit(1)).alias("rentals")))
            .groupBy("status_id").agg(F.sum("bikes").alias("bikes"), F.sum("rentals").alias("rentals")))
    bikes_used, rentals = (F.coalesce(c, F.lit(0)).cast("bigint") for c in ("bikes", "rentals"))
    return (bike_status.select(F.col("id").alias("status_id"), "name").join(used, "status_id", "left")
            .select("status_id", "name", bikes_used.alias("bikes"), rentals.alias("rentals"),
                    (bikes_used + rentals).alias("blockers")))


def unrecorded_returns(histories: DataFrame) -> DataFrame:
    """Open rentals whose bike was lent again later, with the first later rental.

    The next rental is looked up within the month first, then in the next month with any, so a
    bike with very many rentals is spread over tasks.
    """
    lent = (histories.where(F.col("borrow_date").isNotNull() & F.col("bike_id").isNotNull())
            .groupBy("bike_id", "borrow_date").agg(F.min("id").alias("id"))
            .select("bike_id", "borrow_date", F.date_trunc("month", F.col("borrow_date")).alias("month"),
                    F.struct("borrow_date", "id").alias("rental")))
    months = (lent.groupBy("bike_id", "month").agg(F.min("rental").alias("first"))
              .select("bike_id", "month", F.lead("first").over(Window.partitionBy("bike_id").orderBy("month"))
                      .alias("later")))
    following = (lent.withColumn("next", F.lead("rental").over(Window.partitionBy("bike_id", "month").orderBy("borrow_date")))
                 .join(months, ["bike_id", "month"])
                 .select("bike_id", "borrow_date", F.coalesce("next", "later").alias("next"))
                 .where(F.col("next").isNotNull()))
    return (histories.where(F.col("return_date").isNull()).join(following, ["bike_id", "borrow_date"])
            .select(F.col("id").alias("history_id"), "student_id", "bike_id", "borrow_date",
                    F.col("next.id").alias("next_history_id"), F.col("next.borrow_date").alias("next_borrow_date")))


def _fines_by(rentals: DataFrame, payments: DataFrame) -> DataFrame:
    """Payments and fines per ``request`` of ``rentals`` (request, payment_id), each payment once."""
    members = payments_below(rentals.select("request", F.col("payment_id").alias("member")), payments)
    fines = payments.select(F.col("id").alias("member"), "overtime_fine", "defect_fine")
    return (members.join(fines, "member").groupBy("request")
            .agg(F.count(F.lit(1)).alias("payments"), sum_or_zero("overtime_fine").alias("overtime_fine"),
                 sum_or_zero("defect_fine").alias("defect_fine")))


def student_fines(histories: DataFrame, payments: DataFrame) -> DataFrame:
    """Per student: rentals, open rentals, and all fines that these led to, adjustments included."""
    rentals = histories.groupBy("student_id").agg(
        F.count(F.lit(1)).alias("rentals"), F.count_if(F.col("return_date").isNull()).alias("open_rentals"))
    fines = _fines_by(histories.select(F.col("student_id").alias("request"), "payment_id"), payments)
    paid = [F.coalesce(c, F.lit(0)).alias(c) for c in ("payments", "overtime_fine", "defect_fine")]
    return (rentals.join(fines.withColumnRenamed("request", "student_id"), "student_id", "left")
            .select("student_id", "rentals", "open_rentals", *paid)
            .withColumn("total_fine", F.col("overtime_fine") + F.col("defect_fine")))


def monthly_station_report(histories: DataFrame, stations: DataFrame, payments: DataFrame) -> DataFrame:
    """Per station and month of borrowing: rentals, students, bikes, and the fines they led to.

    Rentals without a station or a borrow date form groups of their own.  Distinct students and
    bikes are counted in two steps, so a busy station is spread over tasks.
    """
    month = F.trunc(F.col("borrow_date").cast("date"), "month")
    rows = histories.select("station_id", month.alias("month"), "student_id", "bike_id", "payment_id")
    key = F.to_json(F.struct("station_id", "month"))
    keyed = rows.withColumn("request", key)
    groups = keyed.groupBy("request", "station_id", "month").agg(
        F.count(F.lit(1)).alias("rentals"), F.count_distinct("student_id").alias("students"),
        F.count_distinct("bike_id").alias("bikes"))
    fines = _fines_by(keyed, payments).select(
        "request", (F.col("overtime_fine") + F.col("defect_fine")).alias("total_fine"))
    names = stations.select(F.col("id").alias("station_id"), F.col("name").alias("station_name"))
    return (groups.join(fines, "request", "left").join(names, "station_id", "left")
            .select("station_id", "month", "station_name", "rentals", "students", "bikes",
                    F.coalesce("total_fine", F.lit(0)).alias("total_fine")))


# Reference SQL (DuckDB).
STATUS_USAGE_SQL = """
SELECT s.id AS status_id, s.name, b.n AS bikes, h.n AS rentals, b.n + h.n AS blockers
FROM bike_status s,
     LATERAL (SELECT count(*) AS n FROM bikes WHERE status_id = s.id) b,
     LATERAL (SELECT count(*) AS n FROM histories WHERE status_id = s.id) h
"""

UNRECORDED_RETURNS_SQL = """
SELECT h.id AS history_id, h.student_id, h.bike_id, h.borrow_date,
       n.id AS next_history_id, n.borrow_date AS next_borrow_date
FROM histories h JOIN histories n ON n.bike_id = h.bike_id AND n.borrow_date > h.borrow_date
WHERE h.return_date IS NULL
QUALIFY row_number() OVER (PARTITION BY h.id ORDER BY n.borrow_date, n.id) = 1
"""

_CHARGED_SQL = """
WITH RECURSIVE named AS ({groups}),
charged AS (
  SELECT DISTINCT g, p.id FROM named JOIN payments p ON p.id = named.payment_id
  UNION
  SELECT c.g, p.id FROM charged c JOIN payments p ON p.parent_id = c.id
),
fines AS (
  SELECT c.g, count(*) AS payments, CAST(sum(coalesce(overtime_fine, 0)) AS BIGINT) AS overtime_fine,
         CAST(sum(coalesce(defect_fine, 0)) AS BIGINT) AS defect_fine
  FROM charged c JOIN payments USING (id) GROUP BY c.g
)
"""

STUDENT_FINES_SQL = _CHARGED_SQL.format(groups="SELECT student_id AS g, payment_id FROM histories") + """
SELECT h.student_id, count(*) AS rentals, count(*) FILTER (WHERE return_date IS NULL) AS open_rentals,
       coalesce(any_value(f.payments), 0) AS payments, coalesce(any_value(f.overtime_fine), 0) AS overtime_fine,
       coalesce(any_value(f.defect_fine), 0) AS defect_fine,
       coalesce(any_value(f.overtime_fine + f.defect_fine), 0) AS total_fine
FROM histories h LEFT JOIN fines f ON f.g = h.student_id GROUP BY h.student_id
"""

MONTHLY_STATION_REPORT_SQL = _CHARGED_SQL.format(
    groups="SELECT {'s': station_id, 'm': date_trunc('month', borrow_date)} AS g, payment_id FROM histories") + """
SELECT h.station_id, CAST(date_trunc('month', h.borrow_date) AS DATE) AS month, any_value(s.name) AS station_name,
       count(*) AS rentals, count(DISTINCT student_id) AS students, count(DISTINCT bike_id) AS bikes,
       coalesce(any_value(f.overtime_fine + f.defect_fine), 0) AS total_fine
FROM histories h LEFT JOIN stations s ON s.id = h.station_id
LEFT JOIN fines f ON f.g.s IS NOT DISTINCT FROM h.station_id AND f.g.m IS NOT DISTINCT FROM date_trunc('month', h.borrow_date)
GROUP BY h.station_id, date_trunc('month', h.borrow_date)
"""
