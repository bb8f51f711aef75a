"""Rental (histories) joins and filters.

Each rental keeps exactly one row through every join: bikes, statuses, stations
and fine totals are all joined on their unique key.  The status and station are
the rental's own, not the bike's current ones.  Filters are applied after the
joins; a NULL or unmatched side then drops the row, which lets Catalyst turn the
left join into an inner one and push ``IS NOT NULL`` into the scan.

Statuses and stations are small, fixed dimensions; Spark broadcasts them on its
own when their scanned size is under ``spark.sql.autoBroadcastJoinThreshold`` and
falls back to a shuffle join otherwise, so no hint is forced here.
"""

from __future__ import annotations

import datetime as dt
import operator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.functions.audit import ntz_literal
from spokewise.functions.patterns import like
from spokewise.operators.fines import FINE_TOTALS_SQL, fine_totals
from spokewise.operators.joins import left_join_nullable
from spokewise.sources.tables import RETURN_MONTH


def histories_with_bike(histories: DataFrame, bikes: DataFrame) -> DataFrame:
    b = bikes.select(F.col("id").alias("bike_id"), "lot_no", "license_plate")
    return (histories.select(F.col("id").alias("history_id"), "bike_id")
            .join(b, "bike_id", "left")
            .select("history_id", "bike_id", "lot_no", "license_plate"))


def histories_with_status(histories: DataFrame, bike_status: DataFrame) -> DataFrame:
    s = bike_status.select(F.col("id").alias("status_id"), F.col("name").alias("status_name"))
    return (histories.select(F.col("id").alias("history_id"), "status_id")
            .join(s, "status_id", "left")
            .select("history_id", "status_id", "status_name"))


def histories_with_station(histories: DataFrame, stations: DataFrame) -> DataFrame:
    s = stations.select(F.col("id").alias("station_id"), F.col("name").alias("station_name"),
                        F.col("location").alias("station_location"))
    return (histories.select(F.col("id").alias("history_id"), "station_id")
            .join(s, "station_id", "left")
            .select("history_id", "station_id", "station_name", "station_location"))


def histories_with_fine(histories: DataFrame, payments: DataFrame) -> DataFrame:
    """Every rental with the total fine of its payment and that payment's direct children.

    NULL when the rental has no payment, the payment is missing, or it has no child.
    """
    totals = fine_totals(payments).withColumnRenamed("payment_id", "fine_payment_id")
    h = histories.select(F.col("id").alias("history_id"), "payment_id")
    return (left_join_nullable(h, totals, "payment_id", "fine_payment_id", spread_by="history_id")
            .select("history_id", "payment_id", "total_fine"))


def histories_by_lot(histories: DataFrame, bikes: DataFrame, lot_no: str,
                     case_sensitive: bool = False) -> DataFrame:
    b = (bikes.where(like("lot_no", lot_no, case_sensitive))
         .select(F.col("id").alias("bike_id"), "lot_no"))
    return (histories.select(F.col("id").alias("history_id"), "bike_id")
            .join(b, "bike_id", "inner")
            .select("history_id", "bike_id", "lot_no"))


def histories_by_station(histories: DataFrame, stations: DataFrame, station: str,
                         case_sensitive: bool = False) -> DataFrame:
    s = (stations.where(like("name", station, case_sensitive))
         .select(F.col("id").alias("station_id"), F.col("name").alias("station_name")))
    return (histories.select(F.col("id").alias("history_id"), "station_id")
            .join(s, "station_id", "inner")
            .select("history_id", "station_id", "station_name"))


def returned_within(histories: DataFrame, return_from: dt.datetime | None = None,
                    return_to: dt.datetime | None = None) -> DataFrame:
    """Rentals returned within the bounds, both inclusive; a missing bound excludes nothing.

    Where the table is stored by month of return, only the months within the bounds are read.
    """
    for bound, compare in ((return_from, operator.ge), (return_to, operator.le)):
        if bound is None:
            continue
        time = ntz_literal(bound)
        histories = histories.where(compare(F.col("return_date"), time))
        if RETURN_MONTH in histories.columns:
            histories = histories.where(compare(F.col(RETURN_MONTH), F.trunc(time.cast("date"), "month")))
    return histories


def histories_returned_from(histories: DataFrame, return_from: dt.datetime) -> DataFrame:
    """Rentals returned at or after ``return_from`` (open rentals excluded)."""
    return returned_within(histories, return_from=return_from).select(F.col("id").alias("history_id"), "return_date")


def histories_returned_to(histories: DataFrame, return_to: dt.datetime) -> DataFrame:
    """Rentals returned at or before ``return_to`` (open rentals excluded)."""
    return returned_within(histories, return_to=return_to).select(F.col("id").alias("history_id"), "return_date")


HISTORIES_WITH_BIKE_SQL = """
SELECT h.id AS history_id, h.bike_id, b.lot_no, b.license_plate
FROM histories h LEFT JOIN bikes b ON h.bike_id = b.id
"""

HISTORIES_WITH_STATUS_SQL = """
SELECT h.id AS history_id, h.status_id, s.name AS status_name
FROM histories h LEFT JOIN bike_status s ON h.status_id = s.id
"""

HISTORIES_WITH_STATION_SQL = """
SELECT h.id AS history_id, h.station_id, s.name AS station_name, s.location AS station_location
FROM histories h LEFT JOIN stations s ON h.station_id = s.id
"""

HISTORIES_WITH_FINE_SQL = f"""
WITH totals AS ({FINE_TOTALS_SQL})
SELECT h.id AS history_id, h.payment_id, t.total_fine
FROM histories h LEFT JOIN totals t ON h.payment_id = t.payment_id
"""

HISTORIES_BY_LOT_SQL = """
SELECT h.id AS history_id, h.bike_id, b.lot_no
FROM histories h JOIN bikes b ON h.bike_id = b.id
WHERE lower(b.lot_no) LIKE lower('lot_b1%') ESCAPE '\\'
"""

HISTORIES_BY_STATION_SQL = """
SELECT h.id AS history_id, h.station_id, s.name AS station_name
FROM histories h JOIN stations s ON h.station_id = s.id
WHERE lower(s.name) LIKE lower('%gate%') ESCAPE '\\'
"""

HISTORIES_RETURNED_FROM_SQL = """
SELECT id AS history_id, return_date FROM histories
WHERE return_date >= TIMESTAMP '2026-07-01 00:00:00'
"""

HISTORIES_RETURNED_TO_SQL = """
SELECT id AS history_id, return_date FROM histories
WHERE return_date <= TIMESTAMP '2024-03-31 23:59:59.999999'
"""
