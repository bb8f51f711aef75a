"""The rental report and rental search (the service's main read path).

One lazy plan: the rental table joined to its bike, its own status, its own
station and its payment's fine total, then any subset of four filters (lot
pattern, station pattern, returned-from, returned-to), then an optional page in
``history_id`` order.  Absent filters add no predicate; present ones are ANDed
and applied after the joins, so a NULL or unmatched side drops the row.

At scale: the status and station dimensions are broadcast by Spark's size check;
bikes and fine totals are sort-merge joined (or broadcast when a lot filter makes
the bike side small).  The fine-total join spreads the many rentals without a
payment instead of sending them all to one reducer.  Return-date bounds reach
the Parquet scan as pushed filters; case-insensitive patterns push ``IS NOT NULL``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.functions.paging import check_page, take_page
from spokewise.functions.patterns import like
from spokewise.operators.fines import FINE_TOTALS_SQL, fine_totals
from spokewise.operators.histories import returned_within
from spokewise.operators.joins import left_join_nullable
from spokewise.session import stored
from spokewise.sources.id_order import locate

REPORT_COLUMNS = ("history_id", "student_id", "borrow_date", "return_date", "bike_id", "lot_no",
                  "license_plate", "status_name", "station_name", "payment_id", "total_fine")


def history_report(histories: DataFrame, bikes: DataFrame, bike_status: DataFrame,
                   stations: DataFrame, payments: DataFrame, *,
                   lot_no: str | None = None, station: str | None = None,
                   return_from: dt.datetime | None = None, return_to: dt.datetime | None = None,
                   case_sensitive: bool = False) -> DataFrame:
    """Every rental with bike lot and plate, status and station names and total fine.

    Optional filters: ``lot_no`` and ``station`` are SQL LIKE patterns (case ignored
    unless ``case_sensitive``); ``return_from``/``return_to`` are inclusive bounds.
    """
    h = returned_within(histories, return_from, return_to).select(
        F.col("id").alias("history_id"), "student_id", "borrow_date", "return_date", "bike_id", "status_id",
        "station_id", "payment_id")

    b = bikes.select(F.col("id").alias("bike_id"), "lot_no", "license_plate")
    s = bike_status.select(F.col("id").alias("status_id"), F.col("name").alias("status_name"))
    st = stations.select(F.col("id").alias("station_id"), F.col("name").alias("station_name"))
    if lot_no is not None:
        b = b.where(like("lot_no", lot_no, case_sensitive))
    if station is not None:
        st = st.where(like("station_name", station, case_sensitive))

    joined = (h.join(st, "station_id", "inner" if station is not None else "left")
              .join(s, "status_id", "left")
              .join(b, "bike_id", "inner" if lot_no is not None else "left"))
    totals = fine_totals(payments).withColumnRenamed("payment_id", "fine_payment_id")
    joined = left_join_nullable(joined, totals, "payment_id", "fine_payment_id", spread_by="history_id")
    return joined.select(*REPORT_COLUMNS)


def search_histories(histories: DataFrame, bikes: DataFrame, bike_status: DataFrame,
                     stations: DataFrame, payments: DataFrame, *,
                     lot_no: str | None = None, station: str | None = None,
                     return_from: dt.datetime | None = None, return_to: dt.datetime | None = None,
                     case_sensitive: bool = False, page: int = 1,
                     page_size: int | None = None) -> DataFrame:
    """Rental search: the filtered report, optionally one 1-based page by history id.

    A page is cut before the joins that cannot change which rows qualify: only the
    return-date bounds and the lot and station patterns decide membership, and the
    status, bike, station and fine sides never add or drop a rental.  So the plan
    filters rentals (joining the pattern-filtered, small dimensions), takes the
    page as a top-k, keeps those at most ``page_size`` rows, and only then joins
    the remaining sides, computing fine totals for the page's payments alone.
    """
    check_page(page, page_size)
    if page_size is None:
        report = history_report(histories, bikes, bike_status, stations, payments,
                                lot_no=lot_no, station=station, return_from=return_from,
                                return_to=return_to, case_sensitive=case_sensitive)
        return take_page(report, "history_id", page, page_size)

    h = returned_within(histories, return_from, return_to).select(
        F.col("id").alias("history_id"), "student_id", "borrow_date", "return_date", "bike_id", "status_id",
        "station_id", "payment_id")
    b = bikes.select(F.col("id").alias("bike_id"), "lot_no", "license_plate")
    st = stations.select(F.col("id").alias("station_id"), F.col("name").alias("station_name"))
    if station is not None:
        h = h.join(st.where(like("station_name", station, case_sensitive)), "station_id", "inner")
    if lot_no is not None:
        h = h.join(b.where(like("lot_no", lot_no, case_sensitive)), "bike_id", "inner")
    return _complete_page(take_page(h, "history_id", page, page_size), bikes, bike_status, stations, payments)


def histories_after(histories: DataFrame, bikes: DataFrame, bike_status: DataFrame, stations: DataFrame,
                    payments: DataFrame, *, last_id: str | None = None, page_size: int = 20) -> DataFrame:
    """The next ``page_size`` rentals of the report behind ``last_id``, in history id order.

    Passing on each page's last id reads the whole report without gaps or repeats.  The id is a
    filter of the scan, so a late page costs no more than the first.
    """
    check_page(1, page_size)
    h = histories.select(F.col("id").alias("history_id"), "student_id", "borrow_date",
                         "return_date", "bike_id", "status_id", "station_id", "payment_id")
    if last_id is not None:
        h = h.where(F.col("history_id") > last_id)
    return _complete_page(take_page(h, "history_id", 1, page_size), bikes, bike_status, stations, payments)


def page_in_id_order(histories: DataFrame, id_ranges: DataFrame, bikes: DataFrame, bike_status: DataFrame,
                     stations: DataFrame, payments: DataFrame, *, page: int = 1, page_size: int = 20) -> DataFrame:
    """One page of the report from rentals stored in id order (``sources/id_order.py``).

    Equals the page that :func:`search_histories` returns without filters, but reads only the files
    that hold it, however many rows come before.
    """
    check_page(page, page_size)
    condition, skipped = locate(id_ranges, (page - 1) * page_size, page_size)
    h = histories.where(condition).select(F.col("id").alias("history_id"), "student_id", "borrow_date", "return_date",
                                          "bike_id", "status_id", "station_id", "payment_id")
    rows = h.orderBy("history_id").offset(skipped).limit(page_size)
    return _complete_page(rows, bikes, bike_status, stations, payments)


def _complete_page(rows: DataFrame, bikes: DataFrame, bike_status: DataFrame, stations: DataFrame,
                   payments: DataFrame) -> DataFrame:
    """Joins those sides of the report that the page's rows don't have yet."""
    rows = stored(rows, "page")
    b = bikes.select(F.col("id").alias("bike_id"), "lot_no", "license_plate")
    st = stations.select(F.col("id").alias("station_id"), F.col("name").alias("station_name"))
    if "station_name" not in rows.columns:
        rows = rows.join(st, "station_id", "left")
    if "lot_no" not in rows.columns:
        rows = rows.join(b, "bike_id", "left")
    s = bike_status.select(F.col("id").alias("status_id"), F.col("name").alias("status_name"))
    rows = rows.join(s, "status_id", "left")
    totals = fine_totals(payments, only=rows.select("payment_id")).withColumnRenamed(
        "payment_id", "fine_payment_id")
    rows = rows.join(totals, rows["payment_id"] == totals["fine_payment_id"], "left")
    return rows.select(*REPORT_COLUMNS).orderBy("history_id")


# Reference SQL (DuckDB) for the report.  It joins first and groups the payment
# hierarchy inside the fine subquery, the other way round from the plan above.
HISTORY_REPORT_SQL = f"""
WITH totals AS ({FINE_TOTALS_SQL})
SELECT h.id AS history_id, h.student_id, h.borrow_date, h.return_date, h.bike_id,
       b.lot_no, b.license_plate, s.name AS status_name, st.name AS station_name,
       h.payment_id, t.total_fine
FROM histories h
LEFT JOIN bikes b ON h.bike_id = b.id
LEFT JOIN bike_status s ON h.status_id = s.id
LEFT JOIN totals t ON h.payment_id = t.payment_id
LEFT JOIN stations st ON h.station_id = st.id
"""

SEARCH_HISTORIES_SQL = f"""
SELECT * FROM ({HISTORY_REPORT_SQL}) r
WHERE lower(r.lot_no) LIKE lower('lot-a%') ESCAPE '\\'
  AND lower(r.station_name) LIKE lower('north%') ESCAPE '\\'
  AND r.return_date >= TIMESTAMP '2025-01-01 00:00:00'
  AND r.return_date <= TIMESTAMP '2025-12-31 23:59:59'
"""

SEARCH_HISTORIES_CASE_SENSITIVE_SQL = f"""
SELECT * FROM ({HISTORY_REPORT_SQL}) r
WHERE r.lot_no LIKE 'LOT-A%' ESCAPE '\\'
  AND r.station_name LIKE 'North%' ESCAPE '\\'
"""

SEARCH_HISTORIES_PAGE_SQL = f"""
SELECT * FROM ({SEARCH_HISTORIES_SQL}) q
ORDER BY history_id LIMIT 20 OFFSET 20
"""

HISTORIES_ENDPOINT_SQL = f"""
SELECT * FROM ({HISTORY_REPORT_SQL}) r
ORDER BY history_id LIMIT 20
"""

HISTORIES_AFTER_SQL = f"""
SELECT * FROM ({HISTORY_REPORT_SQL}) WHERE history_id > '80000000-0000-4000-8000-000000000000'
ORDER BY history_id LIMIT 50
"""

DEEP_PAGE_SQL = f"""
SELECT * FROM ({HISTORY_REPORT_SQL}) r
ORDER BY history_id LIMIT 20 OFFSET 3980
"""

PAGE_HISTORIES_SQL = f"""
SELECT * FROM ({HISTORY_REPORT_SQL}) r
ORDER BY history_id LIMIT 50 OFFSET 100
"""


def nest_history(histories: DataFrame, bikes: DataFrame, bike_status: DataFrame, stations: DataFrame,
                 payments: DataFrame) -> DataFrame:
    """Each rental with its optional sides as nested structs: bike, status, station, fine.

    A side is a NULL struct when the rental's key is NULL or matches nothing, so a
    caller can tell "no bike" from "a bike whose lot is NULL".  The fine side holds
    the payment's total (own fines plus direct children's) and is NULL when the
    payment is missing or has no child.
    """
    b = bikes.select(F.col("id").alias("__bike_key"),
                     F.struct(*[F.col(c) for c in bikes.columns]).alias("bike"))
    s = bike_status.select(F.col("id").alias("__status_key"), F.struct("id", "name").alias("status"))
    st = stations.select(F.col("id").alias("__station_key"),
                         F.struct("id", "name", "location").alias("station"))
    totals = fine_totals(payments).select(F.col("payment_id").alias("__fine_key"),
                                          F.struct("payment_id", "total_fine").alias("fine"))
    h = histories.select(F.struct(*[F.col(c) for c in histories.columns]).alias("history"),
                         F.col("id").alias("__id"), "bike_id", "status_id", "station_id", "payment_id")
    joined = (h.join(st, h.station_id == st.__station_key, "left")
              .join(s, h.status_id == s.__status_key, "left")
              .join(b, h.bike_id == b.__bike_key, "left"))
    joined = left_join_nullable(joined, totals, "payment_id", "__fine_key", spread_by="__id")
    return joined.select("history", "bike", "status", "fine", "station")
