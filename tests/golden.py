"""A small hand-built rental data set whose results are worked out by hand.

Every row exists to pin one behaviour: a payment with two children, a child
that is also a parent, an all-NULL family, a fine at the INT maximum, a lot
number with a literal underscore, a plate that looks like a lot number, a
rental with no station, a return exactly on a date bound and one just past it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from spokewise.schema import BIKE_STATUS, BIKES, HISTORIES, PAYMENTS, STATIONS

T0 = dt.datetime(2024, 1, 1)


def golden_tables(spark: SparkSession) -> dict[str, DataFrame]:
    status = [(1, "Available"), (2, "Borrowed"), (3, "OutOfOrder")]
    stations = [(1, "North Gate", "Campus"), (2, "north annex", None), (3, "Library", "Centre")]

    def bike(bid, lot, plate, status_id, station_id):
        return (bid, None, None, plate, lot, None, None, T0, T0, T0, status_id, station_id)

    bikes = [bike("b1", "LOT-A1", "P-100", 1, 1), bike("b2", "lot-a2", "P-200", 2, 2),
             bike("b3", "LOT_B1", "LOT-A9", 3, 3), bike("b4", None, "P-400", 1, 1)]

    def pay(pid, ot, de, parent):
        return (pid, ot, de, None, T0, T0, parent)

    payments = [pay("p1", 100, 50, None), pay("p2", 20, None, "p1"), pay("p3", None, 5, "p1"),
                pay("p4", 7, 3, "p2"), pay("p5", 40, 10, None), pay("p6", None, None, None),
                pay("p7", None, None, "p6"), pay("p8", -30, 2147483647, None), pay("p9", 10, 1, "p8")]

    def rent(hid, bike_id, status_id, station_id, payment_id, returned):
        return (hid, "s1", None, T0, returned, T0, T0, station_id, status_id, bike_id, payment_id)

    histories = [
        rent("h1", "b1", 1, 1, "p1", dt.datetime(2024, 1, 10, 12)),
        rent("h2", "b2", 2, 2, None, None),
        rent("h3", "b3", 3, 3, "p5", dt.datetime(2024, 1, 15)),
        rent("h4", "b1", 2, None, "p6", dt.datetime(2024, 1, 20)),
        rent("h5", "b4", 1, 2, "p2", dt.datetime(2024, 1, 20, 0, 0, 1)),
    ]
    return {
        "bike_status": spark.createDataFrame(status, BIKE_STATUS),
        "stations": spark.createDataFrame(stations, STATIONS),
        "bikes": spark.createDataFrame(bikes, BIKES),
        "payments": spark.createDataFrame(payments, PAYMENTS),
        "histories": spark.createDataFrame(histories, HISTORIES),
    }
