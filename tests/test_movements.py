"""Time lent, demand and transfers on a few rentals worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from spokewise import jobs
from spokewise.plans import movements
from spokewise.sources.tables import read_table
from tests.helpers import scratch_dir

NOW = dt.datetime(2027, 1, 1)
RENTALS = "id string, bike_id string, station_id long, student_id string, borrow_date timestamp_ntz, return_date timestamp_ntz"


def at(month: int, day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2026, month, day, hour)


@pytest.fixture(scope="module")
def rentals(spark):
    rows = [("1", "a", 1, "s", at(10, 31, 22), at(11, 1, 1)),       # across the end of a month
            ("2", "a", 1, "s", at(11, 1, 0), at(11, 1, 3)),         # overlaps the one before
            ("3", "a", 2, "t", at(11, 5), None),                    # lent again since: return never recorded
            ("4", "a", 2, "t", at(12, 31, 20), None),               # still out
            ("5", "b", 1, "t", at(11, 1, 2), at(11, 1, 4)),
            ("6", "b", None, "u", at(11, 2, 5), at(11, 2, 5)),      # ends when it starts
            ("7", "b", None, "u", None, at(11, 3))]
    return spark.createDataFrame(rows, RENTALS)


def test_shared_time_counts_once(spark, rentals):
    bikes = spark.createDataFrame([("a",), ("b",), ("idle",)], "id string")
    got = {(r.bike_id, r.month and r.month.month): r.hours for r in movements.bike_utilisation(bikes, rentals, NOW).collect()}
    assert got == {("a", 10): 2.0, ("a", 11): 3.0, ("a", 12): 4.0, ("b", 11): 2.0, ("idle", None): 0.0}


def test_peak_is_the_first_moment_with_most_bikes(rentals):
    got = {(r.station_id, r.month.month): (r.peak_bikes, r.peak_at) for r in movements.station_peak_demand(rentals, NOW).collect()}
    assert got == {(1, 10): (1, at(10, 31, 22)), (1, 11): (2, at(11, 1, 2)), (2, 12): (1, at(12, 31, 20))}


def test_transfers_follow_each_bike(rentals):
    got = {tuple(r) for r in movements.bike_transfers(rentals).collect()}
    assert got == {(1, 1, 1, 1), (1, 2, 1, 1), (2, 2, 1, 1), (1, None, 1, 1)}


def test_second_status_refresh_changes_nothing(spark, sf_small):
    target = scratch_dir()
    first = jobs.refresh_bike_status(spark, sf_small, target_dir=target)
    assert first.where("history_id IS NOT NULL").count() > 0
    again = movements.refresh_bike_status(read_table(spark, target, "bikes"), read_table(spark, sf_small, "histories"),
                                          read_table(spark, sf_small, "bike_status"))
    assert again.where(F.col("history_id").isNotNull() | (F.col("status_id") != F.col("old_status_id"))).count() == 0
