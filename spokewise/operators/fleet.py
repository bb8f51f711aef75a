"""Fleet listings: statuses, stations and bikes.

Bike filters are plain column equalities, so they reach the Parquet scan as
pushed filters; pages are a top-k in id order, never a full sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.functions.paging import take_page
from spokewise.schema import BIKES

BIKE_COLUMNS = tuple(f.name for f in BIKES.fields)


def list_statuses(bike_status: DataFrame) -> DataFrame:
    return bike_status.select("id", "name")


def list_stations(stations: DataFrame, name: str | None = None) -> DataFrame:
    """All stations.  ``name`` is accepted for callers that pass one and filters nothing."""
    del name
    return stations.select("id", "name", "location")


def bikes_by_status(bikes: DataFrame, status_id: int | None = None) -> DataFrame:
    """Bikes in ``status_id``; ``None`` means no filter, while 0 is a value like any other."""
    df = bikes.select(*BIKE_COLUMNS)
    if status_id is not None:
        df = df.where(F.col("status_id") == F.lit(int(status_id)).cast("bigint"))
    return df


def bike_by_id(bikes: DataFrame, bike_id: str) -> DataFrame:
    """The bike whose id equals ``bike_id`` exactly: one row or none (ids are unique)."""
    return bikes.select(*BIKE_COLUMNS).where(F.col("id") == F.lit(bike_id))


def page_bikes(bikes: DataFrame, status_id: int | None = None, page: int = 1,
               page_size: int | None = 20) -> DataFrame:
    """One 1-based page of the bikes in ``status_id``, in id order."""
    return take_page(bikes_by_status(bikes, status_id), "id", page, page_size)


LIST_STATUSES_SQL = "SELECT id, name FROM bike_status"
LIST_STATIONS_SQL = "SELECT id, name, location FROM stations"
BIKES_BY_STATUS_SQL = "SELECT * FROM bikes WHERE status_id = 3"
BIKE_BY_ID_SQL = "SELECT * FROM bikes WHERE id = 'BK00-000017'"
PAGE_BIKES_SQL = "SELECT * FROM bikes WHERE status_id = 1 ORDER BY id LIMIT 100 OFFSET 100"
