"""Audit-time stamping for arriving rows.

A load stamps every missing ``created_at`` and ``updated_at`` with one ``now``
fixed for the whole run, so all files of a run carry the same time and a rerun
with the same ``now`` gives the same rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

AUDIT_COLUMNS = ("created_at", "updated_at")


def as_timestamp(value: dt.datetime | str) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value
    return dt.datetime.fromisoformat(str(value))


def load_time(now: dt.datetime | str | None = None) -> dt.datetime:
    """The run's single load time: the given value, else the UTC clock once."""
    if now is None:
        return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    return as_timestamp(now)


def ntz_literal(value: dt.datetime | str) -> Column:
    """A zone-free timestamp literal: the wall-clock value exactly as written.

    Built from ISO text, so neither the Python process's time zone nor the
    session's can shift it.
    """
    return F.lit(as_timestamp(value).isoformat(sep=" ")).cast("timestamp_ntz")


def stamp_audit_times(df: DataFrame, now: dt.datetime | str) -> DataFrame:
    """Fill NULL created and updated times with ``now``; other values stay."""
    stamp = ntz_literal(now)
    return df.withColumns({c: F.coalesce(F.col(c), stamp) for c in AUDIT_COLUMNS})


# Reference SQL (DuckDB) for stamping the arriving rentals with the standard load time.
STAMP_AUDIT_TIMES_SQL = """
SELECT batch_id, id, coalesce(created_at, TIMESTAMP '2027-01-01 00:00:00') AS created_at,
       coalesce(updated_at, TIMESTAMP '2027-01-01 00:00:00') AS updated_at
FROM history_batch
"""
