"""Zone-free times stay as written whatever the session's time zone is."""

from __future__ import annotations

import datetime as dt

import pytest

from spokewise.functions.audit import ntz_literal, stamp_audit_times
from spokewise.operators.histories import histories_returned_from
from tests.golden import golden_tables


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_bounds_and_stamps_ignore_the_session_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        value = spark.range(1).select(ntz_literal(dt.datetime(2024, 1, 15, 0, 0, 0, 1)).alias("t")).first().t
        assert value == dt.datetime(2024, 1, 15, 0, 0, 0, 1)
        g = golden_tables(spark)
        got = sorted(r.history_id for r in histories_returned_from(g["histories"], dt.datetime(2024, 1, 15))
                     .collect())
        assert got == ["h3", "h4", "h5"]
        rows = spark.createDataFrame([(None, None)], "created_at timestamp_ntz, updated_at timestamp_ntz")
        stamped = stamp_audit_times(rows, dt.datetime(2027, 1, 1)).first()
        assert stamped.created_at == stamped.updated_at == dt.datetime(2027, 1, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
