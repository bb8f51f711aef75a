"""The streaming rental load: same outcome as the batch load, across a stop and restart."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from spokewise.plans import load
from spokewise.schema import HISTORY_BATCH
from spokewise.streaming.ingest import read_loaded, read_report, start_history_stream
from tests.golden import golden_tables
from tests.helpers import scratch_dir

NOW = dt.datetime(2027, 1, 1)
T = dt.datetime(2024, 2, 1)


def _row(batch_id, rid, student="s9", bike="b1", status=1, station=1, payment=None, created=T):
    return (batch_id, rid, student, None, T, None, created, created, station, status, bike, payment)


def _arrivals(spark):
    rows = [
        _row(1, "n1"), _row(1, "n1"), _row(1, "n2", station=None),   # an exact copy counts once
        _row(2, "n4", student=None),                                   # missing student: rejected
        _row(3, "n1", bike="b2"),                                      # id loaded by file 1: rejected
        _row(4, "n3", payment="p1", created=None),                     # audit times stamped
    ]
    return spark.createDataFrame(rows, HISTORY_BATCH)


def test_stream_load_resumes_and_matches_batch_load(spark):
    g = golden_tables(spark)
    arrivals = _arrivals(spark)
    base = scratch_dir()
    landing, target, report, ckpt = (f"{base}/landing", f"{base}/target", f"{base}/report", f"{base}/ckpt")
    for part in ([1, 2], [3, 4]):
        for b in part:
            arrivals.where(F.col("batch_id") == b).coalesce(1).write.mode("append").parquet(landing)
        start_history_stream(spark, landing, g, target, report, ckpt, NOW).awaitTermination()
    streamed = {r.batch_id: (r.accepted, r.rows_added) for r in read_report(spark, report).collect()}
    assert streamed == {1: (True, 2), 2: (False, 0), 3: (False, 0), 4: (True, 1)}

    batch = load.ingest_histories(arrivals, g["histories"], g["bikes"], g["bike_status"], g["stations"],
                                  g["payments"], NOW)
    assert {r.batch_id: (r.accepted, r.rows_added) for r in batch.collect()} == streamed

    loaded = {r.id: r for r in read_loaded(spark, target).collect()}
    assert sorted(loaded) == ["n1", "n2", "n3"]
    assert loaded["n3"].created_at == NOW and loaded["n1"].created_at == T

    # a restart with nothing new changes nothing
    start_history_stream(spark, landing, g, target, report, ckpt, NOW).awaitTermination()
    assert read_report(spark, report).count() == 4
    assert read_loaded(spark, target).count() == 3
