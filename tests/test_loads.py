"""Validated loads and batch checks against a file-by-file pandas simulation."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from spokewise.operators import integrity
from spokewise.operators.entity import project_bike_source
from spokewise.plans import load
from spokewise.schema import BIKE_SOURCE_NAMES
from spokewise.sources.tables import load_tables, read_path, read_table
from tests import brute
from tests.helpers import scratch_dir

NOW = dt.datetime(2027, 1, 1)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, spark, data_root):
    d = f"{data_root}/{request.param}"
    t = load_tables(spark, d, "stations", "bike_status", "bikes", "payments", "histories", "history_batch")
    t["bike_batch"] = project_bike_source(read_table(spark, d, "bike_batch"), BIKE_SOURCE_NAMES)
    return t


def _pd(df) -> pd.DataFrame:
    return df.toPandas()


def _parent_ids(t) -> dict:
    return {name: set(_pd(t[name].select("id"))["id"].dropna())
            for name in ("bike_status", "stations", "bikes", "payments")}


def _norm_ids(pdf: pd.DataFrame) -> pd.DataFrame:
    for c in ("status_id", "station_id"):
        pdf[c] = pdf[c].astype("Int64")
    return pdf


def test_history_batch_violations(spark, tables):
    batch = _norm_ids(_pd(tables["history_batch"]))
    stored = set(_pd(tables["histories"].select("id"))["id"])
    expect = brute.violations_by_file(batch, brute.HIST_REQUIRED, brute.HIST_TEXT, brute.HIST_FKS,
                                      _parent_ids(tables), stored)
    got = integrity.batch_violations(tables["history_batch"], "histories", tables["histories"], tables)
    assert {(r.batch_id, r.rule, r.column_name, r.row_id) for r in got.collect()} == expect


def test_bike_batch_violations(spark, tables):
    batch = _norm_ids(_pd(tables["bike_batch"]))
    stored = set(_pd(tables["bikes"].select("id"))["id"])
    expect = brute.violations_by_file(batch, brute.BIKE_REQUIRED, brute.BIKE_TEXT, brute.BIKE_FKS,
                                      _parent_ids(tables), stored)
    got = integrity.batch_violations(tables["bike_batch"], "bikes", tables["bikes"], tables)
    assert {(r.batch_id, r.rule, r.column_name, r.row_id) for r in got.collect()} == expect


def test_ingest_histories_matches_file_by_file_load(spark, tables):
    batch = _norm_ids(_pd(tables["history_batch"]))
    stored = set(_pd(tables["histories"].select("id"))["id"])
    expect = brute.simulate_ingest(batch, brute.HIST_REQUIRED, brute.HIST_TEXT, brute.HIST_FKS,
                                   _parent_ids(tables), stored)
    target = scratch_dir() + "/histories.parquet"
    report = load.ingest_histories(tables["history_batch"], tables["histories"], tables["bikes"],
                                   tables["bike_status"], tables["stations"], tables["payments"], NOW,
                                   target_path=target)
    got = {r.batch_id: (r.accepted, r.rows_added) for r in report.collect()}
    assert got == expect
    written = read_path(spark, "histories", target)
    assert written.count() == sum(n for ok, n in expect.values() if ok)
    assert written.where(F.col("created_at").isNull() | F.col("updated_at").isNull()).count() == 0


def test_ingest_bikes_matches_file_by_file_load(spark, tables):
    batch = _norm_ids(_pd(tables["bike_batch"]))
    stored = set(_pd(tables["bikes"].select("id"))["id"])
    expect = brute.simulate_ingest(batch, brute.BIKE_REQUIRED, brute.BIKE_TEXT, brute.BIKE_FKS,
                                   _parent_ids(tables), stored)
    report = load.ingest_bikes(tables["bike_batch"], tables["bikes"], tables["bike_status"],
                               tables["stations"], NOW)
    assert {r.batch_id: (r.accepted, r.rows_added) for r in report.collect()} == expect


def test_merge_histories_matches_sequential_upsert(spark, tables):
    stored = _norm_ids(_pd(tables["histories"]))
    batch = _norm_ids(_pd(tables["history_batch"]))
    expect = brute.simulate_merge(stored, batch, _parent_ids(tables))
    merged = load.merge_histories(tables["history_batch"], tables["histories"], tables["bikes"],
                                  tables["bike_status"], tables["stations"], tables["payments"])
    got = _norm_ids(_pd(merged))
    assert got["id"].is_unique
    got_map = {r[0]: r for r in got[list(stored.columns)].itertuples(index=False, name=None)}
    assert got_map.keys() == expect.keys()
    assert all(str(got_map[k]) == str(expect[k]) for k in expect)


def test_decide_files_orders_claims(spark):
    files = spark.createDataFrame([(b,) for b in (1, 2, 3, 4, 5)], "batch_id bigint")
    rejected = spark.createDataFrame([(1,)], "batch_id bigint")
    ids = spark.createDataFrame([(1, "a"), (2, "a"), (3, "a"), (3, "b"), (4, "b"), (5, "c")],
                                "batch_id bigint, id string")
    got = {r.batch_id: r.accepted for r in load.decide_files(files, rejected, ids).collect()}
    # 1 is bad, so 2 claims "a"; 3 shares "a" with accepted 2; 4 is free since 3 was rejected
    assert got == {1: False, 2: True, 3: False, 4: True, 5: True}


def test_long_chains_of_files_take_few_writes(spark, monkeypatch):
    # each file shares an id with the next one
    n = 50
    rows = [(b, f"id-{b}") for b in range(n)] + [(b, f"id-{b - 1}") for b in range(1, n)]
    claims = spark.createDataFrame(rows, "batch_id bigint, id string")
    bad = {0, 17}
    written = []
    monkeypatch.setattr(load, "write_and_read", lambda df, name, write=load.write_and_read: (written.append(name), write(df, name))[1])
    got = {r.batch_id: r.accepted for r in load.decide_files(
        claims.select("batch_id"), spark.createDataFrame([(b,) for b in bad], "batch_id bigint"), claims).collect()}
    loaded, expected = set(), {}
    for b in range(n):
        own = {i for x, i in rows if x == b}
        expected[b] = b not in bad and not own & loaded
        loaded |= own if expected[b] else set()
    assert got == expected
    assert len(written) <= 10


def test_a_large_file_delivered_twice_is_settled_by_two_rows(spark, monkeypatch):
    kept = []
    plain = load._keep
    monkeypatch.setattr(load, "_keep", lambda df: kept.append(plain(df)) or kept[-1])
    ids = spark.range(20_000).selectExpr("CAST(id AS STRING) AS id")
    files = spark.createDataFrame([(1,), (2,), (3,)], "batch_id bigint")
    claims = files.where("batch_id < 3").crossJoin(ids).unionByName(spark.createDataFrame([(3, "other")], "batch_id bigint, id string"))
    got = load.decide_files(files, files.where("false"), claims)
    assert sorted(map(tuple, got.collect())) == [(1, True), (2, False), (3, True)]
    assert kept[0].count() == 2
