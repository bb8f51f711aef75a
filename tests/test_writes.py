"""What the jobs write is read back: changed tables, reports, and nothing where nothing may change."""

from __future__ import annotations

import os
import subprocess
import sys
from collections import Counter

import pytest

from spokewise import jobs
from spokewise.plans import catalog
from spokewise.schema import TABLES
from spokewise.sources.tables import read_path, table_with_loads
from tests.helpers import scratch_dir


@pytest.fixture()
def small_tables(spark):
    """A tables folder with hand-made statuses, stations, names, bikes and rentals."""
    folder = scratch_dir()
    tables = {
        "bike_status": ([(1, "available"), (2, "Borrowed"), (3, "Lost"), (4, "OutOfOrder")], "id bigint, name string"),
        "stations": ([(7, "North", None)], "id bigint, name string, location string"),
        "new_names": ([(1, "bike_status", "LOST"), (2, "bike_status", "Sold"), (3, "bike_status", "sold"),
                       (4, "stations", "North"), (5, "stations", "South")], "req_seq bigint, target string, name string"),
        "bikes": ([("b1", 2)], "id string, status_id bigint"),
        "histories": ([("h1", 4), ("h2", 4)], "id string, status_id bigint"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()))


def test_appended_statuses_and_rejected_names(spark, small_tables):
    target = scratch_dir() + "/out"
    jobs.append_statuses(spark, small_tables, target_dir=target)
    assert rows(read_path(spark, "bike_status", f"{target}/bike_status.parquet")) == [
        (1, "available"), (2, "Borrowed"), (3, "Lost"), (4, "OutOfOrder"), (5, "Sold")]
    assert rows(spark.read.parquet(f"{target}/rejected_statuses.parquet")) == [
        (1, "LOST", "name already stored"), (3, "sold", "name requested earlier")]


def test_appended_stations(spark, small_tables):
    target = scratch_dir() + "/out"
    jobs.append_stations(spark, small_tables, target_dir=target)
    assert rows(read_path(spark, "stations", f"{target}/stations.parquet")) == [
        (7, "North", None), (8, "North", None), (9, "South", None)]


def test_deleted_statuses(spark, small_tables):
    target = scratch_dir() + "/out"
    outcome = rows(jobs.delete_statuses(spark, small_tables, target_dir=target))
    assert outcome == [("Available", 1, 0, True), ("Borrowed", 2, 1, False), ("OutOfOrder", 4, 2, False)]
    assert rows(read_path(spark, "bike_status", f"{target}/bike_status.parquet")) == [
        (2, "Borrowed"), (3, "Lost"), (4, "OutOfOrder")]


def test_seeds_fill_an_empty_table_once(spark):
    folder, target = scratch_dir(), scratch_dir()
    spark.createDataFrame([], "id bigint, name string").write.parquet(f"{folder}/bike_status.parquet")
    jobs.seed_statuses(spark, folder, target_dir=f"{target}/first")
    jobs.seed_statuses(spark, f"{target}/first", target_dir=f"{target}/second")
    expected = [(1, "Available"), (2, "Borrowed"), (3, "OutOfOrder")]
    for run in ("first", "second"):
        assert rows(read_path(spark, "bike_status", f"{target}/{run}/bike_status.parquet")) == expected


def test_dropping_tables_leaves_their_files(spark, sf_small):
    before = jobs.scan_table(spark, sf_small).count()
    location = scratch_dir() + "/db"
    catalog.register_tables(spark, "rental_drop_test", location, sf_small)
    assert spark.table("rental_drop_test.histories").count() == before
    steps = [tuple(r) for r in catalog.drop_tables(spark, "rental_drop_test").collect()]
    assert steps == list(enumerate(("histories", "payments", "bikes", "bike_status", "stations"), 1))
    assert spark.catalog.listTables("rental_drop_test") == []
    spark.sql("DROP DATABASE rental_drop_test")
    assert jobs.scan_table(spark, sf_small).count() == before
    assert not any(f.endswith(".parquet") for _, _, files in os.walk(location) for f in files)


@pytest.mark.parametrize("job, table", [("ingest_histories", "histories"), ("ingest_bikes", "bikes")])
def test_loaded_rows_are_part_of_their_table(spark, sf_small, job, table):
    target = scratch_dir()
    report = getattr(jobs, job)(spark, sf_small, target_dir=target).collect()
    added = sum(r.rows_added for r in report)
    stored = jobs.scan_table(spark, sf_small, table).count()
    assert added and table_with_loads(spark, table, sf_small, target).count() == stored + added
    violations = spark.read.parquet(f"{target}/violations.parquet")
    assert {r.batch_id for r in violations.collect()} == {r.batch_id for r in report if not r.accepted}
    checks = jobs.validate_history_batch if table == "histories" else jobs.validate_bike_batch
    found = Counter(map(tuple, checks(spark, sf_small).collect()))
    written = Counter(map(tuple, violations.drop("table_name").collect()))
    assert not found - written and all(rule == "stored" for _, rule, _, _ in written - found)
    again = getattr(jobs, job)(spark, sf_small, target_dir=target).collect()
    assert not any(r.accepted for r in again)
    assert table_with_loads(spark, table, sf_small, target).count() == stored + added


PLAIN_SESSION = """
import sys, tempfile
from spokewise import jobs
from spokewise.session import build_session
spark = build_session("local[2]")
assert not spark.conf.get("spark.checkpoint.dir", None)
for name in ("{names}").split():
    getattr(jobs, name)(spark, sys.argv[1], target_dir=tempfile.mkdtemp() + "/out").count()
print("all done")
"""


@pytest.mark.parametrize("names", ["append_statuses", "append_stations", "seed_statuses", "delete_statuses",
                                   "cascade_rekey rekey_payments"])
def test_jobs_run_in_a_plain_session(sf_small, names):
    done = subprocess.run([sys.executable, "-c", PLAIN_SESSION.format(names=names), sf_small],
                          capture_output=True, text=True, timeout=600,
                          env=os.environ | {"SPARK_CONF_DIR": scratch_dir()})     # no settings of this machine
    assert "all done" in done.stdout, done.stderr[-2000:]


def test_delete_blockers_do_not_shuffle_rentals(spark, data_root):
    blockers = jobs.check_delete_blockers(spark, f"{data_root}/sf0.1")
    blockers.collect()
    plan = blockers._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan


def test_valid_tables_and_quarantine(spark):
    """Faults spread from a status to its bike and rental, and down a chain of payments."""
    folder, target = scratch_dir(), scratch_dir() + "/out"
    data = {
        "stations": [{"id": 1, "name": "North"}, {"id": 2, "name": "x" * 256}],
        "bike_status": [{"id": 1, "name": "Lost"}, {"id": 2, "name": "LOST"}],
        "bikes": [{"id": "good", "status_id": 1, "station_id": 1}, {"id": "follows", "status_id": 2},
                  {"id": "both", "status_id": 9, "station_id": 2}, {"id": "free"}],
        "payments": [{"id": "p1"}, {"id": "p2", "parent_id": "none"}, {"id": "p3", "parent_id": "p2"},
                     {"id": "p4", "parent_id": "p3"}, {"id": "loop", "parent_id": "loop"}],
        "histories": [{"id": "h1", "bike_id": "good", "payment_id": "p1", "status_id": 1}, {"id": "h2", "bike_id": "follows"},
                      {"id": "h3", "payment_id": "p4"}, {"id": "h4", "bike_id": "none", "payment_id": "p4"},
                      {"id": "h5", "payment_id": "loop", "remark": "é" * 255}, {"id": "h6", "station_id": 2}],
    }
    for name, records in data.items():
        full = [tuple(r.get(c) for c in TABLES[name].schema.names) for r in records]
        spark.createDataFrame(full, TABLES[name].schema).write.parquet(f"{folder}/{name}.parquet")
    bad = {(r.table_name, r.row_id): r.own_fault for r in jobs.export_valid_tables(spark, folder, target_dir=target).collect()}
    assert bad == {
        ("stations", "2"): True, ("bike_status", "2"): True, ("bikes", "follows"): False, ("bikes", "both"): True,
        ("payments", "p2"): True, ("payments", "p3"): False, ("payments", "p4"): False, ("histories", "h2"): False,
        ("histories", "h3"): False, ("histories", "h4"): True, ("histories", "h6"): False}
    for name in data:
        stored = {r.id: r for r in read_path(spark, name, f"{folder}/{name}.parquet").collect()}
        kept = read_path(spark, name, f"{target}/valid/{name}.parquet").collect()
        out = read_path(spark, name, f"{target}/quarantine/{name}.parquet").collect()
        assert {str(r.id) for r in out} == {i for t, i in bad if t == name}
        assert len(kept) + len(out) == len(stored) and all(stored[r.id] == r for r in kept + out)
    assert jobs.export_valid_tables(spark, f"{target}/valid").count() == 0
