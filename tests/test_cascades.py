"""Cascades leave no dangling references; generated payment forests roll up like a plain walk."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from spokewise import jobs
from spokewise.operators import fines, hierarchy, integrity
from spokewise.schema import PAYMENTS
from spokewise.sources.tables import load_tables, read_table
from tests.helpers import scratch_dir
from tests.test_hierarchy import brute_walk


def _orphans(tables):
    return {(r.table_name, r.column_name, r.row_id) for r in integrity.check_foreign_keys(tables).collect()}


def test_cascade_delete_leaves_no_dangling_links(spark, sf_small):
    target = scratch_dir()
    removed = {r.payment_id for r in jobs.cascade_delete_payments(spark, sf_small, target_dir=target).collect()}
    assert removed
    after = read_table(spark, target, "payments")
    before = read_table(spark, sf_small, "payments")
    assert after.count() == before.count() - len(removed)
    assert after.where(F.col("parent_id").isin(sorted(removed))).count() == 0
    assert read_table(spark, sf_small, "histories").where(F.col("payment_id").isin(sorted(removed))).count() == 0


def test_station_rekey_adds_no_orphans(spark, sf_small):
    target = scratch_dir()
    assert jobs.cascade_rekey(spark, sf_small, target_dir=target).count() > 0
    before = load_tables(spark, sf_small, "stations", "bike_status", "bikes", "payments", "histories")
    after = dict(before, **load_tables(spark, target, "stations", "bikes", "histories"))
    assert after["stations"].count() == before["stations"].count()
    got, old = _orphans(after), _orphans(before)
    assert {k for k in got if k[1] == "station_id"} == {k for k in old if k[1] == "station_id"}


def test_payment_rekey_adds_no_orphans(spark, sf_small):
    target = scratch_dir()
    assert jobs.rekey_payments(spark, sf_small, target_dir=target).count() > 0
    before = load_tables(spark, sf_small, "stations", "bike_status", "bikes", "payments", "histories")
    after = dict(before, **load_tables(spark, target, "payments", "histories"))
    assert after["payments"].select("id").distinct().count() == before["payments"].count()
    # renumbered rows report under their new ids, so compare counts per reference
    got, old = _orphans(after), _orphans(before)
    per_ref = lambda found: sorted((t, c, sum(1 for k in found if k[:2] == (t, c))) for t, c, _ in found)
    assert per_ref(got) == per_ref(old)


FINE = st.one_of(st.none(), st.integers(-50, 2_147_483_647))


@settings(max_examples=4, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 11), st.one_of(st.none(), st.integers(0, 13)), FINE, FINE),
                min_size=1, max_size=12, unique_by=lambda t: t[0]))
def test_generated_forests(spark, rows):
    """Random parent links (missing parents, self links and loops included)."""
    data = [(f"p{i}", ot, de, None, None, None, None if p is None else f"p{p}") for i, p, ot, de in rows]
    df = spark.createDataFrame(data, PAYMENTS)
    parent_of = {r[0]: r[6] for r in data}
    fine = {r[0]: (r[1] or 0, r[2] or 0) for r in data}
    expect = {}
    for pid, parent in parent_of.items():
        if parent in parent_of:
            ot, de = expect.get(parent, (fine[parent][0], fine[parent][1]))
            expect[parent] = (ot + fine[pid][0], de + fine[pid][1])
    assert {r.payment_id: (r.overtime_fine, r.defect_fine) for r in fines.fine_rollup(df).collect()} == expect
    tree = {r.payment_id: (r.root_id, r.depth) for r in hierarchy.payment_tree(df).collect()}
    assert tree == brute_walk(list(parent_of), parent_of)
