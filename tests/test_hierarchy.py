"""Payment-hierarchy walks checked against a plain Python walk of the same rows."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from spokewise.operators import hierarchy
from spokewise.schema import PAYMENTS
from spokewise.sources.tables import read_table


def brute_walk(ids, parent_of):
    """(root, depth) or (None, None) per id, walking parents one step at a time."""
    existing = set(ids)
    out = {}
    for start in ids:
        seen, node, steps = {start}, start, 0
        while True:
            p = parent_of.get(node)
            if p is None or p not in existing:
                out[start] = (node, steps)
                break
            if p in seen:
                out[start] = (None, None)
                break
            seen.add(p)
            node, steps = p, steps + 1
    return out


def brute_cycles(ids, parent_of):
    existing = set(ids)
    out = {}
    for start in ids:
        node, size = start, 0
        for _ in range(len(ids)):
            p = parent_of.get(node)
            if p is None or p not in existing:
                break
            node, size = p, size + 1
            if node == start:
                out[start] = size
                break
    return out


def _frame(spark, rows):
    data = [(i, ot, de, None, None, None, p) for i, p, ot, de in rows]
    return spark.createDataFrame(data, PAYMENTS)


def _check(payments_df):
    pdf = payments_df.select("id", "parent_id", "overtime_fine", "defect_fine").toPandas()
    ids = list(pdf["id"])
    parent_of = {r.id: (None if pd.isna(r.parent_id) else r.parent_id) for r in pdf.itertuples()}
    walk = brute_walk(ids, parent_of)

    tree = {r.payment_id: (r.root_id, r.depth) for r in hierarchy.payment_tree(payments_df).collect()}
    assert tree == walk

    fine = {r.id: (0 if pd.isna(r.overtime_fine) else int(r.overtime_fine),
                   0 if pd.isna(r.defect_fine) else int(r.defect_fine)) for r in pdf.itertuples()}
    expect = {}
    for pid, (root, _) in walk.items():
        if root is None:
            continue
        ot, de, n = expect.get(root, (0, 0, 0))
        expect[root] = (ot + fine[pid][0], de + fine[pid][1], n + 1)
    got = {r.root_id: (r.overtime_fine, r.defect_fine, r.payments)
           for r in hierarchy.deep_fine_rollup(payments_df).collect()}
    assert got == expect

    cycles = {r.payment_id: r.cycle_size for r in hierarchy.find_payment_cycles(payments_df).collect()}
    assert cycles == brute_cycles(ids, parent_of)


def test_crafted_graph(spark):
    rows = [("r", None, 1, 1), ("a", "r", 2, None), ("b", "a", None, 3),
            ("self", "self", 5, 5),                       # names itself
            ("x", "y", 1, 0), ("y", "x", 0, 1),           # two-payment loop
            ("below", "x", 7, 7), ("deeper", "below", 1, 1),  # hang below a loop
            ("c1", "c2", 1, 1), ("c2", "c3", 1, 1), ("c3", "c1", 1, 1),  # three-payment loop
            ("orphan", "missing", 4, 4), ("kid", "orphan", 1, 2)]     # parent that does not exist
    _check(_frame(spark, rows))


def test_long_chain_and_long_loop(spark):
    chain = [("n0", None, 1, 1)] + [(f"n{i}", f"n{i - 1}", 1, 0) for i in range(1, 70)]
    loop = [(f"l{i}", f"l{(i + 1) % 37}", 0, 1) for i in range(37)]
    tail = [("t0", "l5", 1, 1)] + [(f"t{i}", f"t{i - 1}", 1, 1) for i in range(1, 20)]
    _check(_frame(spark, chain + loop + tail))


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_real_tables(spark, data_root, which):
    _check(read_table(spark, f"{data_root}/{which}", "payments"))


def test_closure_ends_on_loops(spark):
    rows = [("x", "y", 1, 0), ("y", "x", 0, 1), ("z", "x", 1, 1)]
    req = spark.createDataFrame([("x",), ("nope",)], "request string")
    got = hierarchy.request_closures(req, _frame(spark, rows)).collect()
    assert sorted((r.request, r.member) for r in got) == [("x", "x"), ("x", "y"), ("x", "z")]
    assert hierarchy.request_closures(req.where(F.lit(False)), _frame(spark, rows)).count() == 0


def test_nested_requests_on_long_chains_take_few_rounds(spark, monkeypatch):
    """A chain of 1,000 payments, requested at several depths, beside a loop with two requests."""
    chain = [("n0", None, 1, 1)] + [(f"n{i}", f"n{i - 1}", 1, 0) for i in range(1, 1000)]
    loop = [(f"l{i}", f"l{(i + 1) % 30}", 0, 1) for i in range(30)] + [("tail", "l3", 1, 1)]
    payments = _frame(spark, chain + loop)
    requests = ["n3", "n500", "n501", "n900", "l4", "l20", "absent", None, "n500"]
    req = spark.createDataFrame([(r,) for r in requests], "request string")
    rentals = spark.createDataFrame([("h1", "n700"), ("h2", "l1"), ("h3", None), ("h4", "n2")], "id string, payment_id string")
    writes = []
    plain = hierarchy.stored
    monkeypatch.setattr(hierarchy, "stored", lambda df, name: writes.append(name) or plain(df, name))

    freed = {r.payment_id for r in hierarchy.removable_payments(req, payments, rentals).collect()}
    assert freed == {f"n{i}" for i in range(900, 1000)}
    assert len(writes) < 40
    blockers = {tuple(r) for r in hierarchy.delete_blockers(req, payments, rentals).collect()}
    assert blockers == {("n3", "n700", "h1"), ("n500", "n700", "h1"), ("n501", "n700", "h1"), ("l4", "l1", "h2"), ("l20", "l1", "h2")}
    closures = {tuple(r) for r in hierarchy.request_closures(req, payments).collect()}
    assert closures == ({(f"n{r}", f"n{i}") for r in (3, 500, 501, 900) for i in range(r, 1000)}
                        | {(r, m) for r in ("l4", "l20") for m in ["tail", *[f"l{i}" for i in range(30)]]})
