"""Hand-worked results on the golden rental data set."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from spokewise.operators import cascade, fines, fleet, integrity
from spokewise.operators.hierarchy import request_closures
from spokewise.plans import catalog, report
from tests.golden import golden_tables


@pytest.fixture(scope="module")
def g(spark):
    return golden_tables(spark)


def test_fine_rollup_by_hand(g):
    got = {r.payment_id: (r.overtime_fine, r.defect_fine) for r in fines.fine_rollup(g["payments"]).collect()}
    assert got == {"p1": (120, 55), "p2": (27, 3), "p6": (0, 0), "p8": (-20, 2147483648)}


def test_fine_totals_and_childless(g):
    totals = {r.payment_id: r.total_fine for r in fines.fine_totals(g["payments"]).collect()}
    assert totals == {"p1": 175, "p2": 30, "p6": 0, "p8": 2147483628}
    all_rows = {r.payment_id: (r.overtime_fine, r.defect_fine)
                for r in fines.fine_rollup_with_childless(g["payments"]).collect()}
    assert all_rows["p5"] == (40, 10) and all_rows["p7"] == (0, 0) and len(all_rows) == 9


def test_report_total_fines(g):
    rows = report.history_report(**g).orderBy("history_id").collect()
    assert [r.total_fine for r in rows] == [175, None, None, 0, 30]
    assert [r.station_name for r in rows] == ["North Gate", "north annex", "Library", None, "north annex"]


def _ids(df):
    return [r.history_id for r in df.orderBy("history_id").collect()]


SEARCHES = [
    (dict(lot_no="LOT-A%"), ["h1", "h2", "h4"]),
    (dict(lot_no="LOT-A%", case_sensitive=True), ["h1", "h4"]),
    (dict(lot_no="LOT"), []),
    (dict(lot_no="%"), ["h1", "h2", "h3", "h4"]),
    (dict(lot_no="LOT_A1"), ["h1", "h4"]),
    (dict(lot_no=r"LOT\_%"), ["h3"]),
    (dict(station="north%"), ["h1", "h2", "h5"]),
    (dict(return_from=dt.datetime(2024, 1, 15)), ["h3", "h4", "h5"]),
    (dict(return_to=dt.datetime(2024, 1, 15)), ["h1", "h3"]),
    (dict(return_from=dt.datetime(2024, 1, 15), return_to=dt.datetime(2024, 1, 20)), ["h3", "h4"]),
    (dict(lot_no="lot-a%", station="north%", return_from=dt.datetime(2024, 1, 1)), ["h1"]),
    (dict(page=2, page_size=2), ["h3", "h4"]),
    (dict(page=4, page_size=2), []),
]


@pytest.mark.parametrize("args,expected", SEARCHES)
def test_searches(g, args, expected):
    assert _ids(report.search_histories(**g, **args)) == expected


def test_page_below_one_is_an_error(g):
    with pytest.raises(ValueError):
        report.search_histories(**g, page=0, page_size=20)
    with pytest.raises(ValueError):
        fleet.page_bikes(g["bikes"], 1, page=0, page_size=10)


def test_bike_filters(g):
    assert sorted(r.id for r in fleet.bikes_by_status(g["bikes"], 1).collect()) == ["b1", "b4"]
    assert fleet.bikes_by_status(g["bikes"], 0).count() == 0
    assert fleet.bike_by_id(g["bikes"], "b3").count() == 1
    assert fleet.bike_by_id(g["bikes"], "zz").count() == 0


def test_append_status_and_station(spark, g):
    reqs = spark.createDataFrame([(1, "bike_status", "Lost", dt.datetime(2024, 1, 1)),
                                  (2, "bike_status", "available", dt.datetime(2024, 1, 1)),
                                  (3, "stations", "Library", dt.datetime(2024, 1, 1))],
                                 "req_seq bigint, target string, name string, requested_at timestamp_ntz")
    accepted, rejected = catalog.append_statuses(reqs, g["bike_status"])
    assert [(r.id, r.name) for r in accepted.collect()] == [(4, "Lost")]
    assert [r.name for r in rejected.collect()] == ["available"]
    st = catalog.append_stations(reqs, g["stations"]).collect()
    assert [(r.id, r.name, r.location) for r in st] == [(4, "Library", None)]


def test_delete_available_is_blocked(g):
    out = catalog.delete_statuses(g["bike_status"], g["bikes"], g["histories"], ("Available",)).collect()
    assert [(r.status_id, r.blockers, r.deleted) for r in out] == [(1, 4, False)]


def test_length_limit_is_255_characters(spark, g):
    long_rows = spark.createDataFrame(
        [("x1", "é" * 255), ("x2", "é" * 256)], "id string, remark string")
    bad = integrity.row_rule_violations(long_rows, id_col="id", text_columns=("remark",)).collect()
    assert [(r.row_id, r.length) for r in bad] == [("x2", 256)]


def test_station_rekey_cascades(spark, g):
    mapping = spark.createDataFrame([(2, 20)], "old_id bigint, new_id bigint")
    changes = cascade.rekey_stations(mapping, g["stations"], g["bikes"], g["histories"]).collect()
    got = sorted((r.table_name, r.row_id, r.old_station_id, r.new_station_id) for r in changes)
    assert got == [("bikes", "b2", 2, 20), ("histories", "h2", 2, 20), ("histories", "h5", 2, 20),
                   ("stations", "2", 2, 20)]


def test_payment_rekey_cascades(spark, g):
    mapping = spark.createDataFrame([("p2", "p20")], "old_id string, new_id string")
    changes = cascade.rekey_payments(mapping, g["payments"], g["histories"]).collect()
    got = sorted((r.table_name, r.column_name, r.row_id, r.old_value, r.new_value) for r in changes)
    assert got == [("histories", "payment_id", "h5", "p2", "p20"),
                   ("payments", "id", "p2", "p2", "p20"),
                   ("payments", "parent_id", "p4", "p2", "p20")]


def test_rekey_rejects_clash_and_repeats(spark, g):
    clash = spark.createDataFrame([(2, 3)], "old_id bigint, new_id bigint")
    assert cascade.rekey_stations(clash, g["stations"], g["bikes"], g["histories"]).count() == 0
    swap = spark.createDataFrame([(2, 3), (3, 2)], "old_id bigint, new_id bigint")
    assert cascade.rekey_stations(swap, g["stations"], g["bikes"], g["histories"]).count() > 0
    repeat = spark.createDataFrame([(2, 30), (2, 31)], "old_id bigint, new_id bigint")
    assert cascade.rekey_stations(repeat, g["stations"], g["bikes"], g["histories"]).count() == 0


def test_cascade_delete(spark, g):
    req = spark.createDataFrame([("p8",)], "payment_id string")
    removed = cascade.cascade_delete_payments(req, g["payments"], g["histories"])
    assert sorted(r.payment_id for r in removed.collect()) == ["p8", "p9"]
    req = spark.createDataFrame([("p1",)], "payment_id string")
    closure = request_closures(req.select(F.col("payment_id").alias("request")), g["payments"])
    assert sorted(r.member for r in closure.collect()) == ["p1", "p2", "p3", "p4"]
    blockers = cascade.check_delete_blockers(req, g["payments"], g["histories"]).collect()
    assert sorted((r.blocked_payment_id, r.history_id) for r in blockers) == [("p1", "h1"), ("p2", "h5")]
    assert cascade.cascade_delete_payments(req, g["payments"], g["histories"]).count() == 0


def test_nest_history_keeps_missing_sides_apart(g):
    rows = {r.history.id: r for r in report.nest_history(**g).collect()}
    assert rows["h4"].station is None and rows["h4"].bike.id == "b1"
    assert rows["h5"].bike.lot_no is None and rows["h5"].bike.id == "b4"
    assert rows["h2"].fine is None and rows["h1"].fine.total_fine == 175
    assert rows["h3"].fine is None and rows["h4"].fine.total_fine == 0


def test_restrict_blockers_on_station_delete(spark, g):
    keys = spark.createDataFrame([(2,)], "id bigint")
    got = integrity.restrict_blockers(g, "stations", keys).collect()
    assert sorted((r.table_name, r.row_id) for r in got) == [("bikes", "b2"), ("histories", "h2"),
                                                            ("histories", "h5")]


def test_append_bikes_all_or_nothing(spark, g):
    from spokewise.plans import load
    from spokewise.schema import BIKES
    t0 = dt.datetime(2024, 1, 1)
    ok = spark.createDataFrame([("b9", None, None, None, "LOT-Z1", None, None, t0, None, None, 1, 3)], BIKES)
    ids, bad = load.append_bikes(ok, g["bikes"], g["bike_status"], g["stations"], dt.datetime(2027, 1, 1))
    assert [r.id for r in ids.collect()] == ["b9"] and bad.count() == 0
    no_station = spark.createDataFrame([("b8", None, None, None, None, None, None, t0, None, None, 1, None),
                                        ("b1", None, None, None, None, None, None, t0, None, None, 1, 1)], BIKES)
    ids, bad = load.append_bikes(no_station, g["bikes"], g["bike_status"], g["stations"], dt.datetime(2027, 1, 1))
    assert ids.count() == 0
    assert sorted((r.rule, r.row_id) for r in bad.collect()) == [("required", "b8"), ("stored", "b1")]


def test_append_history_with_unknown_bike_is_refused(spark, g):
    from spokewise.plans import load
    from spokewise.schema import HISTORIES
    t0 = dt.datetime(2024, 1, 1)
    row = spark.createDataFrame([("h9", "s1", None, t0, None, t0, t0, 1, 1, "zz", None)], HISTORIES)
    ids, bad = load.append_histories(row, g["histories"], g["bikes"], g["bike_status"], g["stations"],
                                     g["payments"], dt.datetime(2027, 1, 1))
    assert ids.count() == 0
    assert [(r.rule, r.column_name) for r in bad.collect()] == [("foreign_key", "bike_id")]
