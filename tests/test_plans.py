"""Plan shape and properties: no Python in the hot path, no pair explosions, pushdown, paging."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from spokewise import jobs
from spokewise.functions.patterns import like
from spokewise.operators.histories import returned_within
from spokewise.schema import HISTORIES
from spokewise.sources.jdbc import custom_schema
from spokewise.sources.tables import read_table
from tests.helpers import scratch_dir

PLAIN_JOBS = ["fine_rollup", "fine_totals", "history_report", "search_histories", "page_histories",
              "histories_with_fine", "check_foreign_keys", "check_lengths", "integrity_audit",
              "validate_history_batch", "validate_bike_batch", "check_primary_keys", "page_bikes",
              "child_fines", "base_fines", "payment_children"]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", PLAIN_JOBS)
def test_no_python_and_no_pair_explosion(spark, sf_small, name):
    text = plan_text(getattr(jobs, name)(spark, sf_small))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text, f"{name} plans {bad}"


def test_date_bounds_and_columns_reach_the_scan(spark, sf_small):
    text = plan_text(jobs.search_histories(spark, sf_small))
    scan = [line for line in text.splitlines() if "PushedFilters" in line and "return_date" in line]
    assert scan, "return-date bounds are not pushed into the rental scan"
    assert "GreaterThanOrEqual(return_date" in scan[0] and "LessThanOrEqual(return_date" in scan[0]
    schemas = [line for line in text.splitlines() if line.startswith("ReadSchema") and "student_id" in line]
    assert schemas and "remark" not in schemas[0], "the rental scan reads columns it does not need"


def test_searches_read_only_the_months_asked_for(spark, sf_small):
    target = scratch_dir()
    jobs.store_histories_by_month(spark, sf_small, target_dir=target)
    by_month, plain = read_table(spark, target, "histories"), read_table(spark, sf_small, "histories")
    assert by_month.where("return_date IS NULL").count() == plain.where("return_date IS NULL").count() > 0
    bounds = dt.datetime(2025, 3, 31, 12), dt.datetime(2025, 5, 1)
    found = returned_within(by_month, *bounds)
    filters = next(line for line in plan_text(found).splitlines() if "PartitionFilters" in line)
    assert "return_month" in filters and "2025-03-01" in filters and "2025-05-01" in filters
    assert sorted(found.select(*plain.columns).collect(), key=repr) == sorted(returned_within(plain, *bounds).collect(), key=repr) != []


def test_report_keeps_one_row_per_rental(spark, sf_small):
    report = jobs.history_report(spark, sf_small)
    assert report.count() == jobs.scan_table(spark, sf_small).count()
    assert report.select("history_id").distinct().count() == report.count()


def test_pages_are_disjoint_and_cover_the_report(spark, sf_small):
    total = jobs.history_report(spark, sf_small).count()
    size = 4000
    seen = []
    for page in range(1, total // size + 2):
        seen += [r.history_id for r in jobs.page_histories(spark, sf_small, page=page, page_size=size).collect()]
    assert len(seen) == len(set(seen)) == total
    assert seen == sorted(seen)


def test_more_filters_never_add_rows(spark, sf_small):
    wide = {r.history_id for r in jobs.search_histories(spark, sf_small, station=None, return_to=None).collect()}
    narrow = {r.history_id for r in jobs.search_histories(spark, sf_small).collect()}
    assert narrow <= wide


def _like_regex(pattern: str, case_sensitive: bool) -> re.Pattern:
    out, i = [], 0
    while i < len(pattern):
        c = pattern[i]
        if c == "\\" and i + 1 < len(pattern):
            out.append(re.escape(pattern[i + 1]))
            i += 2
            continue
        out.append(".*" if c == "%" else "." if c == "_" else re.escape(c))
        i += 1
    return re.compile("".join(out), re.DOTALL if case_sensitive else re.DOTALL | re.IGNORECASE)


CHARS = st.sampled_from(list("aAbB-_% éÉ\\"))
# any characters, so a backslash comes before each of them and at the end
PATTERNS = st.text(CHARS, min_size=1, max_size=5)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.text(CHARS, max_size=6), PATTERNS), min_size=20, max_size=40))
def test_like_semantics_match_a_regex_translation(spark, pairs):
    """Whole-value match, % and _ wildcards, backslash escapes, case folded on request."""
    df = spark.createDataFrame([(v,) for v, _ in pairs], "value string")
    patterns = sorted({p for _, p in pairs})
    got = df.select("value", *[like("value", p, exact).alias(f"{i}{exact}") for i, p in enumerate(patterns)
                               for exact in (True, False)]).collect()
    for r in got:
        for i, p in enumerate(patterns):
            assert r[f"{i}True"] == (_like_regex(p, True).fullmatch(r.value) is not None), (r.value, p)
            assert r[f"{i}False"] == (_like_regex(p.lower(), True).fullmatch(r.value.lower()) is not None), (r.value, p)
    one = spark.createDataFrame([("LOT_A1",), ("lot-a1",)], "v string")
    assert [x.m for x in one.select(like("v", r"LOT\_%").alias("m")).collect()] == [True, False]
    assert [x.m for x in one.select(like("v", "LOT%", True).alias("m")).collect()] == [True, False]


def test_jdbc_schema_option_names_every_declared_column():
    text = custom_schema(HISTORIES)
    assert text.startswith("id STRING, student_id STRING")
    assert "borrow_date TIMESTAMP_NTZ" in text and "station_id BIGINT" in text


def test_partition_sizing():
    from spokewise.session import PARTITION_BYTES, cluster_conf, partitions_for
    assert partitions_for(1) == 1
    assert partitions_for(PARTITION_BYTES * 10 + 1) == 11
    conf = cluster_conf(30 * 1024 ** 4)
    assert int(conf["spark.sql.shuffle.partitions"]) == 30 * 1024 ** 4 // PARTITION_BYTES
