"""Tables are read with their declared schema and written without overwriting anything."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from spokewise.schema import TABLES, schema_of
from spokewise.sources.tables import append_rows, read_path, read_table, write_snapshot
from tests.helpers import scratch_dir


@pytest.mark.parametrize("name", sorted(TABLES) + ["history_batch", "bike_batch", "payment_deletes",
                                                     "new_names", "station_rekeys", "payment_rekeys"])
def test_declared_schema(spark, sf_small, name):
    df = read_table(spark, sf_small, name)
    assert [(f.name, f.dataType) for f in df.schema.fields] == \
        [(f.name, f.dataType) for f in schema_of(name).fields]


def test_snapshots_never_overwrite_and_appends_add(spark, sf_small):
    stations = read_table(spark, sf_small, "stations")
    path = scratch_dir() + "/stations.parquet"
    write_snapshot(stations, path)
    with pytest.raises(AnalysisException):
        write_snapshot(stations, path)
    append_rows(stations.limit(5), path)
    assert read_path(spark, "stations", path).count() == stations.count() + 5
