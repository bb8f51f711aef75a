"""Mapping rows from a source system's column names to the table's own."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.schema import BIKE_BATCH


def project_bike_source(df: DataFrame, names: dict[str, str]) -> DataFrame:
    """Rename and type arriving bike columns by name (never by position).

    Every row is kept as it arrived: nothing is validated or de-duplicated.
    """
    by_target = {dst: src for src, dst in names.items()}
    missing = [f.name for f in BIKE_BATCH.fields if f.name not in by_target]
    if missing:
        raise ValueError(f"no source column for {missing}")
    return df.select(*[F.col(by_target[f.name]).cast(f.dataType).alias(f.name) for f in BIKE_BATCH.fields])


# Reference SQL (DuckDB): the bike source rows under the bike table's names.
PROJECT_ENTITY_SQL = """
SELECT BatchId AS batch_id, Id AS id, KeyBarcode AS key_barcode, ReferenceId AS reference_id,
       LicensePlate AS license_plate, LotNo AS lot_no, Remark AS remark, Detail AS detail,
       ArrivalDate AS arrival_date, CreatedAt AS created_at, UpdatedAt AS updated_at,
       StatusId AS status_id, StationId AS station_id
FROM bike_batch
"""
