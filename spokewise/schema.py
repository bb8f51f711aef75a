"""Declared schemas and rules of the five rental tables and their arriving batches.

Parquet cannot enforce NOT NULL, keys or text lengths, so the rules live here as
data and the integrity jobs are driven from them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

TEXT_LIMIT = 255  # every text column is declared VARCHAR(255)

STRING = T.StringType()
BIGINT = T.LongType()
INT = T.IntegerType()
TS = T.TimestampNTZType()


def _struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


STATIONS = _struct([("id", BIGINT), ("name", STRING), ("location", STRING)])

BIKE_STATUS = _struct([("id", BIGINT), ("name", STRING)])

BIKES = _struct([
    ("id", STRING), ("key_barcode", STRING), ("reference_id", STRING), ("license_plate", STRING),
    ("lot_no", STRING), ("remark", STRING), ("detail", STRING), ("arrival_date", TS),
    ("created_at", TS), ("updated_at", TS), ("status_id", BIGINT), ("station_id", BIGINT),
])

PAYMENTS = _struct([
    ("id", STRING), ("overtime_fine", INT), ("defect_fine", INT), ("note", STRING),
    ("created_at", TS), ("updated_at", TS), ("parent_id", STRING),
])

HISTORIES = _struct([
    ("id", STRING), ("student_id", STRING), ("remark", STRING), ("borrow_date", TS),
    ("return_date", TS), ("created_at", TS), ("updated_at", TS), ("station_id", BIGINT),
    ("status_id", BIGINT), ("bike_id", STRING), ("payment_id", STRING),
])

HISTORY_BATCH = T.StructType([T.StructField("batch_id", BIGINT, True)] + list(HISTORIES.fields))

# The bike source system names its columns in CamelCase; this is the name map.
BIKE_SOURCE_NAMES = {
    "BatchId": "batch_id", "Id": "id", "KeyBarcode": "key_barcode", "ReferenceId": "reference_id",
    "LicensePlate": "license_plate", "LotNo": "lot_no", "Remark": "remark", "Detail": "detail",
    "ArrivalDate": "arrival_date", "CreatedAt": "created_at", "UpdatedAt": "updated_at",
    "StatusId": "status_id", "StationId": "station_id",
}

BIKE_BATCH_SOURCE = T.StructType(
    [T.StructField("BatchId", BIGINT, True)]
    + [T.StructField(src, BIKES[dst].dataType, True)
       for src, dst in BIKE_SOURCE_NAMES.items() if src != "BatchId"])

BIKE_BATCH = T.StructType([T.StructField("batch_id", BIGINT, True)] + list(BIKES.fields))

PAYMENT_DELETES = _struct([("payment_id", STRING), ("requested_at", TS), ("requested_by", STRING)])
NEW_NAMES = _struct([("req_seq", BIGINT), ("target", STRING), ("name", STRING), ("requested_at", TS)])
STATION_REKEYS = _struct([("old_id", BIGINT), ("new_id", BIGINT)])
PAYMENT_REKEYS = _struct([("old_id", STRING), ("new_id", STRING)])


@dataclass(frozen=True)
class ForeignKey:
    table: str
    column: str
    parent: str
    parent_column: str = "id"


@dataclass(frozen=True)
class TableRules:
    name: str
    schema: T.StructType
    key: str
    required: tuple[str, ...]

    @property
    def text_columns(self) -> tuple[str, ...]:
        return tuple(f.name for f in self.schema.fields if isinstance(f.dataType, T.StringType))


TABLES: dict[str, TableRules] = {
    "stations": TableRules("stations", STATIONS, "id", ("id", "name")),
    "bike_status": TableRules("bike_status", BIKE_STATUS, "id", ("id", "name")),
    "bikes": TableRules("bikes", BIKES, "id", ("id", "arrival_date", "status_id", "station_id")),
    "payments": TableRules("payments", PAYMENTS, "id", ("id",)),
    "histories": TableRules("histories", HISTORIES, "id", ("id", "student_id", "status_id", "bike_id")),
}

# Parents before children: the order to create and append; drops run in reverse.
CREATE_ORDER = ("stations", "bike_status", "bikes", "payments", "histories")
DROP_ORDER = tuple(reversed(CREATE_ORDER))

FOREIGN_KEYS: tuple[ForeignKey, ...] = (
    ForeignKey("bikes", "status_id", "bike_status"),
    ForeignKey("bikes", "station_id", "stations"),
    ForeignKey("payments", "parent_id", "payments"),
    ForeignKey("histories", "status_id", "bike_status"),
    ForeignKey("histories", "station_id", "stations"),
    ForeignKey("histories", "bike_id", "bikes"),
    ForeignKey("histories", "payment_id", "payments"),
)

EXTRA_SCHEMAS = {
    "history_batch": HISTORY_BATCH,
    "bike_batch": BIKE_BATCH_SOURCE,
    "payment_deletes": PAYMENT_DELETES,
    "new_names": NEW_NAMES,
    "station_rekeys": STATION_REKEYS,
    "payment_rekeys": PAYMENT_REKEYS,
}


def schema_of(name: str) -> T.StructType:
    if name in TABLES:
        return TABLES[name].schema
    return EXTRA_SCHEMAS[name]


def foreign_keys_of(table: str) -> tuple[ForeignKey, ...]:
    return tuple(fk for fk in FOREIGN_KEYS if fk.table == table)
