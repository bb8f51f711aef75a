"""Runnable jobs: each takes a session and the folder holding the rental tables.

Every job reads the tables it needs with their declared schemas, runs one
operator or plan over the whole tables, and returns a DataFrame (lazy unless
the job must write).  Parameters default to a typical request and can be
passed by keyword.  Jobs that write put their output in a fresh folder below
the session's shared checkpoint folder, never next to their input.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.functions.audit import stamp_audit_times as stamp_times
from spokewise.operators import fines, fleet, histories as hist, integrity
from spokewise.plans import activity, catalog, load, movements, quarantine, report
from spokewise.schema import BIKE_SOURCE_NAMES
from spokewise.session import scratch_path, stored
from spokewise.sources.id_order import read_ranges, write_in_id_order
from spokewise.sources.tables import (RETURN_MONTH, append_rows, load_tables, read_path, read_table, table_with_loads,
                                      write_by_return_month, write_snapshot)

RENTAL_TABLES = ("stations", "bike_status", "bikes", "payments", "histories")
REPORT_TABLES = ("histories", "bikes", "bike_status", "stations", "payments")


def _report_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return load_tables(spark, tables_dir, *REPORT_TABLES)


# ---------------------------------------------------------------- scans and listings

def scan_table(spark: SparkSession, tables_dir: str, name: str = "histories") -> DataFrame:
    """A stored table with its declared names and types."""
    return read_table(spark, tables_dir, name)


def list_statuses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All bike status labels, id and name as stored."""
    return fleet.list_statuses(read_table(spark, tables_dir, "bike_status"))


def list_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All rental stations, untrimmed names and NULL locations kept."""
    return fleet.list_stations(read_table(spark, tables_dir, "stations"))


def bikes_by_status(spark: SparkSession, tables_dir: str, status_id: int | None = 3) -> DataFrame:
    """Every bike currently in ``status_id`` (``None`` lists all bikes)."""
    return fleet.bikes_by_status(read_table(spark, tables_dir, "bikes"), status_id)


def bike_by_id(spark: SparkSession, tables_dir: str, bike_id: str = "BK00-000017") -> DataFrame:
    """The bike whose id equals ``bike_id`` exactly, or no row."""
    return fleet.bike_by_id(read_table(spark, tables_dir, "bikes"), bike_id)


def page_bikes(spark: SparkSession, tables_dir: str, status_id: int | None = 1, page: int = 2,
               page_size: int = 100) -> DataFrame:
    """One 1-based page of the bikes in ``status_id``, in id order."""
    return fleet.page_bikes(read_table(spark, tables_dir, "bikes"), status_id, page, page_size)


def project_entity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arriving bike rows mapped by name from the source's column names to the bike table's."""
    from spokewise.operators.entity import project_bike_source
    return project_bike_source(read_table(spark, tables_dir, "bike_batch"), BIKE_SOURCE_NAMES)


# ---------------------------------------------------------------- fines

def _payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "payments")


def fine_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Own plus direct adjustments' fines per payment that has adjustments, kept apart."""
    return fines.fine_rollup(_payments(spark, tables_dir))


def fine_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One total fine per payment that has adjustments."""
    return fines.fine_totals(_payments(spark, tables_dir))


def fine_rollup_with_childless(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fine rollup for every payment, childless ones showing their own fines."""
    return fines.fine_rollup_with_childless(_payments(spark, tables_dir))


def base_fines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Own fines (NULL as zero) of each payment that has adjustments."""
    return fines.base_fines(_payments(spark, tables_dir))


def child_fines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sums of each payment's direct adjustments' fines."""
    return fines.child_fines(_payments(spark, tables_dir))


def default_fines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every payment with missing fines read as zero."""
    return fines.default_fines(_payments(spark, tables_dir))


def payment_children(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each payment paired with each direct adjustment, both sides' stored fines."""
    return fines.payment_children(_payments(spark, tables_dir))


# ---------------------------------------------------------------- rental joins and filters

def histories_with_bike(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rental with its bike's lot and plate (NULL when the bike is unknown)."""
    t = load_tables(spark, tables_dir, "histories", "bikes")
    return hist.histories_with_bike(t["histories"], t["bikes"])


def histories_with_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rental with the name of its own status."""
    t = load_tables(spark, tables_dir, "histories", "bike_status")
    return hist.histories_with_status(t["histories"], t["bike_status"])


def histories_with_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rental with the name and location of its own station."""
    t = load_tables(spark, tables_dir, "histories", "stations")
    return hist.histories_with_station(t["histories"], t["stations"])


def histories_with_fine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rental with its payment's fine total (NULL when missing or childless)."""
    t = load_tables(spark, tables_dir, "histories", "payments")
    return hist.histories_with_fine(t["histories"], t["payments"])


def histories_by_lot(spark: SparkSession, tables_dir: str, lot_no: str = "lot_b1%") -> DataFrame:
    """Rentals of bikes whose lot number matches a LIKE pattern, case ignored."""
    t = load_tables(spark, tables_dir, "histories", "bikes")
    return hist.histories_by_lot(t["histories"], t["bikes"], lot_no)


def histories_by_station(spark: SparkSession, tables_dir: str, station: str = "%gate%") -> DataFrame:
    """Rentals whose own station's name matches a LIKE pattern, case ignored."""
    t = load_tables(spark, tables_dir, "histories", "stations")
    return hist.histories_by_station(t["histories"], t["stations"], station)


def histories_returned_from(spark: SparkSession, tables_dir: str,
                            return_from: dt.datetime = dt.datetime(2026, 7, 1)) -> DataFrame:
    """Rentals returned at or after ``return_from``."""
    return hist.histories_returned_from(read_table(spark, tables_dir, "histories"), return_from)


def histories_returned_to(spark: SparkSession, tables_dir: str,
                          return_to: dt.datetime = dt.datetime(2024, 3, 31, 23, 59, 59, 999999)
                          ) -> DataFrame:
    """Rentals returned at or before ``return_to``."""
    return hist.histories_returned_to(read_table(spark, tables_dir, "histories"), return_to)


# ---------------------------------------------------------------- report and search

def history_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rental with bike lot and plate, status and station names and fine total."""
    return report.history_report(**_report_tables(spark, tables_dir))


def search_histories(spark: SparkSession, tables_dir: str, lot_no: str | None = "lot-a%",
                     station: str | None = "north%",
                     return_from: dt.datetime | None = dt.datetime(2025, 1, 1),
                     return_to: dt.datetime | None = dt.datetime(2025, 12, 31, 23, 59, 59),
                     case_sensitive: bool = False, page: int = 1,
                     page_size: int | None = None) -> DataFrame:
    """The rental search: report rows matching lot and station patterns and a return range."""
    return report.search_histories(**_report_tables(spark, tables_dir), lot_no=lot_no, station=station,
                                   return_from=return_from, return_to=return_to,
                                   case_sensitive=case_sensitive, page=page, page_size=page_size)


def search_histories_case_sensitive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rental search with case-sensitive patterns and no date bounds."""
    return search_histories(spark, tables_dir, lot_no="LOT-A%", station="North%", return_from=None,
                            return_to=None, case_sensitive=True)


def search_histories_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rental search as served: page 2 of 20 rows in history id order."""
    return search_histories(spark, tables_dir, page=2, page_size=20)


def page_histories(spark: SparkSession, tables_dir: str, page: int = 3, page_size: int = 50) -> DataFrame:
    """One page of the unfiltered rental report in history id order."""
    return search_histories(spark, tables_dir, lot_no=None, station=None, return_from=None,
                            return_to=None, page=page, page_size=page_size)


def histories_endpoint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rental route's request: the unfiltered report, first page of twenty."""
    return page_histories(spark, tables_dir, page=1, page_size=20)


# ---------------------------------------------------------------- integrity

def _rental_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return load_tables(spark, tables_dir, *RENTAL_TABLES)


def check_foreign_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows whose references name no parent row."""
    return integrity.check_foreign_keys(_rental_tables(spark, tables_dir))


def check_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored text values over the 255-character limit."""
    return integrity.check_lengths(_rental_tables(spark, tables_dir))


def integrity_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violation counts for every declared rule of the five stored tables."""
    return integrity.integrity_audit(_rental_tables(spark, tables_dir))


def check_unique_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored and requested status names that clash ignoring case."""
    t = load_tables(spark, tables_dir, "bike_status", "new_names")
    return integrity.check_unique_names(t["bike_status"], t["new_names"])


def _bike_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    from spokewise.operators.entity import project_bike_source
    return project_bike_source(read_table(spark, tables_dir, "bike_batch"), BIKE_SOURCE_NAMES)


def check_required(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arriving rentals and bikes missing a required value."""
    return integrity.check_required({
        "history_batch": ("histories", read_table(spark, tables_dir, "history_batch")),
        "bike_batch": ("bikes", _bike_batch(spark, tables_dir)),
    })


def check_primary_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arriving ids repeated within their file or already stored."""
    t = load_tables(spark, tables_dir, "histories", "bikes")
    return integrity.check_primary_keys({
        "history_batch": (read_table(spark, tables_dir, "history_batch"), t["histories"]),
        "bike_batch": (_bike_batch(spark, tables_dir), t["bikes"]),
    })


def validate_history_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rule violation in the arriving rental files."""
    t = load_tables(spark, tables_dir, *RENTAL_TABLES)
    return integrity.batch_violations(read_table(spark, tables_dir, "history_batch"), "histories",
                                      t["histories"], t)


def validate_bike_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rule violation in the arriving bike files."""
    t = load_tables(spark, tables_dir, "bikes", "bike_status", "stations")
    return integrity.batch_violations(_bike_batch(spark, tables_dir), "bikes", t["bikes"], t)


# ---------------------------------------------------------------- payment hierarchy

def payment_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each payment's root payment and depth (NULL on or below a loop)."""
    from spokewise.operators.hierarchy import payment_tree as walk
    return walk(_payments(spark, tables_dir))


def deep_fine_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fines of each whole payment tree, every payment counted once."""
    from spokewise.operators.hierarchy import deep_fine_rollup as rollup
    return rollup(_payments(spark, tables_dir))


def find_payment_cycles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments whose parent chain loops back to themselves, with the loop size."""
    from spokewise.operators.hierarchy import find_payment_cycles as cycles
    return cycles(_payments(spark, tables_dir))


def check_delete_blockers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each requested payment deletion, the rentals that block it."""
    from spokewise.operators.cascade import check_delete_blockers as blockers
    t = load_tables(spark, tables_dir, "payment_deletes", "payments", "histories")
    return blockers(t["payment_deletes"], t["payments"], t["histories"])


def cascade_delete_payments(spark: SparkSession, tables_dir: str, target_dir: str | None = None) -> DataFrame:
    """Removes requested payment trees; the remaining payments are written as a new snapshot."""
    from spokewise.operators.cascade import cascade_delete_payments as delete
    t = load_tables(spark, tables_dir, "payment_deletes", "payments", "histories")
    target = target_dir or scratch_path(spark, "cascade-delete-payments")
    return delete(t["payment_deletes"], t["payments"], t["histories"], target_dir=target)


def cascade_rekey(spark: SparkSession, tables_dir: str, target_dir: str | None = None) -> DataFrame:
    """Renumbers stations everywhere at once; new stations, bikes and histories are written."""
    from spokewise.operators.cascade import rekey_stations
    t = load_tables(spark, tables_dir, "station_rekeys", "stations", "bikes", "histories")
    target = target_dir or scratch_path(spark, "cascade-rekey")
    changes = rekey_stations(t["station_rekeys"], t["stations"], t["bikes"], t["histories"], target_dir=target)
    return stored(changes, "outcome")


def rekey_payments(spark: SparkSession, tables_dir: str, target_dir: str | None = None) -> DataFrame:
    """Renumbers payments everywhere at once; new payments and histories are written."""
    from spokewise.operators.cascade import rekey_payments as rekey
    t = load_tables(spark, tables_dir, "payment_rekeys", "payments", "histories")
    target = target_dir or scratch_path(spark, "rekey-payments")
    changes = rekey(t["payment_rekeys"], t["payments"], t["histories"], target_dir=target)
    return stored(changes, "outcome")


# ---------------------------------------------------------------- dimensions and catalog

def append_statuses(spark: SparkSession, tables_dir: str, target_dir: str | None = None) -> DataFrame:
    """Adds requested status labels; accepted rows are appended, rejected names reported."""
    t = load_tables(spark, tables_dir, "new_names", "bike_status")
    accepted, rejected = catalog.append_statuses(t["new_names"], t["bike_status"])
    accepted = stored(accepted, "outcome")
    target = target_dir or scratch_path(spark, "append-statuses")
    write_snapshot(t["bike_status"], f"{target}/bike_status.parquet")
    append_rows(accepted.select("id", "name"), f"{target}/bike_status.parquet")
    write_snapshot(rejected, f"{target}/rejected_statuses.parquet")
    return accepted


def append_stations(spark: SparkSession, tables_dir: str, target_dir: str | None = None) -> DataFrame:
    """Adds requested stations with generated ids and no location."""
    t = load_tables(spark, tables_dir, "new_names", "stations")
    added = stored(catalog.append_stations(t["new_names"], t["stations"]), "outcome")
    target = target_dir or scratch_path(spark, "append-stations")
    write_snapshot(t["stations"], f"{target}/stations.parquet")
    append_rows(added.select("id", "name", "location"), f"{target}/stations.parquet")
    return added


def seed_statuses(spark: SparkSession, tables_dir: str, target_dir: str | None = None) -> DataFrame:
    """The status table with the standard labels added once."""
    seeded = stored(catalog.seed_statuses(read_table(spark, tables_dir, "bike_status")), "outcome")
    target = target_dir or scratch_path(spark, "seed-statuses")
    write_snapshot(seeded, f"{target}/bike_status.parquet")
    return seeded


def delete_statuses(spark: SparkSession, tables_dir: str, target_dir: str | None = None) -> DataFrame:
    """Deletes the standard labels no bike or rental uses; writes the remaining statuses."""
    t = load_tables(spark, tables_dir, "bike_status", "bikes", "histories")
    outcome = stored(catalog.delete_statuses(t["bike_status"], t["bikes"], t["histories"]), "outcome")
    target = target_dir or scratch_path(spark, "delete-statuses")
    write_snapshot(catalog.remaining_statuses(t["bike_status"], outcome), f"{target}/bike_status.parquet")
    return outcome


def export_valid_tables(spark: SparkSession, tables_dir: str, target_dir: str | None = None) -> DataFrame:
    """Writes the rows that obey all declared rules to ``valid/`` and the others to ``quarantine/``.

    Returns the quarantined rows; ``own_fault`` is false where a row only refers to another one.
    """
    t = load_tables(spark, tables_dir, *RENTAL_TABLES)
    found = quarantine.quarantined_rows(t)
    target = target_dir or scratch_path(spark, "valid-tables")
    report_rows = None
    for name, bad in found.items():
        write_snapshot(t[name].join(bad, "id", "left_anti").select(t[name].columns), f"{target}/valid/{name}.parquet")
        write_snapshot(t[name].join(bad, "id", "left_semi").select(t[name].columns), f"{target}/quarantine/{name}.parquet")
        part = bad.select(F.lit(name).alias("table_name"), F.col("id").cast("string").alias("row_id"), "own_fault")
        report_rows = part if report_rows is None else report_rows.unionByName(part)
    return report_rows


def drop_tables(spark: SparkSession, tables_dir: str, location: str | None = None) -> DataFrame:
    """Registers the five stored tables in a fresh database, then drops them, children first.

    The catalog forgets the tables; their files are not touched.
    """
    import uuid
    database = f"rental_{uuid.uuid4().hex[:10]}"
    catalog.register_tables(spark, database, location or scratch_path(spark, "rental-db"), tables_dir)
    steps = catalog.drop_tables(spark, database)
    spark.sql(f"DROP DATABASE IF EXISTS `{database}`")
    return steps


# ---------------------------------------------------------------- loads

LOAD_TIME = dt.datetime(2027, 1, 1)


def stamp_audit_times(spark: SparkSession, tables_dir: str, now: dt.datetime = LOAD_TIME) -> DataFrame:
    """Arriving rentals with missing created and updated times set to the load time."""
    batch = read_table(spark, tables_dir, "history_batch")
    return stamp_times(batch, now).select("batch_id", "id", "created_at", "updated_at")


def ingest_histories(spark: SparkSession, tables_dir: str, now: dt.datetime = LOAD_TIME,
                     target_dir: str | None = None) -> DataFrame:
    """Loads arriving rental files; accepted rows join the rental table as parts in ``target_dir``.

    ``table_with_loads(spark, "histories", tables_dir, target_dir)`` reads the whole table.  A
    later load into the same folder counts the rows there as stored.
    """
    t = load_tables(spark, tables_dir, *RENTAL_TABLES)
    target = target_dir or scratch_path(spark, "ingest-histories")
    current = table_with_loads(spark, "histories", tables_dir, target)
    out = load.ingest_histories(read_table(spark, tables_dir, "history_batch"), current, t["bikes"],
                                t["bike_status"], t["stations"], t["payments"], now,
                                target_path=f"{target}/histories.parquet",
                                violations_path=f"{target}/violations.parquet")
    return stored(out, "outcome")


def ingest_bikes(spark: SparkSession, tables_dir: str, now: dt.datetime = LOAD_TIME,
                 target_dir: str | None = None) -> DataFrame:
    """Loads arriving bike files mapped from the source's names; accepted rows join the bike table.

    They are kept as parts in ``target_dir``, as in :func:`ingest_histories`.
    """
    t = load_tables(spark, tables_dir, "bike_status", "stations")
    target = target_dir or scratch_path(spark, "ingest-bikes")
    current = table_with_loads(spark, "bikes", tables_dir, target)
    out = load.ingest_bikes(_bike_batch(spark, tables_dir), current, t["bike_status"], t["stations"], now,
                            target_path=f"{target}/bikes.parquet",
                            violations_path=f"{target}/violations.parquet")
    return stored(out, "outcome")


def merge_histories(spark: SparkSession, tables_dir: str, target_dir: str | None = None) -> DataFrame:
    """Upserts arriving rental files and writes the merged rental table as a new snapshot."""
    t = load_tables(spark, tables_dir, *RENTAL_TABLES)
    target = target_dir or scratch_path(spark, "merge-histories")
    merged = load.merge_histories(read_table(spark, tables_dir, "history_batch"), t["histories"], t["bikes"],
                                  t["bike_status"], t["stations"], t["payments"])
    path = write_snapshot(merged, f"{target}/histories.parquet")
    return read_path(spark, "histories", path)


def store_histories_by_month(spark: SparkSession, tables_dir: str, target_dir: str | None = None) -> DataFrame:
    """Stores the rental table by month of return, so that searches for a period read its months only.

    Returns the number of rentals of each month, open ones under no month.
    """
    target = target_dir or scratch_path(spark, "histories-by-month")
    path = write_by_return_month(read_table(spark, tables_dir, "histories"), f"{target}/histories.parquet")
    return read_path(spark, "histories", path).groupBy(RETURN_MONTH).agg(F.count("*").alias("rentals"))


def store_histories_in_id_order(spark: SparkSession, tables_dir: str, target_dir: str) -> None:
    """Stores the rental table in id order in ``target_dir``, with the row counts that deep pages need."""
    write_in_id_order(read_table(spark, tables_dir, "histories"), target_dir, "histories")


def deep_page_histories(spark: SparkSession, tables_dir: str, page: int = 200, page_size: int = 20,
                        ordered_dir: str | None = None) -> DataFrame:
    """A late page of the rental report, read from the files that hold it.

    ``ordered_dir`` is where :func:`store_histories_in_id_order` has stored the rentals; without one,
    they are stored first.
    """
    if ordered_dir is None:
        ordered_dir = scratch_path(spark, "histories-in-id-order")
        store_histories_in_id_order(spark, tables_dir, ordered_dir)
    t = _report_tables(spark, tables_dir) | {"histories": read_table(spark, ordered_dir, "histories")}
    return report.page_in_id_order(**t, id_ranges=read_ranges(spark, ordered_dir, "histories"), page=page,
                                   page_size=page_size)


def nest_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rental with its bike, status, fine and station as nested, possibly NULL, structs."""
    return report.nest_history(**_report_tables(spark, tables_dir))


# ---------------------------------------------------------------- usage reports

def histories_after_id(spark: SparkSession, tables_dir: str,
                       last_id: str | None = "80000000-0000-4000-8000-000000000000", page_size: int = 50) -> DataFrame:
    """The next rentals of the report behind the last id that a reader has seen."""
    return report.histories_after(**_report_tables(spark, tables_dir), last_id=last_id, page_size=page_size)


def status_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bikes and rentals per status label."""
    return activity.status_usage(**load_tables(spark, tables_dir, "bike_status", "bikes", "histories"))


def payment_tree_integrity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per base payment, broken chain or loop: the payments that lead there."""
    from spokewise.operators.hierarchy import tree_integrity
    return tree_integrity(_payments(spark, tables_dir))


def unrecorded_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open rentals whose bike has been lent again since."""
    return activity.unrecorded_returns(read_table(spark, tables_dir, "histories"))


def student_fines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rentals and fines of each student."""
    return activity.student_fines(**load_tables(spark, tables_dir, "histories", "payments"))


def monthly_station_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rentals, students, bikes and fines of each station and month."""
    return activity.monthly_station_report(**load_tables(spark, tables_dir, "histories", "stations", "payments"))


# ---------------------------------------------------------------- movements

def bike_utilisation(spark: SparkSession, tables_dir: str, now: dt.datetime = LOAD_TIME) -> DataFrame:
    """Hours each bike was lent per month."""
    return movements.bike_utilisation(**load_tables(spark, tables_dir, "bikes", "histories"), now=now)


def station_peak_demand(spark: SparkSession, tables_dir: str, now: dt.datetime = LOAD_TIME) -> DataFrame:
    """The most bikes each station had out at one moment of each month."""
    return movements.station_peak_demand(read_table(spark, tables_dir, "histories"), now)


def bike_transfers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often bikes lent at one station were next lent at another."""
    return movements.bike_transfers(read_table(spark, tables_dir, "histories"))


def student_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Students of each first month who rent in later months."""
    return movements.student_retention(read_table(spark, tables_dir, "histories"))


def refresh_bike_status(spark: SparkSession, tables_dir: str, target_dir: str | None = None) -> DataFrame:
    """Brings bikes' statuses up to date with their latest rentals and writes the bikes as a new snapshot."""
    target = target_dir or scratch_path(spark, "refresh-bike-status")
    return movements.refresh_bike_status(**load_tables(spark, tables_dir, "bikes", "histories", "bike_status"), target_dir=target)


def misassigned_fines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fines that no student or several students are charged for."""
    return movements.misassigned_fines(**load_tables(spark, tables_dir, "payments", "histories"))
