"""Each job with reference SQL returns exactly the rows DuckDB computes from the same tables."""

from __future__ import annotations

import pytest

from spokewise import jobs
from spokewise.functions import audit
from spokewise.operators import cascade, entity, fines, fleet, hierarchy, histories, integrity
from spokewise.plans import activity, catalog, movements, quarantine, report
from spokewise.sources import tables
from tests.helpers import duck_for, rows_of, sql_rows

CASES = {
    "list_statuses": (jobs.list_statuses, fleet.LIST_STATUSES_SQL),
    "list_stations": (jobs.list_stations, fleet.LIST_STATIONS_SQL),
    "bikes_by_status": (jobs.bikes_by_status, fleet.BIKES_BY_STATUS_SQL),
    "bike_by_id": (jobs.bike_by_id, fleet.BIKE_BY_ID_SQL),
    "page_bikes": (jobs.page_bikes, fleet.PAGE_BIKES_SQL),
    "fine_rollup": (jobs.fine_rollup, fines.FINE_ROLLUP_SQL),
    "fine_totals": (jobs.fine_totals, fines.FINE_TOTALS_SQL),
    "fine_rollup_with_childless": (jobs.fine_rollup_with_childless, fines.FINE_ROLLUP_WITH_CHILDLESS_SQL),
    "base_fines": (jobs.base_fines, fines.BASE_FINES_SQL),
    "child_fines": (jobs.child_fines, fines.CHILD_FINES_SQL),
    "default_fines": (jobs.default_fines, fines.DEFAULT_FINES_SQL),
    "payment_children": (jobs.payment_children, fines.PAYMENT_CHILDREN_SQL),
    "histories_with_bike": (jobs.histories_with_bike, histories.HISTORIES_WITH_BIKE_SQL),
    "histories_with_status": (jobs.histories_with_status, histories.HISTORIES_WITH_STATUS_SQL),
    "histories_with_station": (jobs.histories_with_station, histories.HISTORIES_WITH_STATION_SQL),
    "histories_with_fine": (jobs.histories_with_fine, histories.HISTORIES_WITH_FINE_SQL),
    "histories_by_lot": (jobs.histories_by_lot, histories.HISTORIES_BY_LOT_SQL),
    "histories_by_station": (jobs.histories_by_station, histories.HISTORIES_BY_STATION_SQL),
    "histories_returned_from": (jobs.histories_returned_from, histories.HISTORIES_RETURNED_FROM_SQL),
    "histories_returned_to": (jobs.histories_returned_to, histories.HISTORIES_RETURNED_TO_SQL),
    "history_report": (jobs.history_report, report.HISTORY_REPORT_SQL),
    "search_histories": (jobs.search_histories, report.SEARCH_HISTORIES_SQL),
    "search_histories_case_sensitive": (jobs.search_histories_case_sensitive,
                                        report.SEARCH_HISTORIES_CASE_SENSITIVE_SQL),
    "search_histories_page": (jobs.search_histories_page, report.SEARCH_HISTORIES_PAGE_SQL),
    "page_histories": (jobs.page_histories, report.PAGE_HISTORIES_SQL),
    "histories_endpoint": (jobs.histories_endpoint, report.HISTORIES_ENDPOINT_SQL),
    "check_foreign_keys": (jobs.check_foreign_keys, integrity.CHECK_FOREIGN_KEYS_SQL),
    "check_delete_blockers": (jobs.check_delete_blockers, cascade.CHECK_DELETE_BLOCKERS_SQL),
    "cascade_delete_payments": (jobs.cascade_delete_payments, cascade.CASCADE_DELETE_PAYMENTS_SQL),
    "cascade_rekey": (jobs.cascade_rekey, cascade.CASCADE_REKEY_SQL),
    "rekey_payments": (jobs.rekey_payments, cascade.REKEY_PAYMENTS_SQL),
    "check_lengths": (jobs.check_lengths, integrity.CHECK_LENGTHS_SQL),
    "integrity_audit": (jobs.integrity_audit, integrity.INTEGRITY_AUDIT_SQL),
    "validate_history_batch": (jobs.validate_history_batch, integrity.VALIDATE_HISTORY_BATCH_SQL),
    "validate_bike_batch": (jobs.validate_bike_batch, integrity.VALIDATE_BIKE_BATCH_SQL),
    "check_required": (jobs.check_required, integrity.CHECK_REQUIRED_SQL),
    "check_primary_keys": (jobs.check_primary_keys, integrity.CHECK_PRIMARY_KEYS_SQL),
    "check_unique_names": (jobs.check_unique_names, integrity.CHECK_UNIQUE_NAMES_SQL),
    "append_statuses": (jobs.append_statuses, catalog.APPEND_STATUSES_SQL),
    "append_stations": (jobs.append_stations, catalog.APPEND_STATIONS_SQL),
    "seed_statuses": (jobs.seed_statuses, catalog.SEED_STATUSES_SQL),
    "delete_statuses": (jobs.delete_statuses, catalog.DELETE_STATUSES_SQL),
    "export_valid_tables": (jobs.export_valid_tables, quarantine.EXPORT_VALID_TABLES_SQL),
    "stamp_audit_times": (jobs.stamp_audit_times, audit.STAMP_AUDIT_TIMES_SQL),
    "project_entity": (jobs.project_entity, entity.PROJECT_ENTITY_SQL),
    "scan_table": (jobs.scan_table, tables.SCAN_TABLE_SQL),
    "histories_after_id": (jobs.histories_after_id, report.HISTORIES_AFTER_SQL),
    "status_usage": (jobs.status_usage, activity.STATUS_USAGE_SQL),
    "payment_tree_integrity": (jobs.payment_tree_integrity, hierarchy.TREE_INTEGRITY_SQL),
    "unrecorded_returns": (jobs.unrecorded_returns, activity.UNRECORDED_RETURNS_SQL),
    "student_fines": (jobs.student_fines, activity.STUDENT_FINES_SQL),
    "monthly_station_report": (jobs.monthly_station_report, activity.MONTHLY_STATION_REPORT_SQL),
    "deep_page_histories": (jobs.deep_page_histories, report.DEEP_PAGE_SQL),
    "store_histories_by_month": (jobs.store_histories_by_month, tables.RETURN_MONTHS_SQL),
    "bike_utilisation": (jobs.bike_utilisation, movements.BIKE_UTILISATION_SQL),
    "station_peak_demand": (jobs.station_peak_demand, movements.STATION_PEAK_DEMAND_SQL),
    "bike_transfers": (jobs.bike_transfers, movements.BIKE_TRANSFERS_SQL),
    "student_retention": (jobs.student_retention, movements.STUDENT_RETENTION_SQL),
    "refresh_bike_status": (jobs.refresh_bike_status, movements.REFRESH_BIKE_STATUS_SQL),
    "misassigned_fines": (jobs.misassigned_fines, movements.MISASSIGNED_FINES_SQL),
    "payment_tree": (jobs.payment_tree, hierarchy.PAYMENT_TREE_SQL),
    "deep_fine_rollup": (jobs.deep_fine_rollup, hierarchy.DEEP_FINE_ROLLUP_SQL),
    "find_payment_cycles": (jobs.find_payment_cycles, hierarchy.FIND_PAYMENT_CYCLES_SQL),
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables_dir(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def duck(tables_dir):
    return duck_for(tables_dir)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, tables_dir, duck, name):
    job, sql = CASES[name]
    assert rows_of(job(spark, tables_dir)) == sql_rows(duck, sql)
