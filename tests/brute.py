"""Plain pandas re-statements of the loading and integrity rules, one file at a time.

They walk files in order with Python loops and sets, the opposite of the
set-based Spark jobs, so the two check each other.
"""

from __future__ import annotations

import pandas as pd

LIMIT = 255

HIST_REQUIRED = ["id", "student_id", "status_id", "bike_id"]
HIST_TEXT = ["id", "student_id", "remark", "bike_id", "payment_id"]
HIST_FKS = [("status_id", "bike_status"), ("bike_id", "bikes"), ("station_id", "stations"),
            ("payment_id", "payments")]
BIKE_REQUIRED = ["id", "arrival_date", "status_id", "station_id"]
BIKE_TEXT = ["id", "key_barcode", "reference_id", "license_plate", "lot_no", "remark", "detail"]
BIKE_FKS = [("status_id", "bike_status"), ("station_id", "stations")]


def _nn(v) -> bool:
    return not pd.isna(v)


def file_violations(rows: pd.DataFrame, required, text, fks, parent_ids, stored_ids) -> set:
    """Set of (rule, column, row_id) for one file (rows already de-duplicated)."""
    out = set()
    for r in rows.itertuples(index=False):
        rid = r.id if _nn(r.id) else None
        for c in required:
            if not _nn(getattr(r, c)):
                out.add(("required", c, rid))
        for c in text:
            v = getattr(r, c)
            if _nn(v) and len(v) > LIMIT:
                out.add(("length", c, rid))
        for c, parent in fks:
            v = getattr(r, c)
            if _nn(v) and v not in parent_ids[parent]:
                out.add(("foreign_key", c, rid))
        if rid is not None and rid in stored_ids:
            out.add(("stored", "id", rid))
    ids = rows["id"].dropna()
    for rid in set(ids[ids.duplicated()]):
        out.add(("repeated", "id", rid))
    return out


def dedupe(pdf: pd.DataFrame) -> pd.DataFrame:
    return pdf.drop_duplicates()


def violations_by_file(batch: pd.DataFrame, required, text, fks, parent_ids, stored_ids) -> set:
    out = set()
    for b, rows in batch.groupby("batch_id", sort=True):
        for rule, col, rid in file_violations(dedupe(rows), required, text, fks, parent_ids, stored_ids):
            out.add((int(b), rule, col, rid))
    return out


def simulate_ingest(batch: pd.DataFrame, required, text, fks, parent_ids, stored_ids) -> dict:
    """{batch_id: (accepted, rows_added)} loading files one by one."""
    loaded = set(stored_ids)
    out = {}
    for b, rows in batch.groupby("batch_id", sort=True):
        rows = dedupe(rows)
        bad = file_violations(rows, required, text, fks, parent_ids, loaded)
        if bad:
            out[int(b)] = (False, 0)
        else:
            loaded |= set(rows["id"].dropna())
            out[int(b)] = (True, len(rows))
    return out


def simulate_merge(stored: pd.DataFrame, batch: pd.DataFrame, parent_ids) -> dict:
    """{id: row tuple} after upserting accepted files in order."""
    cols = list(stored.columns)
    current = {r[0]: r for r in stored.itertuples(index=False, name=None)}
    for _, rows in batch.groupby("batch_id", sort=True):
        rows = dedupe(rows)
        bad = {v for v in file_violations(rows, HIST_REQUIRED, HIST_TEXT, HIST_FKS, parent_ids, set())}
        if bad:
            continue
        for r in rows[cols].itertuples(index=False, name=None):
            rid, u = r[0], r[cols.index("updated_at")]
            if rid not in current:
                current[rid] = r
                continue
            cu = current[rid][cols.index("updated_at")]
            if _nn(u) and (not _nn(cu) or u > cu):
                current[rid] = r
    return current
