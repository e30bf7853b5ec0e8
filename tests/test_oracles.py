"""Queries compared with SQL statements of the same result run in DuckDB."""

import math
import os

import duckdb
import pytest

from objectloom.functions import keys
from objectloom.operators import objects, records, requests
from objectloom.plans import jobs, runs

TABLES = ("occurrence", "stored_cells", "object_requests", "object_types", "archive_meta", "archive_lines")

CASES = [
    ("filter_specimens", runs.run_filter_specimens, records.SPECIMEN_FILTER_SQL),
    ("format_event_dates", runs.run_format_event_dates, records.EVENT_DATE_TEXT_SQL),
    ("project_occurrence", runs.run_project_occurrence, records.PUBLISHED_PROJECTION_SQL),
    ("duplicate_source_records", runs.run_duplicate_source_records, records.DUPLICATE_RECORDS_SQL),
    ("unsalt_row_keys", runs.run_unsalt_row_keys, keys.UNSALT_ROW_KEYS_SQL),
    ("parse_row_key_salts", runs.run_parse_row_key_salts, keys.PARSE_ROW_KEY_SALTS_SQL),
    ("list_handles", runs.run_list_handles, keys.LIST_HANDLES_SQL),
    ("assign_handles", runs.run_assign_handles, objects.ASSIGN_HANDLES_SQL),
    ("stamp_metadata", runs.run_stamp_metadata, objects.STAMP_METADATA_SQL),
    ("get_objects", runs.run_get_objects, requests.GET_OBJECTS_SQL),
    ("objects_exist", runs.run_objects_exist, requests.OBJECTS_EXIST_SQL),
    ("create_objects", runs.run_create_objects, requests.CREATE_OBJECTS_SQL),
    ("update_objects", runs.run_update_objects, requests.UPDATE_OBJECTS_SQL),
    ("delete_objects", runs.run_delete_objects, requests.DELETE_OBJECTS_SQL),
    ("merge_objects", runs.run_merge_objects, requests.MERGE_OBJECTS_SQL),
    ("request_outcomes", runs.run_request_outcomes, requests.REQUEST_OUTCOMES_SQL),
    ("dataset_publication_report", runs.run_dataset_publication_report, jobs.DATASET_REPORT_SQL),
    ("reconcile_store_with_source", runs.run_reconcile_store_with_source, jobs.RECONCILE_SQL),
]


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    if isinstance(v, dict):
        return tuple(sorted(v.items()))
    return v


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_sql(spark, folder, name, query, sql):
    from tests.conftest import data_root

    data_dir = os.path.join(data_root(), folder)
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    expected = sorted((tuple(_norm(v) for v in row) for row in res.fetchall()), key=repr)
    got_df = query(spark, data_dir).select(*cols)
    got = sorted((tuple(_norm(v) for v in r) for r in got_df.collect()), key=repr)
    assert len(got) == len(expected)
    assert got == expected
