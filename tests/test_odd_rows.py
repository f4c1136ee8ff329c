"""The core jobs on a copy of the tables with NULLs, repeated rows and repeated keys, compared with
the same naive SQL."""

import os

import duckdb
import pytest

from ferry.plans import audits, blobs, bom, conform, interchange, trees, views
from ferry.plans.catalog import TABLE_NAMES
from tests.conftest import same_rows

JOBS = [
    (bom, "bill_of_materials"), (bom, "bom_paths"), (bom, "bom_all_finished_goods"), (bom, "bom_cycles"),
    (audits, "audit_not_null"), (audits, "audit_primary_keys"), (audits, "audit_unique"),
    (audits, "audit_foreign_keys"), (audits, "audit_summary"), (audits, "orphan_references"),
    (conform, "conform_person"), (conform, "conform_product"),
    (trees, "rekey_document_tree"), (trees, "rekey_employee_tree"), (trees, "employee_ancestor_pairs"),
    (trees, "remap_productdocument"), (trees, "assign_personphone_keys"),
    (interchange, "export_person"), (interchange, "load_document"),
    (blobs, "document_blob_manifest"),
    (views, "individual_customer_view"),
]


@pytest.fixture(scope="module")
def odd():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.fixture(scope="module")
def odd_duck(odd):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(odd, name + '.parquet')}')")
    return con


@pytest.mark.parametrize("module,name", JOBS, ids=[n for _, n in JOBS])
def test_odd_rows_match_sql(spark, odd, odd_duck, module, name):
    same_rows(getattr(module, name)(spark, odd), odd_duck, getattr(module, name.upper() + "_SQL"))
