import pytest

from ferry.__main__ import find_job
from ferry.plans import bom


def test_jobs_are_found_by_name():
    assert find_job("bill_of_materials") is bom.bill_of_materials
    with pytest.raises(SystemExit):
        find_job("no_such_job")


def test_job_list_names_the_main_jobs():
    from ferry.__main__ import list_jobs
    names = {name for name, _ in list_jobs()}
    assert {"bill_of_materials", "audit_summary", "migrate_database", "rekey_document_tree"} <= names
    assert "jdbc_reader" not in names
