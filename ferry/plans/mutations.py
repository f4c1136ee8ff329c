"""Changes to loaded tables: soft deletes, delete-guarded writes, late-change upserts and the person
name index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.operators.constraints import guard_deletes
from ferry.operators.layout import key_order, write_sorted_projection
from ferry.operators.mutate import soft_delete, upsert
from ferry.plans.catalog import read_source
from ferry.sources.target import TargetDatabase

DELETE_REFUSAL = "Employees cannot be deleted. They can only be marked as not current."
HIRED_BEFORE = "2000-01-01"


class DeleteRefused(RuntimeError):
    """A new version of a table would remove rows; it was not written."""

    def __init__(self, message: str, deleted: DataFrame, count: int):
        super().__init__(message)
        self.deleted = deleted
        self.count = count


def write_without_deletes(target: TargetDatabase, table: str, proposed: DataFrame, keys: list[str],
                          message: str = DELETE_REFUSAL) -> DataFrame:
    """Replace ``table`` with ``proposed`` unless that removes a key; updates and inserts are allowed.

    Raises ``DeleteRefused`` (carrying the keys that would be deleted) before anything is written, so
    the current table stays unchanged.
    """
    current = target.read(table)
    deleted = guard_deletes(current, proposed, keys)
    n = deleted.count()
    if n:
        raise DeleteRefused(message, deleted, n)
    return target.replace(table, proposed)


def guard_employee_deletes(spark: SparkSession, current: DataFrame, proposed: DataFrame) -> DataFrame:
    """Try to replace the employee table with ``proposed``; report the keys a write would delete.

    The write is refused when any employee would disappear; the returned keys say who.
    """
    target = TargetDatabase.fresh(spark, "guard_employee_deletes")
    target.write("employee", current)
    try:
        write_without_deletes(target, "employee", proposed, ["businessentityid"])
    except DeleteRefused as refused:
        return refused.deleted
    return spark.createDataFrame([], "businessentityid bigint")


def soft_delete_employees(spark: SparkSession, root: str, hired_before: str = HIRED_BEFORE) -> DataFrame:
    """Carry out requested deletions (everyone hired before the given day) by marking the rows as
    not current, and write the updated employee table."""
    employee = read_source(spark, root, "employee")
    updated = soft_delete(employee, F.col("hiredate") < F.lit(hired_before).cast("date"))
    target = TargetDatabase.fresh(spark, "soft_delete_employees")
    target.write("employee", employee)
    stored = write_without_deletes(target, "employee", updated, ["businessentityid"])
    return stored.select("businessentityid", "hiredate", "currentflag")


def merge_late_changes(spark: SparkSession, loaded: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert change rows into an already loaded person table by businessentityid and write it.

    Two changes for one key fail the job before anything is written.
    """
    target = TargetDatabase.fresh(spark, "merge_late_changes")
    target.write("person", loaded)
    merged = upsert(target.read("person"), changes, ["businessentityid"])
    stored = target.replace("person", merged)
    return stored.select("businessentityid", "lastname", "modifieddate")


def person_name_index(spark: SparkSession, root: str) -> DataFrame:
    """The person name index: names and keys stored range-partitioned and sorted by lastname,
    firstname, middlename, key (code-point order, NULLs last), so a name-range read skips files."""
    keys = ["lastname", "firstname", "middlename", "businessentityid"]
    target = TargetDatabase.fresh(spark, "person_name_index")
    stored = write_sorted_projection(read_source(spark, root, "person"), keys, target, "person_name_index", include=[])
    return stored.orderBy(*key_order(keys))


def current_component_index(spark: SparkSession, root: str) -> DataFrame:
    """Current bill-of-materials rows by component, newest first, with assembly and quantity.

    Stored as sorted files of disjoint key ranges, so a read of one component skips the others' files.
    """
    keys = ["componentid", "startdate desc"]
    target = TargetDatabase.fresh(spark, "current_component_index")
    stored = write_sorted_projection(read_source(spark, root, "billofmaterials"), keys, target, "current_component_index",
                                     include=["productassemblyid", "perassemblyqty"], where=F.col("enddate").isNull())
    return stored.orderBy(*key_order(keys))


# Rows of the bill of materials that are still valid.
CURRENT_COMPONENT_INDEX_SQL = """
SELECT componentid, startdate, productassemblyid, perassemblyqty FROM billofmaterials WHERE enddate IS NULL
"""


# Soft-deleted employees.
SOFT_DELETE_EMPLOYEES_SQL = """
SELECT businessentityid, hiredate,
       CASE WHEN hiredate < DATE '2000-01-01' THEN false ELSE currentflag END AS currentflag
FROM employee
"""

# Name index content in index order.
PERSON_NAME_INDEX_SQL = """
SELECT lastname, firstname, middlename, businessentityid FROM person
ORDER BY lastname NULLS LAST, firstname NULLS LAST, middlename NULLS LAST, businessentityid NULLS LAST
"""
