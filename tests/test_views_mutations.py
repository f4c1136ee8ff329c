import datetime as dt

import pytest
from pyspark.sql import functions as F

from ferry.operators.mutate import DuplicateMatchError, merge_update, swap_column, update_where, upsert
from ferry.operators.views import individual_customer_view, store_contacts_view
from ferry.plans import mutations, views
from ferry.plans.catalog import read_source
from tests.conftest import same_rows


def test_individual_customers_match_sql(spark, root, duck):
    same_rows(views.individual_customer_view(spark, root), duck, views.INDIVIDUAL_CUSTOMER_VIEW_SQL)


def small_contacts(spark):
    # Invented people and codes for the join test.
    person = spark.createDataFrame([(1, None, "Ann", None, "Lee", None, 0, "<x/>"), (2, "Mr.", "Bo", "J", "Ng", None, 1, None)],
                                   "businessentityid bigint, title string, firstname string, middlename string, "
                                   "lastname string, suffix string, emailpromotion int, demographics string")
    refcode = spark.createDataFrame([
        ("stateprovince", 10, "WA", "Wash", None, "US"), ("countryregion", None, "US", "States", None, None),
        ("addresstype", 2, None, "Home", None, None), ("phonenumbertype", 1, None, "Cell", None, None),
        ("contacttype", 5, None, "Owner", None, None)],
        "codeset string, codeid bigint, code string, name string, parentid bigint, parentcode string")
    bea = spark.createDataFrame([(1, 100, 2), (1, 101, 2), (2, 100, 2)], "businessentityid bigint, addressid bigint, addresstypeid bigint")
    address = spark.createDataFrame([(100, "1 Main", None, "Town", 10, "9"), (101, "2 Side", None, "Town", 10, "9")],
                                    "addressid bigint, addressline1 string, addressline2 string, city string, "
                                    "stateprovinceid bigint, postalcode string")
    customer = spark.createDataFrame([(1, None), (2, 7)], "personid bigint, storeid bigint")
    email = spark.createDataFrame([(1, "a@x"), (1, "b@x")], "businessentityid bigint, emailaddress string")
    phone = spark.createDataFrame([(1, "555", 1), (1, "556", 9)], "businessentityid bigint, phonenumber string, phonenumbertypeid bigint")
    return person, refcode, bea, address, customer, email, phone


def test_view_fans_out_without_deduplication(spark):
    person, refcode, bea, address, customer, email, phone = small_contacts(spark)
    rows = individual_customer_view(person, bea, address, customer, email, phone, refcode).collect()
    assert len(rows) == 8 and {r.businessentityid for r in rows} == {1}
    assert {r.phonenumbertype for r in rows} == {"Cell", None}


def test_store_contacts_keep_people_without_contacts(spark):
    person, refcode, _, _, _, email, phone = small_contacts(spark)
    store = spark.createDataFrame([(7, "Shop")], "businessentityid bigint, name string")
    contact = spark.createDataFrame([(7, 2, 5)], "businessentityid bigint, personid bigint, contacttypeid bigint")
    rows = store_contacts_view(store, contact, person, email, phone, refcode).collect()
    assert [(r.name, r.contacttype, r.firstname, r.emailaddress, r.phonenumber) for r in rows] == [
        ("Shop", "Owner", "Bo", None, None)]


def test_update_swap_merge_upsert(spark):
    df = spark.createDataFrame([(1, "/", 5), (2, "/1/", 6)], "k bigint, node string, lvl smallint")
    fixed = update_where(df, F.col("k") == 1, {"lvl": F.lit(0)})
    assert [r.lvl for r in fixed.orderBy("k").collect()] == [0, 6]
    swapped = swap_column(df.withColumn("path", F.lit("p")), "node", "path")
    assert swapped.columns == ["k", "node", "lvl"] and swapped.first().node == "p"
    src = spark.createDataFrame([(2, 9), (3, 1)], "k bigint, v smallint")
    merged = merge_update(df, src, ["k"], {"lvl": "v"})
    assert sorted((r.k, r.lvl) for r in merged.collect()) == [(1, 5), (2, 9)]
    with pytest.raises(DuplicateMatchError):
        merge_update(df, src.unionByName(src), ["k"], {"lvl": "v"})
    up = upsert(df, spark.createDataFrame([(2, "/x/", 1), (3, "/y/", 1)], df.schema), ["k"])
    assert sorted((r.k, r.node) for r in up.collect()) == [(1, "/"), (2, "/x/"), (3, "/y/")]


def test_soft_delete_and_index_match_sql(spark, root, duck):
    same_rows(mutations.soft_delete_employees(spark, root), duck, mutations.SOFT_DELETE_EMPLOYEES_SQL)
    index = mutations.person_name_index(spark, root)
    got = [tuple(r) for r in index.collect()]
    assert got == [tuple(r) for r in duck.execute(mutations.PERSON_NAME_INDEX_SQL).fetchall()]


def test_guard_refuses_deletes(spark, root):
    employee = read_source(spark, root, "employee")
    proposal = employee.where(F.col("businessentityid") != 2)
    assert [r.businessentityid for r in mutations.guard_employee_deletes(spark, employee, proposal).collect()] == [2]
    assert mutations.guard_employee_deletes(spark, employee, employee).count() == 0


def test_merge_rejects_duplicate_changes(spark, root):
    person = read_source(spark, root, "person")
    late = person.where(F.col("businessentityid") == 3)
    with pytest.raises(DuplicateMatchError):
        mutations.merge_late_changes(spark, person, late.unionByName(late))
    merged = mutations.merge_late_changes(spark, person.where(F.col("businessentityid") != 3),
                                          late.withColumn("modifieddate", F.lit(dt.datetime(2025, 1, 1)).cast("timestamp_ntz")))
    assert merged.count() == person.count()
