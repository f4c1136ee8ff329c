"""Contact views over the sample database."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ferry.operators import views
from ferry.plans.catalog import read_sources, table_path


def individual_customer_view(spark: SparkSession, root: str) -> DataFrame:
    """Individual customers with name, address, province, country, e-mail and phone; not deduplicated."""
    t = read_sources(spark, root, ["person", "businessentityaddress", "address", "salescustomer",
                                   "emailaddress", "personphone", "refcode"])
    return views.individual_customer_view(t["person"], t["businessentityaddress"], t["address"],
                                          t["salescustomer"], t["emailaddress"], t["personphone"], t["refcode"])


# Contact rows of individual customers, all combinations kept.
INDIVIDUAL_CUSTOMER_VIEW_SQL = """
SELECT p.businessentityid, p.title, p.firstname, p.middlename, p.lastname, p.suffix,
       ph.phonenumber, pt.name AS phonenumbertype, e.emailaddress, p.emailpromotion,
       t.name AS addresstype, a.addressline1, a.addressline2, a.city, s.name AS stateprovincename,
       a.postalcode, r.name AS countryregionname, p.demographics
FROM person p
JOIN businessentityaddress b ON b.businessentityid = p.businessentityid
JOIN address a ON a.addressid = b.addressid
JOIN refcode s ON s.codeset = 'stateprovince' AND s.codeid = a.stateprovinceid
JOIN refcode r ON r.codeset = 'countryregion' AND r.code = s.parentcode
JOIN refcode t ON t.codeset = 'addresstype' AND t.codeid = b.addresstypeid
JOIN salescustomer c ON c.personid = p.businessentityid
LEFT JOIN emailaddress e ON e.businessentityid = p.businessentityid
LEFT JOIN personphone ph ON ph.businessentityid = p.businessentityid
LEFT JOIN refcode pt ON pt.codeset = 'phonenumbertype' AND pt.codeid = ph.phonenumbertypeid
WHERE c.storeid IS NULL
"""


def sales_person_view(spark: SparkSession, root: str) -> DataFrame:
    """Salespeople and their sales figures with name, job title, phone, e-mail, address and territory; not deduplicated."""
    t = read_sources(spark, root, ["employee", "person", "businessentityaddress", "address", "emailaddress",
                                   "personphone", "refcode"])
    salesperson = spark.read.parquet(table_path(root, "salesperson"))
    return views.sales_person_view(salesperson, t["employee"], t["person"], t["businessentityaddress"],
                                   t["address"], t["emailaddress"], t["personphone"], t["refcode"])


def store_contacts_view(spark: SparkSession, root: str) -> DataFrame:
    """Store contacts with store name, contact type, person name, phone and e-mail; not deduplicated."""
    t = read_sources(spark, root, ["person", "emailaddress", "personphone", "refcode"])
    store, contact = (spark.read.parquet(table_path(root, n)) for n in ("store", "businessentitycontact"))
    return views.store_contacts_view(store, contact, t["person"], t["emailaddress"], t["personphone"], t["refcode"])
