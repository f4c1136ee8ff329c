"""The three contact views: salespeople, individual customers and store contacts.

Each is a chain of inner joins (the required parts) followed by left joins (e-mail and phone,
which may be missing). Nothing is deduplicated: two addresses, two e-mails and two phones give
eight rows. Spark broadcasts the code lists by their measured size; the large tables join by shuffle,
with adaptive skew handling for hot keys such as a shared head-office address.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferry.operators.lookups import code_lookup

PERSON_NAME = ["title", "firstname", "middlename", "lastname", "suffix"]


def _phone_lookup(refcode: DataFrame) -> DataFrame:
    return code_lookup(refcode, "phonenumbertype", "codeid", {"name": "phonenumbertype"})


def _address_parts(refcode: DataFrame) -> tuple[DataFrame, DataFrame]:
    province = refcode.where(F.col("codeset") == "stateprovince").select(
        F.col("codeid").alias("stateprovinceid"), F.col("name").alias("province_name"),
        F.col("parentcode").alias("countrycode"))
    country = refcode.where(F.col("codeset") == "countryregion").select(
        F.col("code").alias("countrycode"), F.col("name").alias("country_name"))
    return province, country


def with_contacts(df: DataFrame, person_key: str, email: DataFrame, phone: DataFrame, refcode: DataFrame) -> DataFrame:
    """Left-join every e-mail and phone of the person, and the phone's type name."""
    emails = email.select(F.col("businessentityid").alias(person_key), "emailaddress")
    phones = phone.select(F.col("businessentityid").alias(person_key), "phonenumber",
                          F.col("phonenumbertypeid").alias("_phonenumbertype_key"))
    out = df.join(emails, person_key, "left").join(phones, person_key, "left")
    return out.join(_phone_lookup(refcode), "_phonenumbertype_key", "left").drop("_phonenumbertype_key")


def individual_customer_view(person: DataFrame, businessentityaddress: DataFrame, address: DataFrame,
                             salescustomer: DataFrame, emailaddress: DataFrame, personphone: DataFrame,
                             refcode: DataFrame) -> DataFrame:
    """Individual customers (accounts without a store) with each address, its type, province and
    country, and optional e-mail and phone."""
    province, country = _address_parts(refcode)
    addr_type = code_lookup(refcode, "addresstype", "codeid", {"name": "addresstype"})
    accounts = salescustomer.where(F.col("storeid").isNull()).select(F.col("personid").alias("businessentityid"))
    links = businessentityaddress.select("businessentityid", "addressid",
                                         F.col("addresstypeid").alias("_addresstype_key"))
    addr = address.select("addressid", "addressline1", "addressline2", "city", "stateprovinceid", "postalcode")
    core = (person.select("businessentityid", *PERSON_NAME, "emailpromotion", "demographics")
            .join(accounts, "businessentityid")
            .join(links, "businessentityid")
            .join(addr, "addressid")
            .join(province, "stateprovinceid")
            .join(country, "countrycode")
            .join(addr_type, "_addresstype_key"))
    full = with_contacts(core, "businessentityid", emailaddress, personphone, refcode)
    return full.select(
        "businessentityid", *PERSON_NAME, "phonenumber", "phonenumbertype", "emailaddress", "emailpromotion",
        "addresstype", "addressline1", "addressline2", "city", F.col("province_name").alias("stateprovincename"),
        "postalcode", F.col("country_name").alias("countryregionname"), "demographics")


def sales_person_view(salesperson: DataFrame, employee: DataFrame, person: DataFrame,
                      businessentityaddress: DataFrame, address: DataFrame, emailaddress: DataFrame,
                      personphone: DataFrame, refcode: DataFrame) -> DataFrame:
    """Salespeople with job title, address, province, country, territory and sales figures, and
    optional e-mail and phone."""
    province, country = _address_parts(refcode)
    territory = refcode.where(F.col("codeset") == "salesterritory").select(
        F.col("codeid").alias("territoryid"), F.col("name").alias("territory"),
        F.col("Group").alias("territorygroup"))
    core = (salesperson.select("businessentityid", "territoryid", "salesquota", "salesytd", "saleslastyear")
            .join(employee.select("businessentityid", "jobtitle"), "businessentityid")
            .join(person.select("businessentityid", *PERSON_NAME, "emailpromotion"), "businessentityid")
            .join(businessentityaddress.select("businessentityid", "addressid"), "businessentityid")
            .join(address.select("addressid", "addressline1", "addressline2", "city", "stateprovinceid",
                                 "postalcode"), "addressid")
            .join(province, "stateprovinceid")
            .join(country, "countrycode")
            .join(territory, "territoryid", "left"))
    full = with_contacts(core, "businessentityid", emailaddress, personphone, refcode)
    return full.select(
        "businessentityid", *PERSON_NAME, "jobtitle", "phonenumber", "phonenumbertype", "emailaddress",
        "emailpromotion", "addressline1", "addressline2", "city", F.col("province_name").alias("province"),
        "postalcode", F.col("country_name").alias("countryregion"), "territory", "territorygroup",
        "salesquota", "salesytd", "saleslastyear")


def store_contacts_view(store: DataFrame, contact: DataFrame, person: DataFrame, emailaddress: DataFrame,
                        personphone: DataFrame, refcode: DataFrame) -> DataFrame:
    """Store contacts: store name, contact type, person name, and optional phone and e-mail.

    ``store`` has ``businessentityid, name``; ``contact`` links a store (``businessentityid``) to a
    person (``personid``) with a ``contacttypeid``.
    """
    ctype = code_lookup(refcode, "contacttype", "codeid", {"name": "contacttype"})
    core = (store.select("businessentityid", "name")
            .join(contact.select("businessentityid", "personid", F.col("contacttypeid").alias("_contacttype_key")),
                  "businessentityid")
            .join(ctype, "_contacttype_key")
            .join(person.select(F.col("businessentityid").alias("personid"), *PERSON_NAME, "emailpromotion"),
                  "personid"))
    full = with_contacts(core, "personid", emailaddress, personphone, refcode)
    return full.select("businessentityid", "name", "contacttype", *PERSON_NAME, "phonenumber", "phonenumbertype",
                       "emailaddress", "emailpromotion")
