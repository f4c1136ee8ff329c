"""The salespeople view on small tables made up for the tests."""

from decimal import Decimal

import pytest

from ferry.operators.views import sales_person_view


@pytest.fixture(scope="module")
def tables(spark):
    def table(ddl, *rows):
        return spark.createDataFrame(list(rows), ddl)
    money = "salesquota decimal(19,4), salesytd decimal(19,4), saleslastyear decimal(19,4)"
    return {
        "salesperson": table(f"businessentityid bigint, territoryid bigint, {money}",
                             (1, 7, None, Decimal("10.5000"), Decimal("-3.0000")), (2, None, Decimal("5.0000"), Decimal(0), Decimal(0)),
                             (3, 99, None, Decimal(1), Decimal(1)), (4, 7, None, Decimal(1), Decimal(1)), (5, 7, None, Decimal(1), Decimal(1))),
        # 4 is no employee; 5 has no address.
        "employee": table("businessentityid bigint, jobtitle string", (1, "Lead"), (2, "Seller"), (3, "Seller"), (5, "Seller")),
        "person": table("businessentityid bigint, title string, firstname string, middlename string, lastname string, suffix string, emailpromotion int",
                        *[(i, None, f"F{i}", None, f"L{i}", None, i % 3) for i in range(1, 6)]),
        "businessentityaddress": table("businessentityid bigint, addressid bigint", (1, 10), (1, 11), (2, 10), (3, 10), (3, 12), (4, 10)),
        # The province of 12 is unknown.
        "address": table("addressid bigint, addressline1 string, addressline2 string, city string, stateprovinceid bigint, postalcode string",
                         (10, "Main St", None, "Ulm", 100, "1"), (11, "Side St", "b", "Ulm", 100, "2"), (12, "Far St", None, "Ulm", 999, "3")),
        "emailaddress": table("businessentityid bigint, emailaddress string", (1, "a@x"), (1, None), (3, "c@x")),
        "personphone": table("businessentityid bigint, phonenumber string, phonenumbertypeid bigint", (1, "11", 1), (3, "33", 9)),
        "refcode": table("codeset string, codeid bigint, code string, name string, parentcode string, `Group` string",
                         ("stateprovince", 100, "BW", "Baden", "DE", None), ("countryregion", None, "DE", "Germany", None, None),
                         ("salesterritory", 7, None, "South", "DE", "Europe"), ("phonenumbertype", 1, None, "Cell", None, None),
                         ("addresstype", 7, None, "Home", None, None)),
    }


def test_every_combination_is_a_row_and_optional_parts_may_lack(tables):
    rows = sales_person_view(*tables.values()).collect()
    got = sorted(((r.businessentityid, r.jobtitle, r.addressline1, r.emailaddress, r.phonenumber, r.phonenumbertype, r.territory, r.territorygroup)
                  for r in rows), key=repr)
    assert got == sorted([
        *[(1, "Lead", street, mail, "11", "Cell", "South", "Europe") for street in ("Main St", "Side St") for mail in ("a@x", None)],
        (2, "Seller", "Main St", None, None, None, None, None),
        (3, "Seller", "Main St", "c@x", "33", None, None, None)], key=repr)
    assert {(r.city, r.province, r.countryregion) for r in rows} == {("Ulm", "Baden", "Germany")}
    first = next(r for r in rows if r.businessentityid == 1)
    assert (first.salesquota, first.salesytd, first.saleslastyear) == (None, Decimal("10.5"), Decimal("-3"))


def test_repeated_rows_multiply(tables):
    twice = {**tables, "emailaddress": tables["emailaddress"].union(tables["emailaddress"])}
    assert sales_person_view(*twice.values()).where("businessentityid = 1").count() == 8
