import datetime as dt
from dataclasses import replace
from decimal import Decimal

import pytest

from ferry.operators.conform import apply_defaults, conform_names, conform_types, name_map
from ferry.plans import conform
from ferry.plans.catalog import TABLES
from ferry.spec import ColumnSpec, TableSpec
from tests.conftest import same_rows


@pytest.mark.parametrize("name", ["conform_names", "conform_document", "conform_employee", "conform_product",
                                  "conform_person"])
def test_conform_matches_sql(spark, root, duck, name):
    same_rows(getattr(conform, name)(spark, root), duck, getattr(conform, name.upper() + "_SQL"))


def test_renames_then_lower_case():
    assert name_map(["Database Version", "Group", "Primary", "ModifiedDate"]) == {
        "Database Version": "database_version", "Group": "grouping", "Primary": "isprimary",
        "ModifiedDate": "modifieddate"}


def test_colliding_names_fail(spark):
    df = spark.createDataFrame([(1, 2)], "`Name` int, `NAME` int")
    with pytest.raises(ValueError):
        conform_names(df)


def test_types_round_money_pad_codes_and_fix_instants(spark):
    spec = TableSpec("s", "t", (
        ColumnSpec("price", "decimal(19,4)", "money"),
        ColumnSpec("code", "string", "nchar(3)"),
        ColumnSpec("guid", "string", "uniqueidentifier"),
        ColumnSpec("at", "timestamp_ntz", "datetime"),
    ))
    df = spark.createDataFrame([
        (Decimal("1.0050"), "a", "ABC-DEF", dt.datetime(2016, 3, 4, 2, 58, 43, 642000)),
        (Decimal("-1.0050"), "abcd", None, None),
        (Decimal("-0.2150"), "", "x", None),
    ], "price decimal(19,4), code string, guid string, at timestamp_ntz")
    rows = conform_types(df, spec).collect()
    assert [r.price for r in rows] == [Decimal("1.01"), Decimal("-1.01"), Decimal("-0.22")]
    assert [r.code for r in rows] == ["a  ", "abcd", "   "]
    assert rows[0].guid == "abc-def" and rows[1].guid is None
    epoch = dt.datetime(2016, 3, 4, 2, 58, 43, 642000, tzinfo=dt.timezone.utc).timestamp()
    assert rows[0].at.timestamp() == pytest.approx(epoch)


def test_defaults_fill_only_omitted_columns(spark):
    df = spark.createDataFrame([(1, None), (2, 5)], "businessentityid bigint, vacationhours smallint")
    named = ("businessentityid", "vacationhours", "salariedflag", "currentflag")
    spec = replace(TABLES["employee"], columns=tuple(c for c in TABLES["employee"].columns if c.name in named))
    out = apply_defaults(df, spec).collect()
    assert all(r.salariedflag is True and r.currentflag is True for r in out)
    assert out[0].vacationhours is None
