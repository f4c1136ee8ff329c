import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from ferry.operators import constraints as C
from ferry.plans import audits
from tests.conftest import same_rows


@pytest.mark.parametrize("name", [
    "audit_not_null", "audit_type_fit", "audit_primary_keys", "audit_unique", "audit_product_checks",
    "audit_people_checks", "audit_relative_dates", "audit_pattern", "audit_foreign_keys", "audit_summary",
    "orphan_references",
])
def test_audits_match_naive_sql(spark, root, duck, name):
    same_rows(getattr(audits, name)(spark, root), duck, getattr(audits, name.upper() + "_SQL"))


def test_type_fit_ignores_trailing_spaces_only(spark):
    df = spark.createDataFrame([("abc",), ("abcd",), (None,), ("abc   ",), (" abc",)], "v string")
    got = C.check_type_fit(df, {"v": 3}).first()
    assert got["violations"] == 2 and got["declared_length"] == 3


def test_primary_key_counts_duplicates_and_nulls(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (1, "a"), (2, "b"), (None, "c"), (3, None)], "k int, j string")
    got = C.check_primary_key(df, ["k", "j"]).first()
    assert (got["duplicate_keys"], got["excess_rows"], got["null_key_rows"]) == (1, 2, 2)


def test_unique_treats_nulls_as_distinct_and_honours_filter(spark):
    df = spark.createDataFrame([(None, True), (None, True), ("x", False), ("x", False), ("y", True), ("y", True)],
                               "v string, active boolean")
    got = C.check_unique(df, ["v"], F.col("active")).first()
    assert (got["duplicate_groups"], got["rows_in_groups"]) == (1, 2)


def test_check_rule_null_result_passes(spark):
    df = spark.createDataFrame([(0,), (None,), (-1,)], "amount int")
    got = C.check_predicates(df, [("amount_nonnegative", F.col("amount") >= 0)]).first()
    assert got["violations"] == 1


def test_pattern_is_anchored_to_the_whole_value(spark):
    # Made-up code values, including a letter followed by a line break.
    values = ["a", "Z", None, "ab", "1", "", "a\n", " ", "é"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, code string")
    bad = {r["value"] for r in C.check_pattern(df, "id", ["code"], "[A-Za-z]").collect()}
    assert bad == {"ab", "1", "", "a\n", " ", "é"}


def test_relative_date_rule_clamps_month_end(spark):
    df = spark.createDataFrame([(1, dt.date(2006, 2, 28)), (2, dt.date(2006, 3, 1)), (3, None)], "id int, born date")
    rules = [("adult", "born", F.lit("1900-01-01").cast("date"), audits.relative_day(dt.date(2024, 2, 29), years=-18))]
    got = {r["id"] for r in C.check_relative_dates(df, "id", rules).collect()}
    assert got == {2}


def test_orphans_count_repeated_children(spark):
    child = spark.createDataFrame([(1,), (1,), (2,), (None,), (9,), (9,), (9,)], "ref int")
    parent = spark.createDataFrame([(1,), (2,), (2,)], "id int")
    assert C.count_orphans_by_parent([("r", child, "ref", None)], parent, "id").first()["orphan_rows"] == 3


def test_guard_deletes_reports_missing_keys(spark):
    cur = spark.createDataFrame([(1,), (2,), (3,)], "k int")
    new = spark.createDataFrame([(1,), (3,), (4,)], "k int")
    assert [r["k"] for r in C.guard_deletes(cur, new, ["k"]).collect()] == [2]


def test_own_rules_of_a_table_come_from_one_scan(spark, root):
    from ferry.plans.catalog import FOREIGN_KEYS, TABLE_NAMES, read_sources
    plan = audits.audit_counts(read_sources(spark, root, None))._jdf.queryExecution().optimizedPlan().toString()
    parents = {(parent, column) for _, _, parent, column, _ in FOREIGN_KEYS}
    assert len(re.findall(r"\bRelation \[", plan)) == len(TABLE_NAMES) + len(FOREIGN_KEYS) + len(parents)


def test_rules_of_many_tables_are_counted_together(spark, monkeypatch):
    monkeypatch.setattr(C, "RULES_PER_MASK", 2)
    one = spark.createDataFrame([(1, "a"), (1, "b"), (1, "b"), (None, "b"), (2, None), (3, None)], "id int, code string")
    two = spark.createDataFrame([], "id int")
    rules = [(("null id",), F.col("id").isNull()), (("a code",), F.col("code") == "a"), (("no code",), F.col("code").isNull()),
             (("never",), F.col("id") > 9)]
    keys = [C.KeyRule(("id",), ("id",), keep_first=True), C.KeyRule(("code",), ("code",)), C.KeyRule(("both",), ("id", "code")),
            C.KeyRule(("code of 1",), ("code",), F.col("id") == 1)]
    got = C.count_violations({"one": (one, rules, keys), "two": (two, rules[:1], keys[:1])}, ("rule",))
    assert {(r.table_name, r.rule): r.violations for r in got.collect()} == {
        ("one", "null id"): 1, ("one", "a code"): 1, ("one", "no code"): 2, ("one", "never"): 0, ("one", "id"): 2, ("one", "code"): 3,
        ("one", "both"): 2, ("one", "code of 1"): 2, ("two", "null id"): 0, ("two", "id"): 0}


def test_cast_fit_counts_values_the_target_cannot_hold(spark):
    from decimal import Decimal
    df = spark.createDataFrame([(Decimal("12.3456"), "12"), (Decimal("123456789012345678.0000"), "x1"), (None, None)],
                               "money decimal(38,4), code string")
    got = {r.column_name: (r.target_type, r.violations) for r in
           C.check_cast_fit(df, {"money": "decimal(18,2)", "code": "int"}).collect()}
    assert got == {"money": ("decimal(18,2)", 1), "code": ("int", 1)}
