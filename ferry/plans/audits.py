"""Audits of the sample database before migration: nulls, lengths, keys, unique indexes, CHECK rules,
dates, code patterns and foreign keys, plus one summary of them all."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.operators import constraints as C
from ferry.plans.catalog import AS_OF_DAY, FOREIGN_KEYS, TABLE_NAMES, TABLES, read_source, read_sources, table_path
from ferry.sources.target import TargetDatabase

# Whole-value pattern of one-letter employee codes.
CODE_PATTERN = "[A-Za-z]"
CODE_COLUMNS = ("gender", "maritalstatus")

PRODUCT_RULE_TABLES = ("product", "billofmaterials")
PEOPLE_RULE_TABLES = ("employee", "person", "techdoc")


def _lengths(table: str) -> dict[str, int]:
    return {c.name: c.length for c in TABLES[table].columns if c.length is not None}


def relative_day(as_of, years: int = 0, months: int = 0, days: int = 0) -> Column:
    """``as_of`` shifted by calendar years, months and days; month ends clamp (Feb 29 minus a year is Feb 28)."""
    return F.date_add(F.add_months(F.lit(as_of), years * 12 + months), days)


def date_rules(as_of=AS_OF_DAY) -> list[tuple[str, str, Column, Column]]:
    """Employee date rules measured from ``as_of``: adults born after 1930, hired from mid-1996 to tomorrow."""
    return [
        ("employee_birthdate", "birthdate", F.lit("1930-01-01").cast("date"), relative_day(as_of, years=-18)),
        ("employee_hiredate", "hiredate", F.lit("1996-07-01").cast("date"), relative_day(as_of, days=1)),
    ]


def audit_not_null(spark: SparkSession, root: str) -> DataFrame:
    """NULL count of every required column, per table and column, zero included."""
    parts = [C.check_not_null(read_source(spark, root, t), TABLES[t].required_columns())
             .select(F.lit(t).alias("table_name"), "column_name", "null_rows") for t in TABLE_NAMES]
    return reduce(DataFrame.unionByName, parts)


def audit_type_fit(spark: SparkSession, root: str) -> DataFrame:
    """Text values longer than their declared length (trailing spaces not counted), per column."""
    parts = [C.check_type_fit(read_source(spark, root, t), _lengths(t))
             .select(F.lit(t).alias("table_name"), "column_name", "declared_length", "violations")
             for t in TABLE_NAMES if _lengths(t)]
    return reduce(DataFrame.unionByName, parts)


MONEY = "decimal(18,2)"
# Types that the target gives to columns stored as text or as wider numbers.
TARGET_TYPES = {
    "pricestaging": {"productid": "bigint", "startdate": "date", "minimumqty": "smallint", "listprice": MONEY},
    "product": {"standardcost": MONEY, "listprice": MONEY},
    "salesperson": {"salesquota": MONEY, "salesytd": MONEY, "saleslastyear": MONEY},
    **dict.fromkeys(["techdoc", "employee", "person", "address", "businessentityaddress", "emailaddress", "salescustomer",
                     "store", "businessentitycontact"], {}),
}


def audit_cast_fit(spark: SparkSession, root: str) -> DataFrame:
    """Values that their target type cannot hold, per table and column, before a load rejects them."""
    parts = [C.check_cast_fit(spark.read.parquet(table_path(root, t)), types | {"rowguid": "uuid"})
             .select(F.lit(t).alias("table_name"), "column_name", "target_type", F.col("violations").alias("unfit_values"))
             for t, types in TARGET_TYPES.items()]
    return reduce(DataFrame.unionByName, parts)


# Values that don't fit, one branch per column.
_FITS = {
    "uuid": "regexp_full_match(v, '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}')",
    "date": "regexp_full_match(v, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_cast(v AS date) IS NOT NULL",
    MONEY: "regexp_full_match(v, '[+-]?[0-9]+([.][0-9]+)?') AND try_cast(v AS decimal(18,2)) IS NOT NULL",
    "bigint": "regexp_full_match(v, '[+-]?[0-9]+') AND try_cast(v AS bigint) IS NOT NULL",
    "smallint": "regexp_full_match(v, '[+-]?[0-9]+') AND try_cast(v AS smallint) IS NOT NULL",
}
AUDIT_CAST_FIT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, '{kind}' AS target_type, count(*) FILTER (WHERE NOT ({_FITS[kind]})) "
    f"AS unfit_values FROM (SELECT trim({c}::varchar) AS v FROM {t}) WHERE v IS NOT NULL"
    for t, types in TARGET_TYPES.items() for c, kind in (types | {"rowguid": "uuid"}).items())


def audit_primary_keys(spark: SparkSession, root: str) -> DataFrame:
    """Duplicate and NULL primary keys of every keyed table."""
    parts = [C.check_primary_key(read_source(spark, root, t), TABLES[t].primary_key)
             .select(F.lit(t).alias("table_name"), "*") for t in TABLE_NAMES if TABLES[t].primary_key]
    return reduce(DataFrame.unionByName, parts)


def _unique_rules():
    for table in TABLE_NAMES:
        for rule in TABLES[table].uniques:
            yield table, rule


def audit_unique(spark: SparkSession, root: str) -> DataFrame:
    """Duplicates each unique or filtered-unique index of the target would reject."""
    parts = [C.check_unique(read_source(spark, root, t), rule.columns, rule.filter())
             .select(F.lit(rule.name).alias("rule_name"), "*") for t, rule in _unique_rules()]
    return reduce(DataFrame.unionByName, parts)


def _check_counts(spark: SparkSession, root: str, tables) -> DataFrame:
    parts = [C.check_predicates(read_source(spark, root, t), [(r.name, r.column()) for r in TABLES[t].checks])
             .select(F.lit(t).alias("table_name"), "rule_name", "violations") for t in tables]
    return reduce(DataFrame.unionByName, parts)


def audit_product_checks(spark: SparkSession, root: str) -> DataFrame:
    """Rows breaking each product and bill-of-materials CHECK rule."""
    return _check_counts(spark, root, PRODUCT_RULE_TABLES)


def audit_people_checks(spark: SparkSession, root: str) -> DataFrame:
    """Rows breaking each employee, person and document CHECK rule."""
    return _check_counts(spark, root, PEOPLE_RULE_TABLES)


def audit_relative_dates(spark: SparkSession, root: str, as_of=AS_OF_DAY) -> DataFrame:
    """Employees whose birth or hire date breaks a rule measured from ``as_of``."""
    return C.check_relative_dates(read_source(spark, root, "employee"), "businessentityid", date_rules(as_of))


def audit_pattern(spark: SparkSession, root: str) -> DataFrame:
    """Employee code values that are not exactly one Latin letter."""
    return C.check_pattern(read_source(spark, root, "employee"), "businessentityid", CODE_COLUMNS, CODE_PATTERN)


def foreign_key_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """``relation, child_table, orphan_rows`` for every relation, zero included; one anti join per
    parent table."""
    spark = next(iter(tables.values())).sparkSession
    found = reduce(DataFrame.unionByName, [C.count_orphans_by_parent(*args) for args in _by_parent(tables)])
    names = spark.createDataFrame([(f"{c}.{col}", c) for c, col, *_ in FOREIGN_KEYS],
                                  "relation string, child_table string")
    return names.join(found, "relation", "left").select(
        "relation", "child_table", F.coalesce("orphan_rows", F.lit(0)).cast("bigint").alias("orphan_rows"))


def _by_parent(tables: dict[str, DataFrame]):
    groups: dict[tuple[str, str], list] = {}
    for child, col, parent, pcol, codeset in FOREIGN_KEYS:
        groups.setdefault((parent, pcol), []).append((f"{child}.{col}", tables[child], col, codeset))
    for (parent, pcol), children in groups.items():
        grouped = any(codeset for *_, codeset in children)
        yield children, tables[parent], pcol, "codeset" if grouped else None


def orphan_references(spark: SparkSession, root: str) -> DataFrame:
    """Each reference value that finds no parent, per relation, with the number of child rows holding
    it, so broken links can be repaired before the target enforces them."""
    tables = read_sources(spark, root)
    return reduce(DataFrame.unionByName, [C.orphan_references_by_parent(*args) for args in _by_parent(tables)])


def audit_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    """Child rows whose reference finds no parent, for every relation without a foreign key."""
    return foreign_key_counts(read_sources(spark, root)).select("relation", "orphan_rows")


def row_rules(table: str, as_of=AS_OF_DAY) -> list[tuple[tuple[str, str], Column]]:
    """Every rule of one table that a single row decides, labelled (audit, rule_name)."""
    spec = TABLES[table]
    rules = [(("audit_not_null", c), F.col(c).isNull()) for c in spec.required_columns()]
    rules += [(("audit_type_fit", c), C.too_long(c, n)) for c, n in _lengths(table).items()]
    audit = ("audit_product_checks" if table in PRODUCT_RULE_TABLES else "audit_people_checks")
    rules += [((audit, r.name), C.violates(r.column())) for r in spec.checks]
    if table == "employee":
        rules += [(("audit_relative_dates", name), C.violates(F.col(col).between(low, high)))
                  for name, col, low, high in date_rules(as_of)]
        rules += [(("audit_pattern", c), C.pattern_violation(c, CODE_PATTERN)) for c in CODE_COLUMNS]
    return rules


def audit_counts(tables: dict[str, DataFrame], as_of=AS_OF_DAY) -> DataFrame:
    """All audits as ``audit, table_name, rule_name, violations``.

    All rules of a table's own rows and keys are counted in one pass over it, and one grouping serves all tables;
    foreign keys add a join for each parent.
    """
    rules = {}
    for t in TABLE_NAMES:
        spec, of_rows = TABLES[t], row_rules(t, as_of)
        keys = [C.KeyRule(("audit_unique", r.name), r.columns, r.filter()) for r in spec.uniques]
        if spec.primary_key:
            label = ("audit_primary_keys", "primary_key")
            of_rows.append((label, reduce(lambda a, b: a | b, [F.col(k).isNull() for k in spec.primary_key])))
            keys.append(C.KeyRule(label, spec.primary_key, keep_first=True))
        rules[t] = (tables[t], of_rows, keys)
    parts = [C.count_violations(rules, ("audit", "rule_name")).select("audit", "table_name", "rule_name", "violations")]
    parts.append(foreign_key_counts(tables).select(
        F.lit("audit_foreign_keys").alias("audit"), F.col("child_table").alias("table_name"),
        F.col("relation").alias("rule_name"), F.col("orphan_rows").alias("violations")))
    return reduce(DataFrame.unionByName, parts)


def acceptance(summary: DataFrame) -> DataFrame:
    """``table_name, violations, accepted``: a table is accepted only when no audit counts a violation."""
    return (summary.groupBy("table_name").agg(F.sum("violations").alias("violations"))
            .withColumn("accepted", F.col("violations") == 0))


def audit_summary(spark: SparkSession, root: str) -> DataFrame:
    """Every audit over all tables in one table of violations per table and rule.

    Writes the summary and a per-table acceptance table (tables with violations are not accepted) to
    a fresh target database and returns the stored summary.
    """
    target = TargetDatabase.fresh(spark, "audit_summary")
    # One row per rule: the size depends on the rule set, not on the data, so one file is enough.
    summary = target.write("audit_summary", audit_counts(read_sources(spark, root)).coalesce(1))
    target.write("table_acceptance", acceptance(summary).coalesce(1))
    return summary


def _q(name: str) -> str:
    return f'"{name}"'


def _not_null_sql() -> list[str]:
    return [f"SELECT 'audit_not_null' AS audit, '{t}' AS table_name, '{c}' AS rule_name, "
            f"count(*) FILTER (WHERE {_q(c)} IS NULL) AS violations FROM {t}"
            for t in TABLE_NAMES for c in TABLES[t].required_columns()]


def _type_fit_sql() -> list[str]:
    return [f"SELECT 'audit_type_fit' AS audit, '{t}' AS table_name, '{c}' AS rule_name, "
            f"count(*) FILTER (WHERE length(rtrim({_q(c)})) > {n}) AS violations, {n} AS declared_length FROM {t}"
            for t in TABLE_NAMES for c, n in _lengths(t).items()]


def _primary_key_sql() -> list[str]:
    out = []
    for t in TABLE_NAMES:
        keys = TABLES[t].primary_key
        if not keys:
            continue
        cols = ", ".join(_q(k) for k in keys)
        any_null = " OR ".join(f"{_q(k)} IS NULL" for k in keys)
        out.append(
            f"SELECT '{t}' AS table_name, count(*) FILTER (WHERE NOT ({any_null}) AND n > 1) AS duplicate_keys, "
            f"coalesce(sum(n - 1) FILTER (WHERE NOT ({any_null}) AND n > 1), 0) AS excess_rows, "
            f"coalesce(sum(n) FILTER (WHERE {any_null}), 0) AS null_key_rows "
            f"FROM (SELECT {cols}, count(*) AS n FROM {t} GROUP BY {cols})")
    return out


def _unique_sql() -> list[tuple[str, str]]:
    out = []
    for t, rule in _unique_rules():
        cols = ", ".join(_q(c) for c in rule.columns)
        conds = [f"{_q(c)} IS NOT NULL" for c in rule.columns] + ([f"({rule.where})"] if rule.where else [])
        out.append((t, f"SELECT '{rule.name}' AS rule_name, count(*) AS duplicate_groups, "
                       f"coalesce(sum(n), 0) AS rows_in_groups FROM (SELECT {cols}, count(*) AS n FROM {t} "
                       f"WHERE {' AND '.join(conds)} GROUP BY {cols} HAVING count(*) > 1)"))
    return out


def _check_rule_sql(tables) -> list[str]:
    return [f"SELECT '{t}' AS table_name, '{r.name}' AS rule_name, "
            f"count(*) FILTER (WHERE ({r.sql}) = false) AS violations FROM {t}"
            for t in tables for r in TABLES[t].checks]


# Rows breaking the employee date rules measured from 2024-12-31.
AUDIT_RELATIVE_DATES_SQL = """
SELECT businessentityid, 'employee_birthdate' AS rule_name, birthdate AS value FROM employee
WHERE NOT (birthdate BETWEEN DATE '1930-01-01' AND DATE '2006-12-31')
UNION ALL
SELECT businessentityid, 'employee_hiredate', hiredate FROM employee
WHERE NOT (hiredate BETWEEN DATE '1996-07-01' AND DATE '2025-01-01')
"""

# Employee codes that are not exactly one Latin letter.
AUDIT_PATTERN_SQL = """
SELECT businessentityid, 'gender' AS column_name, gender AS value FROM employee
WHERE gender IS NOT NULL AND NOT regexp_full_match(gender, '[A-Za-z]')
UNION ALL
SELECT businessentityid, 'maritalstatus', maritalstatus FROM employee
WHERE maritalstatus IS NOT NULL AND NOT regexp_full_match(maritalstatus, '[A-Za-z]')
"""


def _foreign_key_sql() -> list[tuple[str, str, str]]:
    out = []
    for child, col, parent, pcol, codeset in FOREIGN_KEYS:
        extra = f" AND p.codeset = '{codeset}'" if codeset else ""
        out.append((child, f"{child}.{col}",
                    f"SELECT count(*) FROM {child} c WHERE c.{col} IS NOT NULL AND NOT EXISTS "
                    f"(SELECT 1 FROM {parent} p WHERE p.{pcol} = c.{col}{extra})"))
    return out


# NULL counts of required columns.
AUDIT_NOT_NULL_SQL = "SELECT table_name, rule_name AS column_name, violations AS null_rows FROM (" + \
    " UNION ALL ".join(_not_null_sql()) + ")"
# Overlong text values per declared length.
AUDIT_TYPE_FIT_SQL = ("SELECT table_name, rule_name AS column_name, CAST(declared_length AS INTEGER) AS declared_length, "
                      "violations FROM (" + " UNION ALL ".join(_type_fit_sql()) + ")")
# Duplicate and NULL keys per keyed table.
AUDIT_PRIMARY_KEYS_SQL = " UNION ALL ".join(_primary_key_sql())
# Duplicates each unique index would reject.
AUDIT_UNIQUE_SQL = " UNION ALL ".join(sql for _, sql in _unique_sql())
# Product and bill-of-materials CHECK rules.
AUDIT_PRODUCT_CHECKS_SQL = " UNION ALL ".join(_check_rule_sql(PRODUCT_RULE_TABLES))
# Employee, person and document CHECK rules.
AUDIT_PEOPLE_CHECKS_SQL = " UNION ALL ".join(_check_rule_sql(PEOPLE_RULE_TABLES))
# Orphaned child rows per relation.
AUDIT_FOREIGN_KEYS_SQL = " UNION ALL ".join(
    f"SELECT '{rel}' AS relation, ({sql}) AS orphan_rows" for _, rel, sql in _foreign_key_sql())

# Every audit count in one table.
AUDIT_SUMMARY_SQL = " UNION ALL ".join(
    [f"SELECT audit, table_name, rule_name, violations FROM ({s})" for s in _not_null_sql() + _type_fit_sql()]
    + [f"SELECT 'audit_primary_keys', table_name, 'primary_key', excess_rows + null_key_rows FROM ({s})"
       for s in _primary_key_sql()]
    + [f"SELECT 'audit_unique', '{t}', rule_name, rows_in_groups FROM ({s})" for t, s in _unique_sql()]
    + [f"SELECT 'audit_product_checks', table_name, rule_name, violations FROM ({s})"
       for s in _check_rule_sql(PRODUCT_RULE_TABLES)]
    + [f"SELECT 'audit_people_checks', table_name, rule_name, violations FROM ({s})"
       for s in _check_rule_sql(PEOPLE_RULE_TABLES)]
    + [f"SELECT 'audit_relative_dates', 'employee', r, (SELECT count(*) FROM ({AUDIT_RELATIVE_DATES_SQL}) "
       f"WHERE rule_name = r) FROM (VALUES ('employee_birthdate'), ('employee_hiredate')) v(r)"]
    + [f"SELECT 'audit_pattern', 'employee', c, (SELECT count(*) FROM ({AUDIT_PATTERN_SQL}) "
       f"WHERE column_name = c) FROM (VALUES ('gender'), ('maritalstatus')) v(c)"]
    + [f"SELECT 'audit_foreign_keys', '{child}', '{rel}', ({sql})" for child, rel, sql in _foreign_key_sql()]
)


# Orphan reference values per relation.
ORPHAN_REFERENCES_SQL = " UNION ALL ".join(
    f"SELECT '{child}.{col}' AS relation, CAST(c.{col} AS VARCHAR) AS reference, count(*) AS rows FROM {child} c "
    f"WHERE c.{col} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{pcol} = c.{col}"
    f"{f" AND p.codeset = '{codeset}'" if codeset else ''}) GROUP BY c.{col}"
    for child, col, parent, pcol, codeset in FOREIGN_KEYS)
