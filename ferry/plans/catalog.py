"""Declared metadata of the sample company database: column types, keys, unique indexes and CHECK rules.

Every job that reads a source table reads it through ``read_source`` so the declared schema, not the
file, decides the column types and order.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession

from ferry.spec import CheckRule, ColumnSpec, TableSpec, UniqueRule


def _c(name: str, dtype: str, source_type: str, nullable: bool = False, default: str | None = None) -> ColumnSpec:
    return ColumnSpec(name, dtype, source_type, nullable, default)


ROWGUID = ("rowguid", "string", "uniqueidentifier", False, "upper(uuid())")
MODIFIED = ("modifieddate", "timestamp_ntz", "datetime", False, "localtimestamp()")


TECHDOC = TableSpec("production", "techdoc", (
    _c("documentnode", "string", "hierarchyid"),
    _c("documentlevel", "smallint", "smallint"),
    _c("title", "string", "nvarchar(50)"),
    _c("owner", "bigint", "int"),
    _c("folderflag", "boolean", "bit", default="false"),
    _c("filename", "string", "nvarchar(400)"),
    _c("fileextension", "string", "nvarchar(8)"),
    _c("revision", "string", "nchar(5)"),
    _c("changenumber", "int", "int", default="0"),
    _c("status", "smallint", "tinyint"),
    _c("documentsummary", "string", "nvarchar(max)", True),
    _c("document", "binary", "varbinary(max)", True),
    _c(*ROWGUID), _c(*MODIFIED),
), primary_key=("documentnode",), checks=(
    CheckRule("document_status", "status BETWEEN 1 AND 3"),
))

PRODUCTDOCUMENT = TableSpec("production", "productdocument", (
    _c("productid", "bigint", "int"),
    _c("documentnode", "string", "hierarchyid"),
    _c(*MODIFIED),
), primary_key=("productid", "documentnode"))

EMPLOYEE = TableSpec("humanresources", "employee", (
    _c("businessentityid", "bigint", "int"),
    _c("nationalidnumber", "string", "nvarchar(15)"),
    _c("loginid", "string", "nvarchar(256)"),
    _c("organizationnode", "string", "hierarchyid", True),
    _c("organizationlevel", "smallint", "smallint", True),
    _c("jobtitle", "string", "nvarchar(50)"),
    _c("birthdate", "date", "date"),
    _c("maritalstatus", "string", "nchar(1)"),
    _c("gender", "string", "nchar(1)"),
    _c("hiredate", "date", "date"),
    _c("salariedflag", "boolean", "bit", default="true"),
    _c("vacationhours", "smallint", "smallint", default="0"),
    _c("sickleavehours", "smallint", "smallint", default="0"),
    _c("currentflag", "boolean", "bit", default="true"),
    _c(*ROWGUID), _c(*MODIFIED),
), primary_key=("businessentityid",),
    uniques=(UniqueRule("employee_node", ("organizationnode",), "organizationnode IS NOT NULL"),),
    checks=(
        CheckRule("employee_gender", "upper(gender) IN ('M', 'F')"),
        CheckRule("employee_maritalstatus", "upper(maritalstatus) IN ('M', 'S')"),
        CheckRule("employee_sickleavehours", "sickleavehours BETWEEN 0 AND 120"),
        CheckRule("employee_vacationhours", "vacationhours BETWEEN -40 AND 240"),
))

PRODUCT = TableSpec("production", "product", (
    _c("productid", "bigint", "int"),
    _c("name", "string", "nvarchar(50)"),
    _c("productnumber", "string", "nvarchar(25)"),
    _c("makeflag", "boolean", "bit", default="true"),
    _c("finishedgoodsflag", "boolean", "bit", default="true"),
    _c("color", "string", "nvarchar(15)", True),
    _c("safetystocklevel", "smallint", "smallint"),
    _c("reorderpoint", "smallint", "smallint"),
    _c("standardcost", "decimal(19,4)", "money"),
    _c("listprice", "decimal(19,4)", "money"),
    _c("size", "string", "nvarchar(5)", True),
    _c("weight", "decimal(8,2)", "decimal(8,2)", True),
    _c("daystomanufacture", "int", "int"),
    _c("productline", "string", "nchar(2)", True),
    _c("class", "string", "nchar(2)", True),
    _c("style", "string", "nchar(2)", True),
    _c("sellstartdate", "timestamp_ntz", "datetime"),
    _c("sellenddate", "timestamp_ntz", "datetime", True),
    _c(*ROWGUID), _c(*MODIFIED),
), primary_key=("productid",),
    uniques=(UniqueRule("product_name", ("name",)), UniqueRule("product_number", ("productnumber",))),
    checks=(
        CheckRule("product_listprice", "listprice >= 0"),
        CheckRule("product_standardcost", "standardcost >= 0"),
        CheckRule("product_safetystocklevel", "safetystocklevel > 0"),
        CheckRule("product_reorderpoint", "reorderpoint > 0"),
        CheckRule("product_daystomanufacture", "daystomanufacture >= 0"),
        CheckRule("product_weight", "weight > 0"),
        CheckRule("product_sellenddate", "sellenddate >= sellstartdate"),
        CheckRule("product_class", "rtrim(upper(class)) IN ('H', 'M', 'L')"),
))

BILLOFMATERIALS = TableSpec("production", "billofmaterials", (
    _c("billofmaterialsid", "bigint", "int"),
    _c("productassemblyid", "bigint", "int", True),
    _c("componentid", "bigint", "int"),
    _c("startdate", "timestamp_ntz", "datetime"),
    _c("enddate", "timestamp_ntz", "datetime", True),
    _c("unitmeasurecode", "string", "nchar(3)"),
    _c("bomlevel", "smallint", "smallint"),
    _c("perassemblyqty", "decimal(8,2)", "decimal(8,2)", default="1.00"),
    _c(*MODIFIED),
), primary_key=("billofmaterialsid",),
    uniques=(UniqueRule("bom_version", ("productassemblyid", "componentid", "startdate")),),
    checks=(
        CheckRule("bom_enddate", "enddate > startdate"),
        CheckRule("bom_perassemblyqty", "perassemblyqty >= 1.00"),
        CheckRule("bom_productassemblyid", "productassemblyid <> componentid"),
        CheckRule("bom_bomlevel", "(productassemblyid IS NULL AND bomlevel = 0 AND perassemblyqty = 1.00) "
                                  "OR (productassemblyid IS NOT NULL AND bomlevel >= 1)"),
))

PERSON = TableSpec("person", "person", (
    _c("businessentityid", "bigint", "int"),
    _c("persontype", "string", "nchar(2)"),
    _c("namestyle", "boolean", "bit", default="false"),
    _c("title", "string", "nvarchar(8)", True),
    _c("firstname", "string", "nvarchar(50)"),
    _c("middlename", "string", "nvarchar(50)", True),
    _c("lastname", "string", "nvarchar(50)"),
    _c("suffix", "string", "nvarchar(10)", True),
    _c("emailpromotion", "int", "int", default="0"),
    _c("additionalcontactinfo", "string", "xml", True),
    _c("demographics", "string", "xml", True),
    _c(*ROWGUID), _c(*MODIFIED),
), primary_key=("businessentityid",), checks=(
    CheckRule("person_emailpromotion", "emailpromotion BETWEEN 0 AND 2"),
    CheckRule("person_persontype", "rtrim(upper(persontype)) IN ('GC', 'SP', 'EM', 'IN', 'VC', 'SC')"),
))

ADDRESS = TableSpec("person", "address", (
    _c("addressid", "bigint", "int"),
    _c("addressline1", "string", "nvarchar(60)"),
    _c("addressline2", "string", "nvarchar(60)", True),
    _c("city", "string", "nvarchar(30)"),
    _c("stateprovinceid", "bigint", "int"),
    _c("postalcode", "string", "nvarchar(15)"),
    _c("spatiallocation", "binary", "geography", True),
    _c(*ROWGUID), _c(*MODIFIED),
), primary_key=("addressid",))

BUSINESSENTITYADDRESS = TableSpec("person", "businessentityaddress", (
    _c("businessentityid", "bigint", "int"),
    _c("addressid", "bigint", "int"),
    _c("addresstypeid", "bigint", "int"),
    _c(*ROWGUID), _c(*MODIFIED),
), primary_key=("businessentityid", "addressid", "addresstypeid"))

EMAILADDRESS = TableSpec("person", "emailaddress", (
    _c("businessentityid", "bigint", "int"),
    _c("emailaddressid", "bigint", "int"),
    _c("emailaddress", "string", "nvarchar(50)", True),
    _c(*ROWGUID), _c(*MODIFIED),
), primary_key=("businessentityid", "emailaddressid"))

PERSONPHONE = TableSpec("person", "personphone", (
    _c("businessentityid", "bigint", "int"),
    _c("phonenumber", "string", "nvarchar(25)"),
    _c("phonenumbertypeid", "bigint", "int"),
    _c(*MODIFIED),
), primary_key=("businessentityid", "phonenumber", "phonenumbertypeid"))

SALESCUSTOMER = TableSpec("sales", "salescustomer", (
    _c("customerid", "bigint", "int"),
    _c("personid", "bigint", "int", True),
    _c("storeid", "bigint", "int", True),
    _c("territoryid", "bigint", "int"),
    _c("accountnumber", "string", "varchar(10)"),
    _c(*ROWGUID), _c(*MODIFIED),
), primary_key=("customerid",))

REFCODE = TableSpec("person", "refcode", (
    _c("codeset", "string", "nvarchar(max)"),
    _c("codeid", "bigint", "int", True),
    _c("code", "string", "nvarchar(max)", True),
    _c("name", "string", "nvarchar(max)"),
    _c("parentid", "bigint", "int", True),
    _c("parentcode", "string", "nvarchar(max)", True),
    _c("Group", "string", "nvarchar(max)", True),
    _c(*MODIFIED),
))

TABLES: dict[str, TableSpec] = {t.name: t for t in (
    TECHDOC, PRODUCTDOCUMENT, EMPLOYEE, PRODUCT, BILLOFMATERIALS, PERSON, ADDRESS,
    BUSINESSENTITYADDRESS, EMAILADDRESS, PERSONPHONE, SALESCUSTOMER, REFCODE,
)}

TABLE_NAMES: list[str] = list(TABLES)

# Relations the migration carries no foreign key for: (child table, child column, parent table,
# parent column, refcode code set or None).
FOREIGN_KEYS: list[tuple[str, str, str, str, str | None]] = [
    ("businessentityaddress", "businessentityid", "person", "businessentityid", None),
    ("emailaddress", "businessentityid", "person", "businessentityid", None),
    ("personphone", "businessentityid", "person", "businessentityid", None),
    ("salescustomer", "personid", "person", "businessentityid", None),
    ("employee", "businessentityid", "person", "businessentityid", None),
    ("businessentityaddress", "addressid", "address", "addressid", None),
    ("techdoc", "owner", "employee", "businessentityid", None),
    ("productdocument", "productid", "product", "productid", None),
    ("billofmaterials", "productassemblyid", "product", "productid", None),
    ("billofmaterials", "componentid", "product", "productid", None),
    ("productdocument", "documentnode", "techdoc", "documentnode", None),
    ("businessentityaddress", "addresstypeid", "refcode", "codeid", "addresstype"),
    ("personphone", "phonenumbertypeid", "refcode", "codeid", "phonenumbertype"),
    ("salescustomer", "territoryid", "refcode", "codeid", "salesterritory"),
    ("address", "stateprovinceid", "refcode", "codeid", "stateprovince"),
]

# Day the relative-date rules of the employee table are measured from.
AS_OF_DAY = dt.date(2024, 12, 31)


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_source(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one source table with its declared schema, columns in declared order."""
    spec = TABLES[name]
    return spark.read.schema(spec.struct).parquet(table_path(root, name))


def read_sources(spark: SparkSession, root: str, names: list[str] | None = None) -> dict[str, DataFrame]:
    return {n: read_source(spark, root, n) for n in (names or TABLE_NAMES)}
