"""Survey answers that people's records keep as XML, as typed columns."""

from __future__ import annotations

from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.plans.catalog import read_source

#: Elements of a survey and the types of their columns.
ANSWERS = {
    "TotalPurchaseYTD": "decimal(19,4)", "DateFirstPurchase": "date", "BirthDate": "date", "YearlyIncome": "string",
    "Education": "string", "Occupation": "string", "TotalChildren": "int", "NumberCarsOwned": "int",
}


def child_texts(xml: str | None, names: list[str]) -> list[str | None]:
    """The text of the first element of each name directly below the root, in any namespace.

    None where it is absent or empty; None throughout where the value is no well-formed XML.
    """
    try:
        root = ElementTree.fromstring(xml or "")
    except (ElementTree.ParseError, ValueError):
        return [None] * len(names)
    found: dict[str, str] = {}
    for child in root:
        found.setdefault(child.tag.rpartition("}")[2], "".join(child.itertext()))
    return [found.get(name) or None for name in names]


def _typed(text: Column, kind: str) -> Column:
    if kind == "date":  # a final Z names a zone, but the day stays as written
        return F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}Z?\z"), F.left(text, F.lit(10)).try_cast("date"))
    return text if kind == "string" else text.try_cast(kind)


def survey_answers(df: DataFrame, key: str, xml: str, answers: dict[str, str]) -> DataFrame:
    """``key`` and one typed column per element of ``answers``, its name in lower case, where ``xml`` isn't NULL.

    An answer that is absent, empty or not of its type is NULL.
    """
    names = list(answers)

    @F.pandas_udf("array<string>")
    def texts(values: pd.Series) -> pd.Series:
        return pd.Series([child_texts(v, names) for v in values])

    read = df.where(F.col(xml).isNotNull()).select(key, texts(xml).alias("found"))
    return read.select(key, *[_typed(F.col("found")[i], kind).alias(name.lower())
                              for i, (name, kind) in enumerate(answers.items())])


def person_survey(spark: SparkSession, root: str) -> DataFrame:
    """Each person's survey answers as columns, so they can be filtered without parsing XML."""
    return survey_answers(read_source(spark, root, "person"), "businessentityid", "demographics", ANSWERS)


def _answer_sql(name: str, kind: str) -> str:
    text = f"nullif(regexp_extract(demographics, '<{name}>([^<]*)</{name}>', 1), '')"
    return f"try_cast(rtrim({text}, 'Z') AS {kind})" if kind == "date" else f"try_cast({text} AS {kind})"


# Answers by pattern, which suffices for surveys without entities, prefixes or nested elements.
PERSON_SURVEY_SQL = "SELECT businessentityid, " + ", ".join(
    f"{_answer_sql(name, kind)} AS {name.lower()}" for name, kind in ANSWERS.items()
) + " FROM person WHERE demographics IS NOT NULL"
