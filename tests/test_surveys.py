import datetime as dt
from decimal import Decimal

from ferry.plans import surveys
from tests.conftest import same_rows

NOTHING = (None,) * 8


def test_surveys_match_sql(spark, root, duck):
    same_rows(surveys.person_survey(spark, root), duck, surveys.PERSON_SURVEY_SQL)


def test_odd_surveys(spark):
    # Survey values made up for this test.
    rows = [
        (1, "<s><TotalChildren>2</TotalChildren><Education>A &amp; B</Education><BirthDate>1990-01-31Z</BirthDate></s>"),
        (2, '<x:s xmlns:x="urn:x"><x:TotalPurchaseYTD>-1.5</x:TotalPurchaseYTD><x:Occupation> a </x:Occupation></x:s>'),
        (3, "<s><TotalChildren>2</TotalChildren>"),
        (4, "<s><TotalChildren>two</TotalChildren><BirthDate>1990-02-31</BirthDate><Education/><a><Occupation>x</Occupation></a></s>"),
        (5, ""), (6, None), (7, "<s><totalchildren>2</totalchildren></s>"),
    ]
    got = {r[0]: tuple(r)[1:] for r in surveys.survey_answers(
        spark.createDataFrame(rows, "k long, xml string"), "k", "xml", surveys.ANSWERS).collect()}
    assert got == {
        1: (None, None, dt.date(1990, 1, 31), None, "A & B", None, 2, None),
        2: (Decimal("-1.5000"), None, None, None, None, " a ", None, None),
        3: NOTHING, 4: NOTHING, 5: NOTHING, 7: NOTHING,
    }
