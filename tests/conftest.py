import datetime as dt
import os
import tempfile

import duckdb
import pytest

from ferry.plans.catalog import TABLE_NAMES
from ferry.session import build_session


def data_root(sf: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="ferry-tests-")
    session = build_session("local[*]", "ferry-tests", 8, {
        "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
        "spark.ferry.workDir": os.path.join(scratch, "work"),
        "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
    })
    yield session
    session.stop()


@pytest.fixture(scope="session")
def root():
    return data_root("sf0.01")


@pytest.fixture(scope="session")
def duck(root):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(root, name + '.parquet')}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, (bytearray, memoryview)):
        return bytes(v)
    return v


def rows_of(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=repr)


def same_rows(df, con, sql):
    got = rows_of(df)
    expected = sorted((tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()), key=repr)
    assert len(got) == len(expected)
    assert got == expected
