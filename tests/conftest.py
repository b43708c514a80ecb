"""Shared fixtures: one local Spark session and the sample table folders."""

from __future__ import annotations

import datetime as dt
import decimal
import os
import tempfile

import pytest

from boxpulse.session import build_session


def data_dir(scale: str) -> str:
    """Folder of the sample tables at a scale (``sf0.001``, ``sf0.01`` or ``sf0.1``)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="boxpulse-test-")
    session = build_session("boxpulse-tests", master="local[8]", shuffle_partitions=8,
                            extra={"spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
                                   "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse")})
    session.sparkContext.setLogLevel("ERROR")
    yield session


def normalise(value):
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def rows_of(df, columns=None):
    columns = columns or df.columns
    return sorted((tuple(normalise(r[c]) for c in columns) for r in df.select(*columns).collect()),
                  key=lambda t: tuple((x is None, str(type(x)), x if x is not None else 0) for x in t))


def duckdb_rows(sql: str, root: str, columns):
    import duckdb
    from boxpulse.schemas import ALL_TABLES
    con = duckdb.connect()
    for t in ALL_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    rel = con.sql(sql)
    names = rel.columns
    out = [dict(zip(names, r)) for r in rel.fetchall()]
    return sorted((tuple(normalise(r[c]) for c in columns) for r in out),
                  key=lambda t: tuple((x is None, str(type(x)), x if x is not None else 0) for x in t))
