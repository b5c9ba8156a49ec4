"""Reports against their reference SQL, run by DuckDB over the same landed tables."""

from __future__ import annotations

import glob
import os

import duckdb
import pytest

from boardwise import reports
from boardwise.oracle import ORACLE_SQL

SCALES = ["sf0.01", "odd"]


def _duck(root: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for path in glob.glob(f"{root}/*.parquet"):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _key(row):
    return tuple((v is None, str(v)) for v in row)


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_report_matches_reference_sql(spark, data_dir, scale, name):
    root = f"{data_dir}/{scale}"
    got = [tuple(r) for r in getattr(reports, name)(spark, root).collect()]
    want = _duck(root, ORACLE_SQL[name])
    assert len(got) == len(want)
    assert sorted(got, key=_key) == sorted(want, key=_key)
