"""Every job with a SQL statement of its result agrees with it, row for row, on the smallest
scale and on the odd tables (NULLs, repeated rows and repeated keys)."""

import math
import re
from collections import Counter
from datetime import date, datetime, timezone
from decimal import Decimal

import duckdb
import pytest

from ledgerlens.plans import jobs
from ledgerlens.sources.schemas import TABLE_SCHEMAS

TABLES = list(TABLE_SCHEMAS)
NAMES = sorted(
    n
    for n in re.findall(r"^def ([a-z][a-z0-9_]*)\(spark", open(jobs.__file__).read(), re.M)
    if hasattr(jobs, f"{n.upper()}_SQL")
)


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, Decimal):
        return v.normalize()
    if isinstance(v, datetime) and v.tzinfo is not None:
        return v.astimezone(timezone.utc).replace(tzinfo=None)
    return v


def _bag(rows):
    return Counter(tuple(_norm(x) for x in r) for r in rows)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    path = f"{data_root}/{request.param}"
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{path}/{t}.parquet'")
    return path, con


def test_every_sql_names_a_job():
    assert len(NAMES) >= 50


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_its_sql(spark, folder, name):
    path, con = folder
    got = [tuple(r) for r in getattr(jobs, name)(spark, path).collect()]
    want = con.execute(getattr(jobs, f"{name.upper()}_SQL")).fetchall()
    assert _bag(got) == _bag(want)


def test_date_only_values_survive(spark, folder):
    path, _ = folder
    row = jobs.validate_statement_requests(spark, path).where("as_of IS NOT NULL").limit(1).collect()
    assert not row or isinstance(row[0].as_of, date)
