"""Approximate jobs stay within their stated error bounds of the exact answers."""

import bisect
import math

import duckdb
import pytest

from ledgerlens.plans import jobs

TABLES = ["account_classes", "account_types", "ledger_accounts", "daily_movements"]


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01", "odd"])
def folder(request, data_root):
    path = f"{data_root}/{request.param}"
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{path}/{t}.parquet'")
    return path, con


def _rank_ok(values, estimate, q):
    """The estimate's rank range overlaps ceil(q n) +- 1% of n."""
    n = len(values)
    target = math.ceil(q * n)
    lo = bisect.bisect_left(values, estimate) + 1
    hi = bisect.bisect_right(values, estimate)
    slack = 0.01 * n + 1
    return lo - slack <= target <= hi + slack


def test_amount_quantiles_by_class(spark, folder):
    path, con = folder
    exact = con.execute(
        """SELECT t.class_id, abs(CAST(m.amount AS DOUBLE)) FROM daily_movements m
           JOIN ledger_accounts a ON m.account_id = a.account_id
           JOIN account_types t ON a.type_id = t.type_id
           JOIN account_classes c ON t.class_id = c.class_id
           WHERE m.amount IS NOT NULL"""
    ).fetchall()
    by_class = {}
    for k, v in exact:
        by_class.setdefault(k, []).append(v)
    got = {r.class_id: r for r in jobs.approx_amount_quantiles_by_class(spark, path).collect()}
    assert set(got) == set(by_class)
    for k, vals in by_class.items():
        vals.sort()
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert _rank_ok(vals, getattr(got[k], name), q), (k, name)


def test_load_lag_quantiles(spark, folder):
    path, con = folder
    exact = con.execute(
        """SELECT a.company_id, date_diff('day', m.entry_date, CAST(timezone('UTC', m.loaded_at) AS DATE))
           FROM daily_movements m JOIN ledger_accounts a ON m.account_id = a.account_id
           WHERE a.company_id IS NOT NULL AND m.entry_date IS NOT NULL"""
    ).fetchall()
    by_company = {}
    for k, v in exact:
        by_company.setdefault(k, []).append(v)
    got = {r.company_id: r for r in jobs.approx_load_lag_quantiles(spark, path).collect()}
    assert set(got) == set(by_company)
    for k, vals in by_company.items():
        vals.sort()
        assert got[k].max_lag == vals[-1]
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert _rank_ok(vals, getattr(got[k], name), q), (k, name)


def test_active_accounts_by_company(spark, folder):
    path, con = folder
    exact = dict(
        con.execute(
            """SELECT a.company_id, count(DISTINCT m.account_id) FROM daily_movements m
               JOIN ledger_accounts a ON m.account_id = a.account_id
               WHERE a.company_id IS NOT NULL GROUP BY 1"""
        ).fetchall()
    )
    got = {r.company_id: r.active_accounts for r in jobs.approx_active_accounts_by_company(spark, path).collect()}
    assert got == exact


def test_top_accounts_by_rows(spark, folder):
    path, con = folder
    counts = dict(
        con.execute("SELECT account_id, count(*) FROM daily_movements WHERE account_id IS NOT NULL GROUP BY 1").fetchall()
    )
    total = sum(counts.values())
    got = [(r.account_id, r.est_rows) for r in jobs.approx_top_accounts_by_rows(spark, path).collect()]
    assert len(got) <= 20
    assert [e for _, e in got] == sorted((e for _, e in got), reverse=True)
    for a, e in got:
        assert abs(e - counts[a]) <= 0.01 * total
    listed = {a for a, _ in got}
    assert all(a in listed for a, n in counts.items() if n > 0.02 * total)
