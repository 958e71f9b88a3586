"""Operators without a SQL statement of their result, checked against brute force,
exact round trips or known answers on small rows built here."""

import random
from datetime import date, datetime, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators.activity import approx_active_accounts_by_company, approx_top_accounts_by_rows
from ledgerlens.operators.consolidation import consolidation_account_groups
from ledgerlens.sources.schemas import DAILY_MOVEMENTS, LEDGER_ACCOUNTS


def _components(accounts):
    """Brute-force connected components by union-find over shared codes and names."""
    parent = {a[0]: a[0] for a in accounts}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = {}
    for acc_id, code, desc, *_ in accounts:
        keys = []
        if code is not None:
            keys.append(("c", code))
        if desc is not None and desc.strip(" \t\n\r\f\v") != "":
            keys.append(("n", desc.strip(" \t\n\r\f\v").lower()))
        for k in keys:
            if k in by_key:
                a, b = find(acc_id), find(by_key[k])
                parent[max(a, b)] = min(a, b)
            else:
                by_key[k] = acc_id
    groups = {}
    for a in parent:
        groups.setdefault(find(a), []).append(a)
    out = {}
    for members in groups.values():
        for a in members:
            out[a] = (min(members), len(members))
    return out


def test_consolidation_groups_chain_codes_and_names(spark):
    accounts = [
        (1, "1000", "Cash", 30, 1),
        (2, "1000", "Bank", 30, 2),
        (3, "2000", "  BANK\t", 30, 3),
        (4, "3000", None, 60, 1),
        (5, None, "", 60, 2),
        (6, None, "   ", 60, 3),
        (7, "3000", "Capital", 60, 4),
        (8, "9", "capital ", 60, None),
        (9, "Ünïcode", "Ärger", 30, 1),
        (10, "ünïcode", "ärger", 30, 2),
    ]
    df = spark.createDataFrame(accounts, LEDGER_ACCOUNTS)
    got = {r.account_id: (r.group_id, r.group_size) for r in consolidation_account_groups(df).collect()}
    assert got == _components(accounts)
    assert got[3] == (1, 3) and got[8] == (4, 3) and got[5] == (5, 1)


def test_consolidation_matches_brute_force_on_random_chart(spark):
    rng = random.Random(3)
    accounts = [
        (i, rng.choice([None, *map(str, range(40))]), rng.choice([None, "", " x ", *[f"N{k}" for k in range(60)]]), 1, 1)
        for i in range(1, 400)
    ]
    df = spark.createDataFrame(accounts, LEDGER_ACCOUNTS)
    got = {r.account_id: (r.group_id, r.group_size) for r in consolidation_account_groups(df).collect()}
    assert got == _components(accounts)


def test_active_accounts_are_counted_once_and_only_if_they_moved(spark):
    t = datetime(2024, 1, 1, tzinfo=timezone.utc)
    # Accounts 1 and 2 of company 1 moved, 3 did not; 4 has no company, 9 does not exist.
    moved = spark.createDataFrame([(a, None, None, t) for a in (1, 1, 2, 4, 9, None, 5)], DAILY_MOVEMENTS)
    accounts = [(1, "a", "a", 30, 1), (2, "b", "b", 30, 1), (3, "c", "c", 30, 1), (4, "d", "d", 30, None), (5, "e", "e", 30, 2)]
    got = approx_active_accounts_by_company(moved, spark.createDataFrame(accounts, LEDGER_ACCOUNTS))
    assert {tuple(r) for r in got.collect()} == {(1, 2), (2, 1)}


def test_top_accounts_by_rows_lists_the_heavy_ones_in_order(spark):
    rows = [(1, None, None, datetime(2024, 1, 1, tzinfo=timezone.utc))] * 50
    rows += [(2, None, None, datetime(2024, 1, 1, tzinfo=timezone.utc))] * 30
    rows += [(None, None, None, datetime(2024, 1, 1, tzinfo=timezone.utc))] * 99
    rows += [(100 + i, None, None, datetime(2024, 1, 1, tzinfo=timezone.utc)) for i in range(40)]
    df = spark.createDataFrame(rows, DAILY_MOVEMENTS)
    got = [(r.account_id, r.est_rows) for r in approx_top_accounts_by_rows(df, 3).collect()]
    assert got == [(1, 50), (2, 30), (100, 1)]


def _sample_input(spark):
    accounts = spark.createDataFrame([(1, "a", "a", 30, 1), (2, "b", "b", 30, 1), (3, "c", "c", 30, 2), (4, "d", "d", 30, None)], LEDGER_ACCOUNTS)
    t = datetime(2024, 1, 1, tzinfo=timezone.utc)
    rows = [(1, date(2024, 1, 1), Decimal(v), t) for v in ["1.00", "1.00", "98.00", "0.00", "-50.00"]]
    rows += [(2, date(2024, 1, 2), None, t), (3, date(2024, 1, 3), Decimal("5.00"), t), (4, date(2024, 1, 4), Decimal("9.00"), t)]
    rows += [(99, date(2024, 1, 5), Decimal("7.00"), t)]
    return spark.createDataFrame(rows, DAILY_MOVEMENTS), accounts


def _batch(spark, rows):
    return spark.createDataFrame(rows, "part int, k int, v decimal(22,2)")
