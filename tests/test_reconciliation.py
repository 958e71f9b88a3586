"""Offsetting movements, settled items, level shifts and bursts: the laws that their results must
obey, checked by trying all combinations on made-up ledgers."""

import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from itertools import combinations, groupby
from statistics import median_low

import pytest
from mini_ledger import mini_ledger

from ledgerlens.operators.bursts import bursts_by_day, join_bursts
from ledgerlens.operators.level_shifts import account_level_shifts, best_stretches
from ledgerlens.operators.offsetting import match_offsetting_movements
from ledgerlens.operators.postings import nearest_pairs, rebuild_postings
from ledgerlens.operators.series import unbalanced_company_days
from ledgerlens.operators.settlement import settled_item_sets
from ledgerlens.sources.schemas import CASH_FLOW_TYPES

# Assets and payables of two companies, an account without a company and one without a known type.
ACCOUNTS = [(1, "a", "A", 10, 1), (2, "b", "B", 20, 1), (3, "c", "C", 10, 2), (4, "d", "D", 20, 2), (5, "e", "E", 11, 3), (6, "f", "F", 10, None), (7, "g", "G", 99, 1), (8, "h", "H", 40, 1)]
START = date(2024, 1, 1)


def made_up_moves(rng, n, days, amounts):
    return [
        (rng.choice([1, 1, 1, 2, 3, 4, 5, 6, 7, 8, None]), rng.choice([str(START + timedelta(rng.randrange(days))), None] if rng.random() < 0.02 else [str(START + timedelta(rng.randrange(days)))]),
         rng.choice([None, "0"]) if rng.random() < 0.02 else str(rng.choice(amounts) * rng.choice([1, -1])))
        for _ in range(n)
    ]


@pytest.mark.parametrize("seed,days", [(1, 2), (2, 0), (3, 5)])
def test_offsetting_movements_obey_their_laws(spark, seed, days):
    moves = made_up_moves(random.Random(seed), 400, 30, [10, 25, 40])
    pairs = match_offsetting_movements(mini_ledger(spark, accounts=ACCOUNTS, moves=moves), days).collect()
    company = {1: 1, 2: 1, 3: 2, 4: 2, 5: 3}
    open_ = {True: Counter(), False: Counter()}  # by side: account, date and amount
    for account, day, amount in moves:
        if account in company and day and amount not in (None, "0"):
            raises = (account in (1, 3, 5)) == (Decimal(amount) > 0)
            open_[raises][account, date.fromisoformat(day), abs(Decimal(amount))] += 1
    nearest = {True: defaultdict(list), False: defaultdict(list)}  # how far apart each movement's pairs are
    for p in pairs:
        apart = abs(p.raising_date - p.lowering_date).days
        assert apart <= days and company[p.raising_account] != company[p.lowering_account]
        for raises, key in ((True, (p.raising_account, p.raising_date, p.amount)), (False, (p.lowering_account, p.lowering_date, p.amount))):
            open_[raises][key] -= 1
            assert open_[raises][key] >= 0
            nearest[raises][key].append(apart)

    def worst(raises, key):
        """How far the worst-off of equal movements is from its partner."""
        return 1000 if open_[raises][key] else max(nearest[raises][key])

    for up in open_[True]:
        for down in open_[False]:
            apart = abs(up[1] - down[1]).days
            if up[2] == down[2] and company[up[0]] != company[down[0]] and apart <= days:
                assert min(worst(True, up), worst(False, down)) <= apart
    assert pairs


def test_nearest_rows_are_joined_whatever_the_spans():
    """Rows of one amount, joined within spans and then across them: no two rows would rather have each other."""
    for seed in range(3000):
        rng = random.Random(seed)
        width, latest = rng.choice([3, 7, 20, 1000]), rng.choice([5, 20, 60, 300])
        rows = sorted((rng.randrange(latest), rng.randrange(2), i, 1) for i in range(rng.randint(1, 14)))
        at = {row[2]: row for row in rows}
        pairs, left = [], []
        for span, own in groupby(rows, key=lambda row: row[0] // width):
            for debit, credit, _, loaded in nearest_pairs(own, span * width, (span + 1) * width):
                if loaded is None:
                    pairs.append((debit, credit))
                else:
                    left.append(at[credit if debit is None else debit])
        pairs += [(debit, credit) for debit, credit, *_ in nearest_pairs(sorted(left))] if left else []
        apart = {row: 1000 if None in pair else abs(at[pair[0]][0] - at[pair[1]][0]) for pair in pairs for row in pair if row is not None}
        assert sorted(row for pair in pairs for row in pair if row is not None) == sorted(at)
        for debit in (row for row in rows if row[1]):
            for credit in (row for row in rows if not row[1]):
                assert min(apart[debit[2]], apart[credit[2]]) <= abs(debit[0] - credit[0])


@pytest.mark.parametrize("span", [timedelta(hours=1), timedelta(microseconds=9)])
def test_postings_use_every_row_once_and_explain_the_imbalance(spark, span):
    moves = made_up_moves(random.Random(5), 500, 12, [10, 25, 40])
    ledger = mini_ledger(spark, accounts=ACCOUNTS, moves=moves)
    rows = rebuild_postings(ledger, span).collect()
    company = {1: 1, 2: 1, 3: 2, 4: 2, 5: 3, 8: 1}
    want = Counter()
    for account, day, amount in moves:
        if account in company and day and amount not in (None, "0"):
            want[account, date.fromisoformat(day), abs(Decimal(amount)), (account in (1, 3, 5)) == (Decimal(amount) > 0)] += 1
    got, left, sides = Counter(), Counter(), defaultdict(set)
    for r in rows:
        for account, debit in ((r.debit_account, True), (r.credit_account, False)):
            if account is not None:
                assert company[account] == r.company_id
                got[account, r.entry_date, r.amount, debit] += 1
        if r.debit_account is None or r.credit_account is None:
            sides[r.company_id, r.entry_date, r.amount].add(r.credit_account is None)
            left[r.company_id, r.entry_date] += r.amount if r.credit_account is None else -r.amount
    assert got == want
    assert all(len(side) == 1 for side in sides.values())
    assert {day: amount for day, amount in left.items() if amount} == {(r.company_id, r.entry_date): r.imbalance for r in unbalanced_company_days(ledger).collect()}
    assert rebuild_postings(mini_ledger(spark, moves=[(None, None, None)])).count() == 0


@pytest.mark.parametrize("seed,days,most", [(1, 10, 3), (2, 4, 2), (3, 0, 3), (4, 30, 4)])
def test_settled_sets_obey_their_laws(spark, seed, days, most):
    rng = random.Random(seed)
    moves = [(a, d, v if v is None or rng.random() < 0.6 else str(abs(Decimal(v)))) for a, d, v in made_up_moves(rng, 200, 60, [10, 15, 25, 40, 55, 7, 81])]
    activities = spark.createDataFrame([(11, "cash"), (10, "operating")], CASH_FLOW_TYPES)
    rows = settled_item_sets(mini_ledger(spark, accounts=ACCOUNTS, moves=moves), activities, days, most).collect()
    left = Counter((a, date.fromisoformat(d), Decimal(v)) for a, d, v in moves if a in (1, 2, 3, 4, 6) and d and v not in (None, "0"))
    sets = defaultdict(list)
    for r in rows:
        sets[r.set_id, r.account_id, r.payment_date, r.payment].append((r.account_id, r.item_date, r.item))
    assert len({key[0] for key in sets}) == len(sets) > 0
    for (_, account, day, payment), items in sets.items():
        assert sum(i[2] for i in items) == -payment and len(items) <= most
        assert all(0 <= (day - i[1]).days <= days for i in items)
        left[account, day, payment] -= 1
        left.subtract(items)
    assert min(left.values()) >= 0

    def settled_by(account, day, payment, own, most):
        items = [k for k, n in (left + Counter(own)).items() for _ in range(min(n, most)) if k[0] == account and k[2] > 0 and 0 <= (day - k[1]).days <= days]
        return any(sum(i[2] for i in chosen) == -payment for size in range(1, most + 1) for chosen in combinations(items, size))

    for (account, day, amount), n in left.items():
        assert not n or amount > 0 or not settled_by(account, day, amount, [], most)
    for (_, account, day, payment), items in sets.items():
        assert not settled_by(account, day, payment, items, len(items) - 1)


def every_cut(start, n):
    yield [start]
    for nxt in range(start + 6, n - 5):
        for more in every_cut(nxt, n):
            yield [start, *more]


def test_best_stretches_equal_those_of_all_cuts():
    rng = random.Random(3)
    for n in (11, 12, 18, 23, 26):
        for penalty in (0, 0.5, 3):
            series = [rng.choice([0, 0, 5, 100, -30]) + (200 if i > n // 2 else 0) for i in range(n)]
            change = sum(abs(b - a) for a, b in zip(series, series[1:]))

            def cost(cut):
                parts = [series[a:b] for a, b in zip(cut, [*cut[1:], n])]
                distance = sum(abs(x - median_low(p)) for p in parts for x in p)
                return 2 * distance * (n - 1) + int(2 * penalty) * change * len(cut), len(cut), cut

            want = [] if n < 12 else min(every_cut(0, n), key=cost)
            assert [start for start, _ in best_stretches(series, penalty)] == want


def test_level_shift_of_a_rent(spark):
    # A made-up rent that rises in July, with one month paid twice; the other account is steady.
    moves = [(11, f"2023-{m:02d}-05", "100" if m < 7 else "130.50") for m in range(1, 13)] + [(11, "2023-03-06", "100")]
    moves += [(8, f"2023-{m:02d}-05", "40") for m in range(1, 13)] + [(11, "2024-01-01", "9999"), (11, "2023-01-01", None), (None, "2023-01-01", "5")]
    found = account_level_shifts(mini_ledger(spark, moves=moves), date(2023, 1, 1), date(2023, 12, 1)).collect()
    assert [tuple(r) for r in found] == [(11, date(2023, 7, 1), Decimal("100.00"), Decimal("130.50"))]


@pytest.mark.parametrize("gap", [timedelta(minutes=30), timedelta(hours=7), timedelta(days=3)])
def test_bursts_don_t_depend_on_the_order_of_batches(spark, gap):
    rng = random.Random(8)
    start = datetime(2024, 1, 1, tzinfo=timezone.utc)
    rows = [(rng.choice([1, 2, None]), start + timedelta(minutes=rng.choice([5, 30]) * rng.randrange(900)), rng.choice([None, Decimal(3)])) for _ in range(300)]
    parts = None
    for k in range(3):
        batch = spark.createDataFrame(rows[k::3], "company_id int, first_at timestamp, amount decimal(22,2)")
        batch = bursts_by_day(batch.selectExpr("company_id", "first_at", "first_at as last_at", "1L as rows", "amount"), gap).drop("day")
        parts = batch if parts is None else parts.union(batch)
    want = []
    for company in (1, 2, None):
        burst = None
        for _, at, amount in sorted((r for r in rows if r[0] == company), key=lambda r: r[1]):
            if burst is None or at - burst[2] >= gap:
                burst = [company, at, at, 0, None]
                want.append(burst)
            burst[2], burst[3] = at, burst[3] + 1
            if amount is not None:
                burst[4] = (burst[4] or 0) + amount
    got = join_bursts(parts, gap).selectExpr("company_id", "unix_seconds(first_at)", "unix_seconds(last_at)", "rows", "amount").collect()
    assert sorted(map(tuple, got), key=repr) == sorted(((c, int(a.timestamp()), int(b.timestamp()), n, v) for c, a, b, n, v in want), key=repr)
