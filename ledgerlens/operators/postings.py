"""Two-sided postings, joined back from a feed that delivers each side as a row of its own.

Both sides of a posting usually arrive together, so of all rows that fit, those that were loaded
nearest to each other belong together. Rows are first joined within short spans of load time, which
spreads even a very common amount over many tasks. There, two rows are joined only if no row of
another span could be nearer. What is left is joined across spans, where both sides are left.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from datetime import timedelta
from heapq import heapify, heappop, heappush
from itertools import groupby
from math import inf

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.columns import CLASS_COLUMNS, EQUITY, INCOME, LIABILITIES, money
from ledgerlens.operators.chart import chart_of_accounts
from ledgerlens.operators.grouped import in_sorted_groups
from ledgerlens.sources.storage import materialize
from ledgerlens.sources.tables import Ledger

POSTING = ["company_id", "entry_date", "amount"]
MICROSECOND = timedelta(microseconds=1)


def rebuild_postings(ledger: Ledger, span: timedelta = timedelta(hours=1)) -> DataFrame:
    """``company_id, entry_date, amount, debit_account, credit_account``, one row for each posting.

    A posting joins a debit and a credit of the same company, entry date and absolute amount. Of any
    two rows that fit, at least one is in a posting whose sides were loaded no further apart. A row
    without a partner is a posting that lacks its other account. ``span`` only sets how the work is
    divided. Rows without date or amount, or whose account has no company, are left out.
    """
    if span < MICROSECOND:
        raise ValueError("span must be positive")
    chart = chart_of_accounts(ledger.accounts, ledger.types, ledger.classes)
    owners = chart.where(F.col("company_id").isNotNull() & F.col("class_id").isin([key for _, key in CLASS_COLUMNS]))
    grows_by_debit = ~F.col("class_id").isin(INCOME, LIABILITIES, EQUITY)
    width = span // MICROSECOND
    rows = (
        ledger.movements.where("entry_date is not null and amount <> 0")
        .join(owners.select("account_id", "company_id", "class_id"), "account_id")
        .select(
            "company_id", "entry_date", money(F.abs("amount")).alias("amount"), F.unix_micros("loaded_at").alias("loaded"),
            ((F.col("amount") > 0) == grows_by_debit).cast("int").alias("debit"), "account_id",
        )
    )
    result = {
        "company_id": "int", "entry_date": "date", "amount": "decimal(22,2)",
        "debit_account": "bigint", "credit_account": "bigint", "n": "bigint", "loaded": "bigint",
    }

    def within_span(key: tuple, own: Iterator[tuple]) -> Iterator[tuple]:
        start = key[3] * width
        # Hardly any rows repeat, so they are counted here, in order, and not in a table of all rows of a task.
        counted = (row + (sum(1 for _ in same),) for row, same in groupby(row[4:] for row in own))
        return (key[:3] + found for found in nearest_pairs(counted, start, start + width))

    def across_spans(key: tuple, own: Iterator[tuple]) -> Iterator[tuple]:
        return (key + found for found in nearest_pairs(row[3:] for row in own))

    spans = rows.withColumn("span", F.floor(F.col("loaded") / F.lit(width)).cast("bigint")).select(*POSTING, "span", "loaded", "debit", "account_id")
    near = materialize(in_sorted_groups(spans, [*POSTING, "span"], ["loaded", "debit", "account_id"], within_span, result), "near_postings")
    left = near.where("loaded is not null")
    # Amounts with only one side left have nothing to join, however many rows they have.
    both = left.groupBy(*POSTING).agg(F.count("debit_account").alias("debits"), F.count("credit_account").alias("credits")).where("debits > 0 and credits > 0")
    open_rows = left.join(both, POSTING, "left_semi").select(
        *POSTING, "loaded", F.col("debit_account").isNotNull().cast("int").alias("debit"), F.coalesce("debit_account", "credit_account").alias("account_id"), "n"
    )
    far = in_sorted_groups(open_rows, POSTING, ["loaded", "debit", "account_id"], across_spans, result)
    postings = near.where("loaded is null").unionByName(left.join(both, POSTING, "left_anti")).unionByName(far)
    return postings.select(*POSTING, "debit_account", "credit_account", F.explode(F.sequence(F.lit(1).cast("bigint"), "n"))).drop("col")


def nearest_pairs(rows: Iterable[tuple], start: float = -inf, end: float = inf) -> Iterator[tuple]:
    """Debits joined with credits, the nearest load times first, and then the rows that are left.

    ``rows`` are ``(loaded, debit, account, n)`` in order of load time. Yields ``(debit_account,
    credit_account, n, loaded)``, where only rows that are left have a load time. With ``start``
    and ``end``, other rows may lie outside of these times, and whatever they could change is left.
    """
    loaded, debit, account, n = map(list, zip(*rows))
    before, after = list(range(-1, len(n) - 1)), [*range(1, len(n)), -1]
    # Only neighbours can be nearest to each other. Joined rows leave, and the rows around them become neighbours.
    pairs = [(loaded[i + 1] - loaded[i], i, i + 1) for i in range(len(n) - 1) if debit[i] != debit[i + 1]]
    heapify(pairs)
    while pairs:
        apart, i, j = heappop(pairs)
        if not n[i] or not n[j] or after[i] != j:
            continue  # one of them has left since
        # A row outside could be nearer. Then both stay open, and all beyond them counts as outside too.
        from_start, from_end = apart > loaded[i] - start, apart > end - loaded[j]
        if from_start or from_end:
            start = max(start, loaded[j]) if from_start else start
            end = min(end, loaded[i]) if from_end else end
            continue
        joined = min(n[i], n[j])
        yield (account[i], account[j], joined, None) if debit[i] else (account[j], account[i], joined, None)
        n[i] -= joined
        n[j] -= joined
        left, right = i if n[i] else before[i], j if n[j] else after[j]
        if left >= 0:
            after[left] = right
        if right >= 0:
            before[right] = left
        if left >= 0 and right >= 0 and debit[left] != debit[right]:
            heappush(pairs, (loaded[right] - loaded[left], left, right))
    for at, is_debit, own, count in zip(loaded, debit, account, n):
        if count:
            yield (own, None, count, at) if is_debit else (None, own, count, at)
