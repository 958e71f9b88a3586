"""Months from which an account's usual monthly amount is lastingly higher or lower."""

from __future__ import annotations

from bisect import insort
from collections.abc import Iterator
from datetime import date
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.columns import money
from ledgerlens.operators.chart import chart_of_accounts
from ledgerlens.operators.grouped import in_sorted_groups
from ledgerlens.sources.tables import Ledger

#: The shortest stretch, in months.
LEAST_MONTHS = 6


def account_level_shifts(ledger: Ledger, from_month: date, to_month: date, penalty: float = 3) -> DataFrame:
    """``account_id, month, old_level, new_level`` for every lasting change.

    An account's monthly sums between the two months (their first days), 0 where nothing moved,
    are cut into stretches of at least ``LEAST_MONTHS`` months. A stretch's level is its median,
    the lower one of two. The best way of cutting has the least sum of distances from the levels,
    plus ``penalty`` times the mean change from month to month for each stretch. Of equally good
    ways, the one with fewer stretches counts, then the one that changes earlier.

    Accounts without an amount in these months, or without a known type and class, have no rows.
    """
    n_months = 12 * (to_month.year - from_month.year) + to_month.month - from_month.month + 1
    months = [date(from_month.year + m // 12, m % 12 + 1, 1) for m in range(from_month.month - 1, from_month.month - 1 + n_months)]
    number = 12 * (F.year("entry_date") - from_month.year) + F.month("entry_date") - from_month.month
    # The bounds are dates, so that they reach the scan.
    dated = ledger.movements.where((F.col("entry_date") >= from_month) & (F.col("entry_date") <= F.last_day(F.lit(to_month))) & F.col("amount").isNotNull())
    sums = dated.groupBy("account_id", number.alias("month")).agg(money(F.sum("amount")).alias("amount"))
    chart = chart_of_accounts(ledger.accounts, ledger.types, ledger.classes).select("account_id")

    def shifts(key: tuple, rows: Iterator[tuple]) -> Iterator[tuple]:
        series = [0] * n_months
        for _, month, amount in rows:
            series[month] = int(amount.scaleb(2))
        levels = [(start, Decimal(level).scaleb(-2)) for start, level in best_stretches(series, penalty)]
        for (_, old), (start, new) in zip(levels, levels[1:]):
            yield *key, months[start], old, new

    return in_sorted_groups(
        sums.join(chart, "account_id", "left_semi"), ["account_id"], ["month"], shifts,
        {"account_id": "bigint", "month": "date", "old_level": "decimal(22,2)", "new_level": "decimal(22,2)"},
    )


def best_stretches(series: list[int], penalty: float) -> list[tuple[int, int]]:
    """The start and level of each stretch of the best way to cut a series; none if it can't be cut.

    Costs are whole numbers, since all are multiplied by the same factors: equal costs are equal.
    """
    n = len(series)
    if n < 2 * LEAST_MONTHS:
        return []
    weight = Fraction(str(penalty))
    each = weight.numerator * sum(abs(b - a) for a, b in zip(series, series[1:]))
    scale = weight.denominator * (n - 1)
    # By length of the beginning: its cost, number of stretches, and their starts and levels.
    best: list[tuple | None] = [(0, 0, ())] + [None] * n
    for start in range(n - LEAST_MONTHS + 1):
        if best[start] is None:
            continue
        cost, count, starts = best[start]
        ordered: list[int] = []
        distance = 0  # of all values from the median
        for end in range(start, n):
            value, size = series[end], end - start
            if size:
                # Any place between the two middle values is equally near to all, so only a value beyond them adds.
                low, high = ordered[(size - 1) // 2], ordered[size // 2]
                distance += low - value if value < low else value - high if value > high else 0
            insort(ordered, value)
            if size + 1 >= LEAST_MONTHS:
                total = cost + distance * scale + each
                held = best[end + 1]
                if held is None or total <= held[0]:
                    found = total, count + 1, (*starts, (start, ordered[size // 2]))
                    # Levels follow from the starts, so they never decide.
                    if held is None or found < held:
                        best[end + 1] = found
    return list(best[n][2])
