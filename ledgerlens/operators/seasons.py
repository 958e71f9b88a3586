"""Monthly income, cost and expense, split into trend, yearly season and rest."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.columns import COST, EXPENSE, INCOME, money
from ledgerlens.operators.chart import chart_of_accounts
from ledgerlens.operators.grouped import in_sorted_groups
from ledgerlens.sources.tables import Ledger

YEAR = 12
#: Months that a local regression looks at: for each calendar month's own course in years, and for the trend in months.
SEASON_SPAN, TREND_SPAN = 7, 23


def seasonal_movement_pattern(ledger: Ledger) -> DataFrame:
    """``company_id, class_id, month, amount, trend, season, rest`` for every month of each series.

    There is a series for each company and for income, cost and expense (``class_id`` 1, 2, 5), from
    its first to its last month, 0 where nothing moved. The three parts add up to the amount. The
    season is a pattern that returns every year and may change slowly; a falling trend is a real
    decline, whatever the season. Unusual months weigh little in both and show in the rest.
    Series under two years have no rows, since they show no season.
    """
    chart = chart_of_accounts(ledger.accounts, ledger.types, ledger.classes)
    owners = chart.where(F.col("company_id").isNotNull() & F.col("class_id").isin(INCOME, COST, EXPENSE)).select("account_id", "company_id", "class_id")
    per_account = ledger.movements.where("entry_date is not null and amount is not null").groupBy(
        "account_id", F.trunc("entry_date", "month").alias("month")
    ).agg(F.sum("amount").alias("amount"))
    sums = per_account.join(owners, "account_id").groupBy("company_id", "class_id", "month").agg(money(F.sum("amount")).alias("amount"))
    result = {"company_id": "int", "class_id": "int", "month": "date", "amount": "decimal(22,2)", "trend": "double", "season": "double", "rest": "double"}
    return in_sorted_groups(sums, ["company_id", "class_id"], ["month"], _split, result)


def _split(key: tuple, rows: Iterator[tuple]) -> Iterator[tuple]:
    amounts = {month: amount for *_, month, amount in rows}
    first, last = min(amounts), max(amounts)
    n = YEAR * (last.year - first.year) + last.month - first.month + 1
    if n < 2 * YEAR:
        return
    months = [date(first.year + m // YEAR, m % YEAR + 1, 1) for m in range(first.month - 1, first.month - 1 + n)]
    series = np.array([float(amounts.get(m, 0)) for m in months])
    trend, season = trend_and_season(series)
    for i, month in enumerate(months):
        yield *key, month, amounts.get(month, 0), float(trend[i]), float(season[i]), float(series[i] - trend[i] - season[i])


def trend_and_season(series: np.ndarray, rounds: int = 2, robust_rounds: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Seasonal and trend decomposition by local regression (STL), with weights against outliers.

    The first weights come from medians. An outlier would draw its calendar month towards it in the
    first regression, and that month's other years would then look as unusual as itself.
    """
    n = len(series)
    level = np.array([np.median(series[max(0, i - YEAR // 2) : i + YEAR // 2 + 1]) for i in range(n)])
    usual = np.array([np.median((series - level)[m::YEAR]) for m in range(YEAR)])
    weights = _weights(series - level - usual[np.arange(n) % YEAR])
    trend, season = np.zeros(n), np.zeros(n)
    for _ in range(robust_rounds + 1):
        for _ in range(rounds):
            # Each calendar month's course over the years, one year further at both ends.
            cycle = np.zeros(n + 2 * YEAR)
            for m in range(YEAR):
                own = slice(m, n, YEAR)
                years = np.arange(-1, len(series[own]) + 1)
                cycle[m::YEAR][: len(years)] = local_regression((series - trend)[own], weights[own], SEASON_SPAN, years)
            # What of it is no season is its mean over a year, smoothed.
            level = cycle
            for width in (YEAR, YEAR, 3):
                level = np.convolve(level, np.ones(width) / width, "valid")
            season = cycle[YEAR : YEAR + n] - local_regression(level, np.ones(n), YEAR + 1, np.arange(n))
            trend = local_regression(series - season, weights, TREND_SPAN, np.arange(n))
        weights = _weights(series - trend - season)
    return trend, season


def _weights(rest: np.ndarray) -> np.ndarray:
    """Near 1 for usual values, 0 from six times the median distance on."""
    limit = max(6 * np.median(np.abs(rest)), 0.01)  # differences of less than a cent are rounding errors
    return np.clip(1 - (rest / limit) ** 2, 0, 1) ** 2


def local_regression(values: np.ndarray, weights: np.ndarray, span: int, at: np.ndarray) -> np.ndarray:
    """The weighted line through the ``span`` nearest values, at each place of ``at``."""
    x = np.arange(len(values))
    distance = np.abs(at[:, None] - x)
    reach = np.sort(distance, axis=1)[:, min(span, len(values)) - 1] * max(1, span / len(values)) + 1e-9
    near = np.clip(1 - (distance / (reach[:, None] * 1.001)) ** 3, 0, 1) ** 3
    w = near * np.maximum(weights, 1e-6)
    w /= w.sum(1, keepdims=True)
    center = w @ x
    spread = (w * (x - center[:, None]) ** 2).sum(1)
    slope = np.where(spread > 1e-9, (w * (x - center[:, None])) @ values / np.maximum(spread, 1e-9), 0)
    return w @ values + slope * (at - center)
