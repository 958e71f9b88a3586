"""Seasons of made-up series, and the laws of a shortened history."""

from datetime import date

import numpy as np
from mini_ledger import mini_ledger
from pyspark.sql import functions as F

from ledgerlens.operators.seasons import seasonal_movement_pattern, trend_and_season
from ledgerlens.plans.archiving import archive_old_movements


def test_trend_season_and_an_outlier_are_told_apart():
    months = np.arange(96)
    trend, season = 1000 - 4.0 * months, 200 * np.sin(2 * np.pi * months / 12)
    series = trend + season
    series[40] += 5000
    found_trend, found_season = trend_and_season(series)
    assert np.abs(found_trend - trend).max() < 25 and np.abs(found_season - season).max() < 25
    assert abs((series - found_trend - found_season)[40] - 5000) < 50


def test_seasonal_parts_add_up(spark):
    moves = [(8, f"{2020 + m // 12}-{m % 12 + 1:02d}-15", str(100 + 50 * (m % 12 == 11))) for m in range(48) if m != 5]
    moves += [(11, "2020-01-01", "5"), (11, "2021-11-30", "5"), (8, None, "1"), (8, "2020-01-01", None)]  # 23 months show no season
    rows = seasonal_movement_pattern(mini_ledger(spark, moves=moves)).collect()
    assert len(rows) == 48 and {(r.company_id, r.class_id) for r in rows} == {(1, 1)}
    assert all(abs(float(r.amount) - r.trend - r.season - r.rest) < 1e-6 for r in rows)
    assert all((r.season > 30) == (r.month.month == 12) for r in rows)


def test_a_shortened_history_keeps_later_balances_and_can_be_shortened_again(spark, tmp_path):
    moves = [(2, "2024-01-01", "5"), (2, "2024-01-01", "5"), (2, "2024-01-10", "-10"), (3, "2024-01-09", None), (None, "2024-01-02", "3"), (99, "2024-01-02", "4"), (2, "2024-01-11", "7"), (4, None, "8")]
    movements = mini_ledger(spark, moves=moves).movements
    short = archive_old_movements(movements, date(2024, 1, 10), str(tmp_path / "a"))
    again = archive_old_movements(short, date(2024, 1, 10), str(tmp_path / "b"))
    assert sorted(map(repr, again.drop("kind").collect())) == sorted(map(repr, short.drop("kind").collect()))
    assert {(r.account_id, r.amount if r.amount is None else int(r.amount)) for r in short.where("kind = 'opening'").collect()} == {(2, 0), (3, None), (None, 3), (99, 4)}
    assert spark.read.parquet(str(tmp_path / "a" / "archive")).count() == 6
    for cutoff in ("2024-01-10", "2024-01-11"):
        before, after = (m.where(F.col("entry_date") <= cutoff).groupBy("account_id").agg(F.sum("amount")).collect() for m in (movements, short))
        assert sorted(before, key=str) == sorted(after, key=str)
