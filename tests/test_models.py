"""Forecast, type prediction and behaviour clusters: known answers and held-out accuracy."""

from datetime import date, datetime, timezone
from decimal import Decimal

from pyspark.sql import functions as F
from ledgerlens.operators.forecast import forecast_month_end_cash
from ledgerlens.operators.type_prediction import known_type_accounts, predict_types, train_type_model
from ledgerlens.sources.schemas import ACCOUNT_CLASSES, ACCOUNT_TYPES, DAILY_MOVEMENTS, LEDGER_ACCOUNTS
from ledgerlens.sources.tables import Ledger, read_ledger

T0 = datetime(2024, 1, 1, tzinfo=timezone.utc)


def _ledger(spark, moves, accounts, types):
    return Ledger(
        movements=spark.createDataFrame(moves, DAILY_MOVEMENTS),
        accounts=spark.createDataFrame(accounts, LEDGER_ACCOUNTS),
        types=spark.createDataFrame(types, ACCOUNT_TYPES),
        classes=spark.createDataFrame([(3, "Assets"), (6, "Equity")], ACCOUNT_CLASSES),
    )


def test_forecast_continues_a_straight_line_exactly(spark):
    # Made-up ledger: cash grows by 100, 110, 120, ... each month for two years.
    moves = []
    for i in range(24):
        y, m = 2022 + i // 12, i % 12 + 1
        moves.append((1, date(y, m, 15), Decimal(100 + 10 * i), T0))
        moves.append((2, date(y, m, 15), Decimal(100 + 10 * i), T0))
    ledger = _ledger(spark, moves, [(1, "1000", "Cash", 30, 1), (2, "3000", "Capital", 60, 1)], [(30, "Cash and Bank", 3), (60, "Equity", 6)])
    got = {
        (r.measure, r.month_end): r.forecast
        for r in forecast_month_end_cash(ledger, horizon=3).collect()
    }
    last = sum(100 + 10 * i for i in range(24))
    expect = [last + sum(100 + 10 * (24 + k) for k in range(h)) for h in (1, 2, 3)]
    for measure in ("cash", "asset", "equity"):
        assert [got[(measure, d)] for d in (date(2024, 1, 31), date(2024, 2, 29), date(2024, 3, 31))] == [
            Decimal(v).quantize(Decimal("0.01")) for v in expect
        ]


def test_type_prediction_held_out_accuracy(spark, sf_small):
    ledger = read_ledger(spark, sf_small)
    known = known_type_accounts(ledger.accounts, ledger.types, ledger.classes)
    train = known.where(F.xxhash64("account_id") % 5 != 0)
    held = known.where(F.xxhash64("account_id") % 5 == 0)
    model = train_type_model(train)
    scored = predict_types(model, held)
    n = scored.count()
    right = scored.where(F.col("predicted_type_id") == F.col("type_id")).count()
    majority = held.groupBy("type_id").count().agg(F.max("count")).collect()[0][0]
    assert n > 20
    assert right / n > max(0.6, majority / n + 0.2)
