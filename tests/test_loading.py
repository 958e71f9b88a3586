"""Loads report what they kept and rejected, and accept an empty feed."""

from datetime import date, datetime, timezone
from decimal import Decimal

from mini_ledger import mini_ledger

from ledgerlens.plans import loading
from ledgerlens.sources.schemas import DAILY_MOVEMENTS, STATEMENT_REQUESTS


def test_counts_of_a_load(spark, tmp_path):
    t = datetime(2024, 3, 1, tzinfo=timezone.utc)
    day, one = date(2024, 1, 1), Decimal(1)
    rows = [(2, day, one, t), (2, day, one, t), (None, day, one, t), (999, day, one, t), (2, None, one, t), (2, day, None, t)]
    out = str(tmp_path)
    counts = loading.write_checked_movements(spark.createDataFrame(rows, DAILY_MOVEMENTS), mini_ledger(spark).accounts, out)
    assert counts == {"read": 6, "kept": 2, "rejected": 4}
    assert loading.load_counts(spark, out).first().asDict() == counts
    assert loading.clean_movements_table(spark, out).count() == 2
    assert loading.quarantine_table(spark, out).count() == 4


def test_empty_feeds_load(spark, tmp_path):
    empty = spark.createDataFrame([], DAILY_MOVEMENTS)
    out = str(tmp_path)
    assert loading.write_checked_movements(empty, mini_ledger(spark).accounts, out) == {"read": 0, "kept": 0, "rejected": 0}
    assert loading.clean_movements_table(spark, out).count() == 0
    assert loading.write_daily_net_changes(empty, out).count() == 0
    assert loading.write_validated_requests(spark.createDataFrame([], STATEMENT_REQUESTS), out).count() == 0
