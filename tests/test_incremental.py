"""Incremental and streaming jobs: equal to the batch result after every run, and
restartable at any point without losing rows or counting them twice."""

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from ledgerlens.operators.series import daily_net_changes, month_end_class_totals
from ledgerlens.operators.totals import class_totals_by_company
from ledgerlens.plans import jobs
from ledgerlens.plans.incremental import daily_table, incremental_month_end_refresh, merge_daily_net_changes, upsert_account_balances
from ledgerlens.sources.tables import Ledger, read_ledger
from ledgerlens.streaming.feeds import class_totals_stream, daily_net_changes_stream, movement_stream


def _bag(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _until(movements: DataFrame, *date: int) -> DataFrame:
    return movements.where(F.col("loaded_at") < F.lit(datetime(*date, tzinfo=timezone.utc)))


def test_merge_daily_net_changes_equals_batch_and_repeats_are_noops(spark, sf_small, tmp_path):
    ledger = read_ledger(spark, sf_small)
    path = str(tmp_path / "daily")
    early = _until(ledger.movements, 2022, 1, 1)
    for movements in (early, early, ledger.movements, ledger.movements):
        assert _bag(merge_daily_net_changes(spark, movements, path)) == _bag(daily_net_changes(movements))
    assert daily_table(spark, path).last()[0] == 2


@pytest.mark.parametrize("stored", [False, True])
def test_a_stopped_merge_resumes_with_more_days_pending(spark, sf_small, tmp_path, monkeypatch, stored):
    ledger = read_ledger(spark, sf_small)
    path = str(tmp_path / "daily")
    merge_daily_net_changes(spark, _until(ledger.movements, 2021, 1, 1), path)
    write = DataFrameWriter.parquet

    def stopped(self, target, *args, **options):
        if stored:  # stopped right after the batch was written
            write(self, target, *args, **options)
        raise InterruptedError

    monkeypatch.setattr(DataFrameWriter, "parquet", stopped)
    with pytest.raises(InterruptedError):
        merge_daily_net_changes(spark, _until(ledger.movements, 2022, 1, 1), path)
    monkeypatch.undo()
    assert _bag(merge_daily_net_changes(spark, ledger.movements, path)) == _bag(daily_net_changes(ledger.movements))


def test_rows_added_to_a_merged_day_are_merged(spark, sf_small, tmp_path):
    ledger = read_ledger(spark, sf_small)
    noon = datetime(2022, 3, 1, 12, tzinfo=timezone.utc)
    day = _until(ledger.movements, 2022, 1, 1).withColumn("loaded_at", F.lit(noon))
    later = day.limit(50).withColumn("loaded_at", F.lit(noon + timedelta(hours=1)))
    merge_daily_net_changes(spark, day, str(tmp_path / "daily"))
    upsert_account_balances(spark, day, ledger.accounts, str(tmp_path / "balances"))
    both = day.union(later)
    assert _bag(merge_daily_net_changes(spark, both, str(tmp_path / "daily"))) == _bag(daily_net_changes(both))
    known = both.join(ledger.accounts.select("account_id"), "account_id", "left_semi")
    want = known.groupBy("account_id").agg(F.sum("amount").cast("decimal(22,2)"), F.count("*"), F.max("loaded_at"))
    assert _bag(upsert_account_balances(spark, both, ledger.accounts, str(tmp_path / "balances"))) == _bag(want)


def test_month_end_refresh_tracks_the_growing_feed(spark, sf_small, tmp_path):
    ledger = read_ledger(spark, sf_small)
    path = str(tmp_path / "month_end")
    for movements in (_until(ledger.movements, 2021, 1, 1), _until(ledger.movements, 2024, 6, 1), ledger.movements, ledger.movements):
        grown = Ledger(movements, ledger.accounts, ledger.types, ledger.classes)
        assert _bag(incremental_month_end_refresh(spark, grown, path)) == _bag(month_end_class_totals(grown))


def test_streams_restart_from_checkpoint_without_double_counting(spark, sf_small, tmp_path):
    ledger = read_ledger(spark, sf_small)
    feed = str(tmp_path / "feed")
    early = _until(ledger.movements, 2023, 1, 1)
    late = ledger.movements.where(F.col("loaded_at") >= F.lit(datetime(2023, 1, 1, tzinfo=timezone.utc)))
    seen = None
    for part in (early, late):  # the second run starts on the same checkpoints and reads only the new files
        part.coalesce(1).write.mode("append").parquet(feed)
        seen = part if seen is None else seen.union(part)
        stream = movement_stream(spark, feed)
        table, query = daily_net_changes_stream(spark, stream, str(tmp_path / "daily"), str(tmp_path / "ck_daily"))
        query.awaitTermination()
        totals, query = class_totals_stream(spark, stream, ledger, str(tmp_path / "tot"), str(tmp_path / "ck_tot"))
        query.awaitTermination()
        want = daily_net_changes(seen)
        assert _bag(table.read().select(*want.columns)) == _bag(want)
        want = class_totals_by_company(Ledger(seen, ledger.accounts, ledger.types, ledger.classes))
        assert _bag(totals.read().select(*want.columns)) == _bag(want)


@pytest.mark.parametrize("rows", [None, 0])
def test_streaming_jobs_read_a_folder_of_files_and_an_empty_feed(spark, sf_small, tmp_path, rows):
    for name in ("ledger_accounts", "account_types", "account_classes", "daily_movements"):
        table = spark.read.parquet(f"{sf_small}/{name}.parquet")
        if name == "daily_movements" and rows is not None:
            table = table.limit(rows)
        table.repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    for name in ("streaming_daily_net_changes", "streaming_daily_load_volume", "streaming_class_totals"):
        got = getattr(jobs, name)(spark, str(tmp_path))
        if rows == 0:
            assert got.count() == 0
        else:
            assert _bag(got) == _bag(getattr(jobs, name)(spark, sf_small)) != []
