"""Structured Streaming jobs over the movement feed.

The feed is a folder that receives Parquet files in arrival order, or a single
file; a stream reads it with the declared movement schema.
Each micro-batch is aggregated (a partial aggregate, so the hot account is
reduced inside each task) and written to a ``BatchTable`` under the micro-batch
id. The stream's checkpoint records which files each batch read; after a restart
Spark replays an unfinished batch with the same id, which replaces itself in the
table. So the output is exactly-once without keeping the running totals a second
time in the state store, and rows that arrive years late simply add to their day
or month like any other row.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.columns import CLASS_COLUMNS, class_amount, utc_date
from ledgerlens.operators.bursts import bursts_by_day
from ledgerlens.operators.chart import chart_of_accounts
from ledgerlens.operators.series import daily_net_changes
from ledgerlens.plans.incremental import daily_table
from ledgerlens.sources.batch_table import BatchTable
from ledgerlens.sources.schemas import DAILY_MOVEMENTS
from ledgerlens.sources.tables import Ledger

CLASS_NAMES = [name for name, _ in CLASS_COLUMNS]


def movement_stream(spark: SparkSession, feed: str, files_per_trigger: int | None = None) -> DataFrame:
    """The movement feed as a stream: the files in the folder ``feed``, or that one file."""
    reader = spark.readStream.schema(DAILY_MOVEMENTS)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    # As a pattern that only the feed matches: Spark streams a single file in no other way.
    return reader.parquet(f"{feed[:-1]}[{feed[-1]}]")


def run_into_table(stream: DataFrame, table: BatchTable, to_batch: Callable[[DataFrame], DataFrame], checkpoint: str, available_now: bool = True):
    """Start ``stream`` so that each micro-batch is aggregated by ``to_batch``
    and written to ``table`` under its batch id. Returns the running query."""

    def store(df: DataFrame, batch_id: int) -> None:
        table.write(to_batch(df), batch_id)

    writer = stream.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def daily_net_changes_stream(spark: SparkSession, stream: DataFrame, path: str, checkpoint: str, available_now: bool = True):
    """Keep the per-account, per-day net change table current from the stream."""
    table = daily_table(spark, path)
    return table, run_into_table(stream, table, daily_net_changes, checkpoint, available_now)


def daily_load_volume_stream(
    spark: SparkSession, stream: DataFrame, accounts: DataFrame, path: str, checkpoint: str, available_now: bool = True
):
    """Rows and amounts per company and UTC arrival day, unknown accounts under NULL."""
    table = BatchTable(spark, path, "company_id int, load_day date, rows bigint, amount decimal(22,2)", ["company_id", "load_day"])
    owners = accounts.select("account_id", "company_id")

    def to_batch(df: DataFrame) -> DataFrame:
        per_account = df.groupBy("account_id", utc_date("loaded_at").alias("load_day")).agg(
            F.count(F.lit(1)).alias("rows"), F.sum("amount").alias("amount")
        )
        with_owner = per_account.join(owners, "account_id", "left")
        return with_owner.groupBy("company_id", "load_day").agg(F.sum("rows").alias("rows"), F.sum("amount").alias("amount"))

    return table, run_into_table(stream, table, to_batch, checkpoint, available_now)


def class_totals_stream(spark: SparkSession, stream: DataFrame, ledger: Ledger, path: str, checkpoint: str, available_now: bool = True):
    """Every company's six class totals over all rows seen so far."""
    table = BatchTable(spark, path, ", ".join(["company_id int", *(f"{n} decimal(22,2)" for n in CLASS_NAMES)]), ["company_id"])
    chart = chart_of_accounts(ledger.accounts, ledger.types, ledger.classes).where(F.col("company_id").isNotNull())
    chart = chart.select("account_id", "company_id", "class_id")

    def to_batch(df: DataFrame) -> DataFrame:
        per_account = df.where(F.col("account_id").isNotNull()).groupBy("account_id").agg(F.sum("amount").alias("balance"))
        joined = per_account.join(chart, "account_id", "inner")
        return joined.groupBy("company_id").agg(
            *[F.coalesce(F.sum(class_amount("class_id", "balance", key)), F.lit(0)).alias(n) for n, key in CLASS_COLUMNS]
        )

    return table, run_into_table(stream, table, to_batch, checkpoint, available_now)


def posting_bursts_stream(
    spark: SparkSession, stream: DataFrame, accounts: DataFrame, gap: timedelta, path: str, checkpoint: str, available_now: bool = True
):
    """The bursts of each micro-batch by company and UTC day; ``join_bursts`` puts them together."""
    columns = "company_id int, day date, first_at timestamp, last_at timestamp, rows bigint, amount decimal(38,2)"
    table = BatchTable(spark, path, columns, ["company_id", "day"])
    owners = accounts.select("account_id", "company_id")

    def to_batch(df: DataFrame) -> DataFrame:
        arrived = df.join(owners, "account_id", "left").select(
            "company_id", F.col("loaded_at").alias("first_at"), F.col("loaded_at").alias("last_at"), F.lit(1).cast("bigint").alias("rows"), "amount"
        )
        return bursts_by_day(arrived, gap)

    return table, run_into_table(stream, table, to_batch, checkpoint, available_now)
