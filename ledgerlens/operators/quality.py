"""Feed quality: usable rows, quarantined rows, re-deliveries and lost amounts."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.columns import money, utc_date
from ledgerlens.operators.chart import chart_of_accounts
from ledgerlens.operators.totals import class_total_columns
from ledgerlens.sources.tables import Ledger

MOVEMENT_COLUMNS = ("account_id", "entry_date", "amount", "loaded_at")
CLEAN = "ok"


def checked_movements(movements: DataFrame, accounts: DataFrame) -> DataFrame:
    """Every movement row with ``reason``: the first failed test, or 'ok'.

    Tests in order: 'null_account', 'unknown_account', 'null_date',
    'null_amount'. The existence test is a join on ``account_id``; AQE
    broadcasts the account keys when they are small and splits the hot
    account's partition otherwise.
    """
    known = accounts.select("account_id", F.lit(True).alias("_known"))
    joined = movements.join(known, "account_id", "left")
    reason = (
        F.when(F.col("account_id").isNull(), F.lit("null_account"))
        .when(F.col("_known").isNull(), F.lit("unknown_account"))
        .when(F.col("entry_date").isNull(), F.lit("null_date"))
        .when(F.col("amount").isNull(), F.lit("null_amount"))
        .otherwise(F.lit(CLEAN))
    )
    return joined.select(*MOVEMENT_COLUMNS, reason.alias("reason"))


def quarantine_movements(movements: DataFrame, accounts: DataFrame) -> DataFrame:
    """Rows that reports cannot use, each with the first reason it fails."""
    return checked_movements(movements, accounts).where(F.col("reason") != CLEAN)


def clean_movements(movements: DataFrame, accounts: DataFrame) -> DataFrame:
    """Rows usable by reports; exact repeats are all kept, since each is a posting."""
    return checked_movements(movements, accounts).where(F.col("reason") == CLEAN).select(*MOVEMENT_COLUMNS)


def duplicate_movement_rows(movements: DataFrame) -> DataFrame:
    """Distinct full rows delivered two or more times, with their number of copies."""
    return (
        movements.groupBy(*MOVEMENT_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def orphaned_amounts(ledger: Ledger) -> DataFrame:
    """Amounts every report loses because the account, its type or its class is missing.

    Movements are first summed per account (NULL account included), so the
    chart lookups run on one row per account.
    """
    per_account = ledger.movements.groupBy("account_id").agg(
        F.sum("amount").alias("amount"), F.count(F.lit(1)).alias("rows")
    )
    types = F.broadcast(ledger.types.select("type_id", F.col("class_id").alias("_type_class"), F.lit(True).alias("_type_ok")))
    classes = F.broadcast(ledger.classes.select(F.col("class_id").alias("_type_class"), F.lit(True).alias("_class_ok")))
    accounts = ledger.accounts.select("account_id", "company_id", "type_id", F.lit(True).alias("_acc_ok"))
    joined = (
        per_account.join(accounts, "account_id", "left")
        .join(types, "type_id", "left")
        .join(classes, "_type_class", "left")
    )
    reason = (
        F.when(F.col("account_id").isNull(), F.lit("null_account"))
        .when(F.col("_acc_ok").isNull(), F.lit("unknown_account"))
        .when(F.col("_type_ok").isNull(), F.lit("unknown_type"))
        .when(F.col("_class_ok").isNull(), F.lit("unknown_class"))
    )
    return (
        joined.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .groupBy("company_id", "reason")
        .agg(money(F.sum("amount")).alias("amount"), F.sum("rows").cast("bigint").alias("rows"))
    )


def late_movements(movements: DataFrame, lag_days: int) -> DataFrame:
    """Rows that arrived more than ``lag_days`` days after their entry date."""
    if lag_days < 0:
        raise ValueError("lag_days must be non-negative")
    delay = F.datediff(utc_date("loaded_at"), F.col("entry_date"))
    return (
        movements.where(F.col("entry_date").isNotNull())
        .withColumn("delay_days", delay.cast("int"))
        .where(F.col("delay_days") > lag_days)
    )


def restated_months(ledger: Ledger, close_at: datetime) -> DataFrame:
    """How much rows loaded after ``close_at`` changed each company's entry months."""
    close = F.lit(close_at).cast("timestamp")
    late = ledger.movements.where(
        (F.col("loaded_at") > close)
        & F.col("entry_date").isNotNull()
        & (F.col("entry_date") <= utc_date(close))
        & F.col("account_id").isNotNull()
    )
    per = late.groupBy("account_id", F.trunc("entry_date", "month").alias("month")).agg(
        F.sum("amount").alias("balance"), F.count(F.lit(1)).alias("rows")
    )
    chart = chart_of_accounts(ledger.accounts, ledger.types, ledger.classes).where(F.col("company_id").isNotNull())
    return (
        chart.join(per, "account_id", "inner")
        .groupBy("company_id", "month")
        .agg(*class_total_columns(), F.sum("rows").cast("bigint").alias("rows"))
    )
