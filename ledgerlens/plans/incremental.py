"""Incremental jobs: tables kept current by adding newly arrived movements.

A run reads only rows loaded after the latest load time that its table has absorbed (a pushed-down
filter on the arrival column, which prunes whole row groups of a feed written in arrival order).
It aggregates them and adds them as one more batch, so it never touches what is stored. The
load time is stored in the batch itself, so both appear together, and a run that stopped before
that changed nothing (see ``BatchTable``).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.columns import CLASS_COLUMNS, class_amount, money, utc_date
from ledgerlens.operators.chart import chart_of_accounts
from ledgerlens.operators.series import daily_net_changes
from ledgerlens.sources.batch_table import BatchTable
from ledgerlens.sources.tables import Ledger

DAILY_COLUMNS = "account_id bigint, entry_date date, amount decimal(22,2), rows bigint"


def load_day() -> F.Column:
    return utc_date("loaded_at")


def month_key(d: str | F.Column) -> F.Column:
    """``yyyymm`` as an int: the partition key of month-partitioned tables."""
    c = F.col(d) if isinstance(d, str) else d
    return (F.year(c) * 100 + F.month(c)).cast("int")


def _absorb(table: BatchTable, movements: DataFrame, to_batch: Callable[[DataFrame], DataFrame]) -> None:
    """Add all rows loaded since the table's last batch as the next one.

    Load times count to the microsecond: rows that arrive later on a day that was absorbed are
    new, too.
    """
    number, until = table.last()
    rows = movements if until is None else movements.where(F.col("loaded_at") > _at_micros(until))
    latest = rows.agg(F.unix_micros(F.max("loaded_at"))).first()[0]
    if latest is not None:
        table.write(to_batch(rows.where(F.col("loaded_at") <= _at_micros(latest))), number + 1, latest)


def _at_micros(micros: int) -> F.Column:
    """A timestamp literal from microseconds since the epoch (folds to a constant,
    so the comparison is pushed into the scan)."""
    return F.timestamp_micros(F.lit(micros))


def daily_table(spark: SparkSession, path: str) -> BatchTable:
    """Net changes by account and entry date."""
    return BatchTable(spark, path, DAILY_COLUMNS, ["account_id", "entry_date"])


def merge_daily_net_changes(spark: SparkSession, movements: DataFrame, path: str) -> DataFrame:
    """Merge every row that has arrived since the last run into the compacted
    (account, entry date) table."""
    table = daily_table(spark, path)
    _absorb(table, movements, daily_net_changes)
    return table.read()


def upsert_account_balances(spark: SparkSession, movements: DataFrame, accounts: DataFrame, path: str) -> DataFrame:
    """Merge every row that has arrived since the last run into the per-account
    balance table."""
    table = BatchTable(spark, path, "account_id bigint, balance decimal(22,2), rows bigint, last_loaded_at timestamp", ["account_id"])

    def to_batch(rows: DataFrame) -> DataFrame:
        per_account = rows.where(F.col("account_id").isNotNull()).groupBy("account_id").agg(
            F.sum("amount").alias("balance"), F.count(F.lit(1)).alias("rows"), F.max("loaded_at").alias("last_loaded_at")
        )
        return per_account.join(accounts.select("account_id"), "account_id", "left_semi")

    _absorb(table, movements, to_batch)
    return table.read()


CLASS_NAMES = [name for name, _ in CLASS_COLUMNS]


def _monthly_class_changes(ledger: Ledger, rows: DataFrame) -> DataFrame:
    """Per (company, month end): six class sums of ``rows`` (0 when none)."""
    per = (
        rows.where(F.col("account_id").isNotNull() & F.col("entry_date").isNotNull())
        .groupBy("account_id", F.last_day("entry_date").alias("month_end"))
        .agg(F.sum("amount").alias("balance"))
    )
    chart = chart_of_accounts(ledger.accounts, ledger.types, ledger.classes).where(F.col("company_id").isNotNull())
    joined = chart.select("account_id", "company_id", "class_id").join(per, "account_id", "inner")
    return joined.groupBy("company_id", "month_end").agg(
        *[F.coalesce(F.sum(class_amount("class_id", "balance", key)), F.lit(0)).alias(n) for n, key in CLASS_COLUMNS]
    )


def incremental_month_end_refresh(spark: SparkSession, ledger: Ledger, path: str) -> DataFrame:
    """Bring the month-end class totals up to date with the rows loaded since the last run.

    Stored are the changes of the company-months that rows arrived for. The totals are running
    sums over a company's months, so a late row moves its own month end and all later ones.
    """
    columns = ", ".join(["company_id int", "month_end date", *(f"{n} decimal(38,2)" for n in CLASS_NAMES)])
    table = BatchTable(spark, path, columns, ["company_id", "month_end"])
    _absorb(table, ledger.movements, lambda rows: _monthly_class_changes(ledger, rows))
    monthly = table.read()
    bounds = monthly.groupBy("company_id").agg(F.min("month_end").alias("_a"), F.max("month_end").alias("_b"))
    grid = bounds.select(
        "company_id",
        F.explode(F.sequence(F.trunc("_a", "month"), F.trunc("_b", "month"), F.expr("interval 1 month"))).alias("_m"),
    ).select("company_id", F.last_day("_m").alias("month_end"))
    w = Window.partitionBy("company_id").orderBy("month_end").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return grid.join(monthly, ["company_id", "month_end"], "left").select(
        "company_id", "month_end", *[money(F.sum(F.coalesce(F.col(n), F.lit(0))).over(w)).alias(n) for n in CLASS_NAMES]
    )
