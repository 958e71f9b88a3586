"""Time series over the ledger: per day, per month and per year.

Every series first compacts the facts to one row per account and period with
a map-side partial aggregate, so the hot account is reduced before any
shuffle. Running balances are windows partitioned by account (or company)
and ordered by period: a partition holds at most one row per day of the
entry-date span, which does not grow with the data.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.columns import (
    CLASS_COLUMNS,
    COST,
    EXPENSE,
    INCOME,
    RESULT_CLASSES,
    class_amount,
    money,
    result_label,
)
from ledgerlens.functions.params import parse_as_of
from ledgerlens.operators.chart import chart_of_accounts
from ledgerlens.operators.totals import class_total_columns
from ledgerlens.sources.tables import Ledger

RUNNING = Window.unboundedPreceding, Window.currentRow


def daily_net_changes(movements: DataFrame) -> DataFrame:
    """One net change per account and entry date (both non-NULL), with its row count."""
    return (
        movements.where(F.col("account_id").isNotNull() & F.col("entry_date").isNotNull())
        .groupBy("account_id", "entry_date")
        .agg(money(F.sum("amount")).alias("amount"), F.count(F.lit(1)).alias("rows"))
    )


def _known_account_periods(movements: DataFrame, accounts: DataFrame, period: Column, name: str) -> DataFrame:
    per = (
        movements.where(F.col("account_id").isNotNull() & F.col("entry_date").isNotNull())
        .groupBy("account_id", period.alias(name))
        .agg(F.coalesce(F.sum("amount"), F.lit(0)).alias("change"))
    )
    return per.join(accounts.select("account_id"), "account_id", "left_semi")


def account_daily_balances(movements: DataFrame, accounts: DataFrame) -> DataFrame:
    """Day change and running balance of each known account on every day it moved."""
    per_day = _known_account_periods(movements, accounts, F.col("entry_date"), "entry_date")
    w = Window.partitionBy("account_id").orderBy("entry_date").rowsBetween(*RUNNING)
    return per_day.select(
        "account_id",
        "entry_date",
        money("change").alias("day_change"),
        money(F.sum("change").over(w)).alias("balance"),
    )


def account_month_end_balances(movements: DataFrame, accounts: DataFrame) -> DataFrame:
    """Month change and closing balance of each known account for every month it moved."""
    per_month = _known_account_periods(movements, accounts, F.last_day("entry_date"), "month_end")
    w = Window.partitionBy("account_id").orderBy("month_end").rowsBetween(*RUNNING)
    return per_month.select(
        "account_id",
        "month_end",
        money("change").alias("month_change"),
        money(F.sum("change").over(w)).alias("balance"),
    )


def account_period_rollforward(ledger: Ledger, date_from: date | str, date_to: date | str) -> DataFrame:
    """Opening balance, period movement and closing balance of every counted account."""
    start, end = parse_as_of(date_from), parse_as_of(date_to)
    if start is None or end is None or start > end:
        raise ValueError("a roll-forward needs date_from <= date_to")
    rows = ledger.movements.where(F.col("account_id").isNotNull() & (F.col("entry_date") <= F.lit(end)))
    sums = rows.groupBy("account_id").agg(
        F.coalesce(F.sum(F.when(F.col("entry_date") < F.lit(start), F.col("amount"))), F.lit(0)).alias("opening"),
        F.coalesce(F.sum(F.when(F.col("entry_date") >= F.lit(start), F.col("amount"))), F.lit(0)).alias("period_change"),
    )
    chart = chart_of_accounts(ledger.accounts, ledger.types, ledger.classes)
    return chart.join(sums, "account_id", "inner").select(
        "account_id",
        "company_id",
        "class_id",
        money("opening").alias("opening"),
        money("period_change").alias("period_change"),
        money(F.col("opening") + F.col("period_change")).alias("closing"),
    )


def company_class_periods(ledger: Ledger, period: Column, name: str, movements: DataFrame | None = None) -> DataFrame:
    """Per (account, period) sums joined to the chart: company, class, amount, rows.

    Undated rows are left out. ``movements`` defaults to the ledger's facts.
    """
    facts = ledger.movements if movements is None else movements
    per = (
        facts.where(F.col("account_id").isNotNull() & F.col("entry_date").isNotNull())
        .groupBy("account_id", period.alias(name))
        .agg(F.sum("amount").alias("balance"), F.count(F.lit(1)).alias("rows"))
    )
    chart = chart_of_accounts(ledger.accounts, ledger.types, ledger.classes)
    return chart.join(per, "account_id", "inner").select("company_id", "class_id", name, "balance", "rows")


def _net_columns() -> list[Column]:
    income = F.coalesce(F.sum(class_amount("class_id", "balance", INCOME)), F.lit(0))
    cost = F.coalesce(F.sum(class_amount("class_id", "balance", COST)), F.lit(0))
    expense = F.coalesce(F.sum(class_amount("class_id", "balance", EXPENSE)), F.lit(0))
    return [money(income - cost - expense).alias("net_result")]


def monthly_net_result(ledger: Ledger) -> DataFrame:
    """Profit or loss earned per company and calendar month (given as its first day)."""
    per = company_class_periods(ledger, F.trunc("entry_date", "month"), "month").where(
        F.col("company_id").isNotNull() & F.col("class_id").isin(*RESULT_CLASSES)
    )
    return (
        per.groupBy("company_id", "month")
        .agg(*_net_columns())
        .withColumn("label", result_label("net_result"))
    )


def _dense_periods(bounds: DataFrame, start: str, end: str, step: str, name: str) -> DataFrame:
    """Explode each company's [start, end] range into one row per period."""
    return bounds.select(
        "company_id", F.explode(F.sequence(F.col(start), F.col(end), F.expr(f"interval 1 {step}"))).alias(name)
    )


def month_end_class_totals(ledger: Ledger, movements: DataFrame | None = None) -> DataFrame:
    """Cumulative class totals of each company at every month end of its span."""
    per = company_class_periods(ledger, F.trunc("entry_date", "month"), "month", movements).where(
        F.col("company_id").isNotNull()
    )
    monthly = per.groupBy("company_id", "month").agg(*class_total_columns())
    bounds = monthly.groupBy("company_id").agg(F.min("month").alias("first"), F.max("month").alias("last"))
    grid = _dense_periods(bounds, "first", "last", "month", "month")
    dense = grid.join(monthly, ["company_id", "month"], "left")
    w = Window.partitionBy("company_id").orderBy("month").rowsBetween(*RUNNING)
    return dense.select(
        "company_id",
        F.last_day("month").alias("month_end"),
        *[money(F.sum(F.coalesce(F.col(n), F.lit(0))).over(w)).alias(n) for n, _ in CLASS_COLUMNS],
    )


def retained_earnings_rollforward(ledger: Ledger) -> DataFrame:
    """Result brought forward, the year's result and the result carried forward."""
    per = company_class_periods(ledger, F.year("entry_date"), "year").where(
        F.col("company_id").isNotNull() & F.col("class_id").isin(*RESULT_CLASSES)
    )
    yearly = per.groupBy("company_id", "year").agg(*_net_columns())
    bounds = yearly.groupBy("company_id").agg(F.min("year").alias("first"), F.max("year").alias("last"))
    grid = bounds.select("company_id", F.explode(F.sequence("first", "last")).alias("year"))
    dense = grid.join(yearly, ["company_id", "year"], "left").withColumn(
        "year_result", F.coalesce(F.col("net_result"), F.lit(0))
    )
    w = Window.partitionBy("company_id").orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    out = dense.withColumn("opening", F.coalesce(F.sum("year_result").over(w), F.lit(0)))
    return out.select(
        "company_id",
        F.col("year").cast("int"),
        money("opening").alias("opening"),
        money("year_result").alias("year_result"),
        money(F.col("opening") + F.col("year_result")).alias("closing"),
    )


def unbalanced_company_days(ledger: Ledger) -> DataFrame:
    """Company-days whose postings do not balance, with that day's counted rows."""
    per = company_class_periods(ledger, F.col("entry_date"), "entry_date").where(F.col("company_id").isNotNull())
    signs = {3: 1, 4: -1, 6: -1, 1: -1, 2: 1, 5: 1}
    signed = F.lit(0)
    for key, sign in signs.items():
        signed = signed + F.lit(sign) * class_amount("class_id", F.coalesce(F.col("balance"), F.lit(0)), key)
    days = per.groupBy("company_id", "entry_date").agg(
        money(F.sum(signed)).alias("imbalance"), F.sum("rows").alias("rows")
    )
    return days.where(F.col("imbalance") != 0).select("company_id", "entry_date", "imbalance", F.col("rows").cast("bigint"))
