"""Class totals, the net result, the equity anchor and the closing total.

Totals are kept as DataFrames (one row per report, or per company) rather than
collected to the driver, so they compose lazily into the statement.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.columns import (
    ASSETS,
    CLASS_COLUMNS,
    COST,
    EQUITY,
    EXPENSE,
    INCOME,
    LIABILITIES,
    class_amount,
    money,
    net_of,
    result_label,
)
from ledgerlens.functions.params import parse_as_of
from ledgerlens.operators.balances import account_balances, account_sums
from ledgerlens.operators.chart import chart_of_accounts
from ledgerlens.operators.scope import company_accounts
from ledgerlens.sources.tables import Ledger

CLASS_TOTAL_NAMES = [name for name, _ in CLASS_COLUMNS]


def class_total_columns(class_id: str = "class_id", amount: str = "balance", rows: str | None = None):
    """Six class totals over grouped rows: 0 for a class without amounts.

    With ``rows`` given, a group with no qualifying row at all (every row count
    zero, or no rows) keeps NULL totals, as the report does for an empty scope.
    """
    cols = []
    for name, key in CLASS_COLUMNS:
        total = F.coalesce(F.sum(class_amount(class_id, amount, key)), F.lit(0))
        if rows is None:
            cols.append(money(total).alias(name))
        else:
            cols.append(money(F.when(F.count(F.lit(1)) > 0, total)).alias(name))
    return cols


def class_totals(balances: DataFrame) -> DataFrame:
    """Exactly one row of six class totals; all NULL if nothing qualifies."""
    return balances.agg(*class_total_columns(rows="rows"))


def net_result(totals: DataFrame) -> DataFrame:
    """Income minus cost minus expense, with its profit-or-loss label."""
    return totals.select(
        net_of("income", "cost", "expense").alias("net_result"),
    ).withColumn("label", result_label("net_result"))


def liabilities_and_equity_total(totals: DataFrame) -> DataFrame:
    """Liability + equity + net result, every missing total counting as 0."""
    net = net_of("income", "cost", "expense")
    return totals.select(
        money(F.coalesce(F.col("liability"), F.lit(0)) + F.coalesce(F.col("equity"), F.lit(0)) + net).alias("total")
    )


def equity_anchor_type(accounts: DataFrame, types: DataFrame, company_id: int | None = None) -> DataFrame:
    """The highest equity type (class 6) with an account in scope, else 0.

    The class table is not consulted, and dates and movements play no part.
    """
    equity_types = F.broadcast(types.where(F.col("class_id") == EQUITY).select("type_id"))
    used = company_accounts(accounts, company_id).select("type_id").join(equity_types, "type_id", "inner")
    return used.agg(F.coalesce(F.max("type_id"), F.lit(0)).cast("int").alias("type_id"))


def equity_anchor_by_company(accounts: DataFrame, types: DataFrame) -> DataFrame:
    """For every company, the equity type its profit-or-loss line is filed under."""
    equity_types = F.broadcast(
        types.where(F.col("class_id") == EQUITY).select(F.col("type_id").alias("_equity_type"))
    )
    companies = accounts.where(F.col("company_id").isNotNull())
    return (
        companies.join(equity_types, companies["type_id"] == equity_types["_equity_type"], "left")
        .groupBy("company_id")
        .agg(F.coalesce(F.max("_equity_type"), F.lit(0)).cast("int").alias("type_id"))
    )


def company_class_totals(balances: DataFrame) -> DataFrame:
    """Six class totals per non-NULL company from per-account balances."""
    return (
        balances.where(F.col("company_id").isNotNull())
        .groupBy("company_id")
        .agg(*class_total_columns())
    )


def class_totals_by_company(ledger: Ledger, as_of: date | str | None = None) -> DataFrame:
    """Class totals for every company at one cutoff."""
    return company_class_totals(account_balances(ledger, as_of))


def statement_balance_check(ledger: Ledger, as_of: date | str | None = None) -> DataFrame:
    """Per company: assets against liabilities + equity + net result."""
    t = class_totals_by_company(ledger, as_of)
    le = money(F.col("liability") + F.col("equity") + F.col("income") - F.col("cost") - F.col("expense"))
    return t.select(
        "company_id",
        F.col("asset"),
        le.alias("liabilities_and_equity"),
    ).withColumn("difference", money(F.col("asset") - F.col("liabilities_and_equity")))


def leverage_ratios(ledger: Ledger, as_of: date | str | None = None) -> DataFrame:
    """Debt-to-equity and equity ratio per company from the statement totals."""
    t = class_totals_by_company(ledger, as_of)
    total_equity = money(F.col("equity") + F.col("income") - F.col("cost") - F.col("expense"))
    t = t.withColumn("total_equity", total_equity)
    return t.select(
        "company_id",
        "total_equity",
        F.when(F.col("total_equity") != 0, F.col("liability").cast("double") / F.col("total_equity").cast("double"))
        .alias("debt_to_equity"),
        F.when(F.col("asset") != 0, F.col("total_equity").cast("double") / F.col("asset").cast("double"))
        .alias("equity_ratio"),
    )


def comparative_class_totals(ledger: Ledger, prior: date | str, current: date | str) -> DataFrame:
    """Balance-sheet totals and net result per company at two cutoffs, in one pass."""
    prior_d, current_d = parse_as_of(prior), parse_as_of(current)
    if prior_d is None or current_d is None or not prior_d < current_d:
        raise ValueError("comparative totals need two cutoffs with prior < current")
    rows = ledger.movements.where(F.col("account_id").isNotNull() & (F.col("entry_date") <= F.lit(current_d)))
    sums = rows.groupBy("account_id").agg(
        F.sum(F.when(F.col("entry_date") <= F.lit(prior_d), F.col("amount"))).alias("prior_amount"),
        F.sum("amount").alias("current_amount"),
    )
    chart = chart_of_accounts(ledger.accounts, ledger.types, ledger.classes).where(F.col("company_id").isNotNull())
    joined = chart.join(sums, "account_id", "inner")

    def cls(which: str, key: int):
        return F.coalesce(F.sum(class_amount("class_id", f"{which}_amount", key)), F.lit(0))

    out = []
    for which in ("prior", "current"):
        out += [
            money(cls(which, ASSETS)).alias(f"{which}_asset"),
            money(cls(which, LIABILITIES)).alias(f"{which}_liability"),
            money(cls(which, EQUITY)).alias(f"{which}_equity"),
            money(cls(which, INCOME) - cls(which, COST) - cls(which, EXPENSE)).alias(f"{which}_net_result"),
        ]
    agg = joined.groupBy("company_id").agg(*out)
    return agg.select(
        "company_id",
        "prior_asset",
        "current_asset",
        "prior_liability",
        "current_liability",
        "prior_equity",
        "current_equity",
        "prior_net_result",
        "current_net_result",
    )


def report_totals(ledger: Ledger, as_of: date | str | None = None, company_id: int | None = None) -> DataFrame:
    """One row of six class totals for one company (or all) and cutoff."""
    return class_totals(account_balances(ledger, as_of, company_id))


__all__ = [
    "CLASS_TOTAL_NAMES",
    "account_sums",
    "class_totals",
    "class_totals_by_company",
    "comparative_class_totals",
    "company_class_totals",
    "equity_anchor_by_company",
    "equity_anchor_type",
    "leverage_ratios",
    "liabilities_and_equity_total",
    "net_result",
    "report_totals",
    "statement_balance_check",
]
