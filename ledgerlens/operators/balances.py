"""Per-account balances and the account-level reports built on them.

The fact table is always aggregated to one row per account *before* it is
joined to the chart: the partial aggregate runs map-side, so the single hot
account that carries a large share of all rows is reduced to one row per task
before the shuffle, and the join then sees one row per moved account.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.columns import ASSETS, BALANCE_SHEET_CLASSES, money
from ledgerlens.operators.chart import chart_of_accounts
from ledgerlens.operators.ranking import top_n_per_group
from ledgerlens.operators.scope import company_accounts, movements_as_of
from ledgerlens.sources.tables import Ledger


def account_sums(movements: DataFrame, as_of: date | str | None = None) -> DataFrame:
    """``account_id, balance, rows`` over the qualifying movements of each account.

    ``balance`` is the exact sum of non-NULL amounts (NULL when all are NULL);
    ``rows`` counts every qualifying row, repeats and NULL amounts included.
    """
    return (
        movements_as_of(movements, as_of)
        .where(F.col("account_id").isNotNull())
        .groupBy("account_id")
        .agg(F.sum("amount").alias("balance"), F.count(F.lit(1)).alias("rows"))
    )


def scoped_chart(ledger: Ledger, company_id: int | None = None) -> DataFrame:
    """Chart rows of the accounts in scope (type and class must exist)."""
    return chart_of_accounts(company_accounts(ledger.accounts, company_id), ledger.types, ledger.classes)


def account_balances(ledger: Ledger, as_of: date | str | None = None, company_id: int | None = None) -> DataFrame:
    """Cumulative balance of every in-scope account with qualifying movements."""
    sums = account_sums(ledger.movements, as_of)
    return scoped_chart(ledger, company_id).join(sums, "account_id", "inner").select(
        "account_id",
        "account_code",
        "description",
        "company_id",
        "type_id",
        "class_id",
        "class_name",
        money("balance").alias("balance"),
        "rows",
        "type_name",
    )


def dormant_accounts(accounts: DataFrame, movements: DataFrame, as_of: date | str | None = None) -> DataFrame:
    """Accounts with no movement row at all up to the cutoff (NULL amounts count as movements)."""
    moved = movements_as_of(movements, as_of).where(F.col("account_id").isNotNull()).select("account_id").distinct()
    return accounts.join(moved, "account_id", "left_anti").select(
        "account_id", "account_code", "description", "type_id", "company_id"
    )


def negative_asset_balances(ledger: Ledger, as_of: date | str | None = None, company_id: int | None = None) -> DataFrame:
    """Asset accounts whose balance at the cutoff is below zero."""
    return (
        account_balances(ledger, as_of, company_id)
        .where((F.col("class_id") == ASSETS) & (F.col("balance") < 0))
        .select("account_id", "company_id", "account_code", "description", "type_id", "balance")
    )


def top_accounts_by_balance(ledger: Ledger, as_of: date | str | None = None, n: int = 10) -> DataFrame:
    """The ``n`` largest balance-sheet accounts of each company by absolute balance."""
    candidates = account_balances(ledger, as_of).where(
        F.col("class_id").isin(*BALANCE_SHEET_CLASSES) & F.col("company_id").isNotNull() & F.col("balance").isNotNull()
    )
    ranked = top_n_per_group(
        candidates.select("company_id", "account_id", "class_id", "balance"),
        ["company_id"],
        [F.abs(F.col("balance")).desc(), F.col("account_id").asc()],
        n,
        rank_col="rank",
    )
    return ranked.select(F.col("company_id"), F.col("rank").cast("int"), "account_id", "class_id", "balance")


def account_code_balances(ledger: Ledger, as_of: date | str | None = None) -> DataFrame:
    """Balances pooled by account code across companies."""
    return (
        account_balances(ledger, as_of)
        .where(F.col("account_code").isNotNull())
        .groupBy("account_code")
        .agg(
            money(F.sum("balance")).alias("balance"),
            F.count(F.lit(1)).alias("accounts"),
            F.countDistinct("company_id").alias("companies"),
        )
    )


def hidden_statement_lines(ledger: Ledger, as_of: date | str | None = None, company_id: int | None = None) -> DataFrame:
    """Balance-sheet accounts that count in totals but whose line is never printed."""
    missing = (
        F.when(F.col("account_code").isNull(), F.lit("code"))
        .when(F.col("description").isNull(), F.lit("description"))
        .when(F.col("type_name").isNull(), F.lit("type_name"))
    )
    return (
        account_balances(ledger, as_of, company_id)
        .where(F.col("class_id").isin(*BALANCE_SHEET_CLASSES) & F.col("balance").isNotNull() & (F.col("balance") != 0))
        .withColumn("missing", missing)
        .where(F.col("missing").isNotNull())
        .select("account_id", "company_id", "type_id", "class_id", "missing", F.col("balance").alias("amount"))
    )


def type_balances_by_company(ledger: Ledger, as_of: date | str | None = None) -> DataFrame:
    """Balance per company and account type: the subtotal level for every class."""
    return (
        account_balances(ledger, as_of)
        .where(F.col("company_id").isNotNull())
        .groupBy("company_id", "type_id", "type_name", "class_id")
        .agg(
            money(F.sum("balance")).alias("amount"),
            F.count(F.lit(1)).alias("accounts"),
        )
    )


def unscoped_account_totals(ledger: Ledger, as_of: date | str | None = None) -> DataFrame:
    """Totals per class of accounts that belong to no company."""
    return (
        account_balances(ledger, as_of)
        .where(F.col("company_id").isNull())
        .groupBy("class_id")
        .agg(money(F.sum("balance")).alias("amount"), F.count(F.lit(1)).alias("accounts"))
    )
