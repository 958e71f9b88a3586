"""Reports over companies' own fiscal years, which end in any month and may be short.

The days between all year starts and ends of a company form stretches. Movements are summed per
account and stretch once, and every year adds up its stretches: a handful of rows per account,
however many movements there are and however many years read them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.columns import ASSETS, BALANCE_SHEET_CLASSES, COST, EQUITY, EXPENSE, INCOME, RESULT_CLASSES, money
from ledgerlens.operators.chart import chart_of_accounts
from ledgerlens.sources.storage import materialize
from ledgerlens.sources.tables import Ledger

CASH = "cash"
UNCLASSIFIED = "unclassified"


def account_year_sums(ledger: Ledger, years: DataFrame) -> DataFrame:
    """Per fiscal year and account of its company that moved by the year's end: the ``balance`` at
    the end (NULL without any amount), the ``change`` in the year and the ``rows`` in the year."""
    marks = F.explode(F.array(F.date_sub("start_date", 1), "end_date"))
    ends = years.select("company_id", marks.alias("_mark")).groupBy("company_id").agg(F.collect_set("_mark").alias("_ends"))
    chart = chart_of_accounts(ledger.accounts, ledger.types, ledger.classes)
    accounts = chart.select("account_id", "company_id", "type_id", "class_id").join(ends, "company_id")
    days = (
        ledger.movements.where(F.col("entry_date").isNotNull())
        .groupBy("account_id", "entry_date")
        .agg(F.sum("amount").alias("amount"), F.count(F.lit(1)).alias("rows"))
    )
    stretch = F.array_min(F.filter("_ends", lambda end: end >= F.col("entry_date")))
    account = ["account_id", "company_id", "type_id", "class_id"]
    stretches = (
        days.join(accounts, "account_id")
        .groupBy(*account, stretch.alias("_until"))
        .agg(F.sum("amount").alias("amount"), F.sum("rows").alias("rows"))
    )
    of_year = years.select("fiscal_year_id", F.col("company_id").alias("_company"), "start_date", "end_date")
    in_year = F.col("_until") >= F.col("start_date")
    return (
        stretches.join(of_year, (F.col("company_id") == F.col("_company")) & (F.col("_until") <= F.col("end_date")))
        .groupBy("fiscal_year_id", *account)
        .agg(
            money(F.sum("amount")).alias("balance"),
            money(F.coalesce(F.sum(F.when(in_year, F.col("amount"))), F.lit(0))).alias("change"),
            F.coalesce(F.sum(F.when(in_year, F.col("rows"))), F.lit(0)).alias("rows"),
        )
    )


def net_amount(amount: str) -> Column:
    """What an account adds to the net result: income, less cost and expense."""
    cls = F.col("class_id")
    return F.when(cls == INCOME, F.col(amount)).when(cls.isin(COST, EXPENSE), -F.col(amount)).otherwise(F.lit(0))


def close_fiscal_years(ledger: Ledger, years: DataFrame) -> DataFrame:
    """Entries at each year's end that empty income, cost and expense accounts into equity.

    The result goes to the company's equity account: the one of the highest equity type, and of
    these the one with the smallest id. A company without one is not closed.
    """
    chart = chart_of_accounts(ledger.accounts, ledger.types, ledger.classes)
    latest = F.max(F.struct("type_id", (-F.col("account_id")).alias("_id")))
    equity = chart.where((F.col("class_id") == EQUITY) & F.col("company_id").isNotNull()).groupBy("company_id").agg(
        (-latest["_id"]).alias("_equity")
    )
    moved = account_year_sums(ledger, years).where(F.col("class_id").isin(*RESULT_CLASSES) & (F.col("change") != 0))
    emptied = F.struct("account_id", (-F.col("change")).alias("amount"))
    kept = F.struct(F.col("_equity").alias("account_id"), net_amount("change").alias("amount"))
    # Each entry has its counterpart in equity. The counterparts of a year are added up.
    entries = moved.join(equity, "company_id").select("fiscal_year_id", F.explode(F.array(emptied, kept)).alias("_entry"))
    summed = entries.groupBy("fiscal_year_id", "_entry.account_id").agg(money(F.sum("_entry.amount")).alias("amount"))
    return summed.where("amount != 0").join(years.select("fiscal_year_id", "end_date"), "fiscal_year_id").select(
        "fiscal_year_id", "account_id", F.col("end_date").alias("entry_date"), "amount"
    )


def cash_flow_statement(ledger: Ledger, years: DataFrame, activities: DataFrame) -> DataFrame:
    """Each fiscal year's change in cash, explained by the net result and all other balances.

    ``activities`` names the activity of account types. Asset types of the activity ``cash`` hold
    the cash; what no other line explains is ``unexplained``, 0 in a ledger in balance.
    """
    per_type = account_year_sums(ledger, years).groupBy("fiscal_year_id", "type_id", "class_id").agg(
        F.coalesce(F.sum("balance"), F.lit(0)).alias("balance"), F.sum("change").alias("change"), F.sum("rows").alias("rows")
    )
    named = F.broadcast(activities.select(F.col("type_id").cast("int"), "activity"))
    # One row per year and type, read by the totals and by the lines.
    typed = materialize(per_type.join(named, "type_id", "left"), "cash_flow_types")
    cash = (F.col("class_id") == ASSETS) & F.col("activity").eqNullSafe(CASH)
    explains = F.col("class_id").isin(*BALANCE_SHEET_CLASSES) & ~cash
    effect = F.when(F.col("class_id") == ASSETS, -F.col("change")).otherwise(F.col("change"))

    changes = typed.where(explains & (F.col("rows") > 0)).select(
        "fiscal_year_id",
        F.lit("change").alias("line"),
        F.coalesce("activity", F.lit(UNCLASSIFIED)).alias("activity"),
        "type_id",
        money(effect).alias("amount"),
    )
    totals = typed.groupBy("fiscal_year_id").agg(
        F.sum(F.when(cash, F.col("balance") - F.col("change"))).alias("opening"),
        F.sum(F.when(cash, F.col("balance"))).alias("closing"),
        F.sum(net_amount("change")).alias("net"),
        F.sum(F.when(explains, effect)).alias("other"),
    )
    every = years.select("fiscal_year_id").join(totals, "fiscal_year_id", "left").fillna(0)
    figures = {
        "opening cash": F.col("opening"),
        "net result": F.col("net"),
        "unexplained": F.col("closing") - F.col("opening") - F.col("net") - F.col("other"),
        "closing cash": F.col("closing"),
    }
    lines = F.explode(F.array(*[F.struct(F.lit(k).alias("line"), money(v).alias("amount")) for k, v in figures.items()]))
    summary = every.select("fiscal_year_id", lines.alias("_l")).select(
        "fiscal_year_id", "_l.line", F.lit(None).cast("string").alias("activity"), F.lit(None).cast("int").alias("type_id"), "_l.amount"
    )
    return summary.unionByName(changes)
