"""How long balances have been open, when payments settle the oldest amounts first."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.columns import ASSETS, LIABILITIES, money
from ledgerlens.operators.chart import chart_of_accounts
from ledgerlens.operators.scope import movements_as_of
from ledgerlens.sources.tables import Ledger

# Each column's ages in days, first and last.
AGES = {"days_0_30": (0, 30), "days_31_60": (31, 60), "days_61_90": (61, 90), "over_90": (91, None)}


def aged_open_balances(ledger: Ledger, as_of: date | str) -> DataFrame:
    """Asset and liability accounts with a balance at ``as_of``, split by the age of what is open.

    What is open are the latest amounts of the balance's own sign that add up to it. Amounts are
    summed per day first, so an account has at most one row for each day of the calendar.
    """
    amount = F.col("amount")
    days = movements_as_of(ledger.movements, as_of).groupBy("account_id", "entry_date").agg(
        F.sum(F.when(amount > 0, amount).otherwise(F.lit(0))).alias("_up"),
        F.sum(F.when(amount < 0, -amount).otherwise(F.lit(0))).alias("_down"),
    )
    chart = chart_of_accounts(ledger.accounts, ledger.types, ledger.classes)
    open_items = chart.where(F.col("class_id").isin(ASSETS, LIABILITIES)).select("account_id", "company_id", "type_id")
    account = Window.partitionBy("account_id")
    later = account.orderBy(F.col("entry_date").desc()).rowsBetween(Window.unboundedPreceding, -1)
    own = F.when(F.col("balance") > 0, F.col("_up")).otherwise(F.col("_down"))
    left = F.greatest(F.abs("balance") - F.coalesce("_later", F.lit(0)), F.lit(0))
    aged = (
        days.join(open_items, "account_id")
        .withColumn("balance", F.sum(F.col("_up") - F.col("_down")).over(account))
        .where("balance != 0")
        .withColumn("_own", own)
        .withColumn("_later", F.sum("_own").over(later))
        .withColumn("_open", F.least("_own", left) * F.signum("balance").cast("int"))
        .withColumn("_age", F.datediff(F.lit(as_of).cast("date"), "entry_date"))
    )

    def aged_between(first: int, last: int | None):
        fits = F.col("_age") >= first if last is None else F.col("_age").between(first, last)
        return money(F.sum(F.when(fits, F.col("_open")).otherwise(F.lit(0))))

    return aged.groupBy("account_id", "company_id", "type_id").agg(
        money(F.first("balance")).alias("balance"), *[aged_between(*ages).alias(name) for name, ages in AGES.items()]
    )
