"""How much cost and expense of past months hasn't arrived yet at a month's close."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.columns import COST, EXPENSE, money, utc_date
from ledgerlens.operators.chart import chart_of_accounts
from ledgerlens.sources.tables import Ledger


def accrue_late_costs(ledger: Ledger, close_month: date) -> DataFrame:
    """``company_id, entry_month, arrived, expected``: what to accrue is the difference of the last two.

    Earlier months show by which factor a company's costs grow from one month of age to the next,
    as late invoices come in. What has arrived for a month by the close is carried on by the
    factors of all ages that it has yet to reach. Ages without a positive sum have the factor 1.
    """
    close = F.lit(close_month).cast("date")
    entry, loaded = F.trunc("entry_date", "month"), F.trunc(utc_date("loaded_at"), "month")
    per_account = (
        ledger.movements.where((F.col("entry_date") <= F.last_day(close)) & (loaded <= close) & F.col("amount").isNotNull())
        .groupBy("account_id", entry.alias("entry_month"), F.greatest(_months(entry, loaded), F.lit(0)).alias("age"))
        .agg(F.sum("amount").alias("amount"))
    )
    chart = chart_of_accounts(ledger.accounts, ledger.types, ledger.classes)
    owners = chart.where(F.col("company_id").isNotNull() & F.col("class_id").isin(COST, EXPENSE)).select("account_id", "company_id")
    arrivals = per_account.join(owners, "account_id").groupBy("company_id", "entry_month", "age").agg(F.sum("amount").alias("amount"))

    # Every age that a month has reached: rows by company and pairs of months, whatever the ledger's size.
    reached = F.sequence(F.lit(0), _months(F.col("entry_month"), close))
    ages = arrivals.select("company_id", "entry_month").distinct().select("*", F.explode(reached).alias("age"))
    month = Window.partitionBy("company_id", "entry_month").orderBy("age")
    grown = ages.join(arrivals, ["company_id", "entry_month", "age"], "left").withColumn("arrived", F.sum(F.coalesce("amount", F.lit(0))).over(month))
    grown = grown.withColumn("before", F.lag("arrived").over(month))

    sums = grown.where("before is not null").groupBy("company_id", (F.col("age") - 1).alias("age")).agg(
        F.sum("arrived").cast("double").alias("after"), F.sum("before").cast("double").alias("before")
    )
    factor = F.when(F.col("before") > 0, F.col("after") / F.nullif("before", F.lit(0.0))).otherwise(1.0)
    older = Window.partitionBy("company_id").orderBy(F.desc("age")).rowsBetween(Window.unboundedPreceding, 0)
    to_come = sums.select("company_id", "age", F.product(factor).over(older).alias("factor"))
    at_close = grown.where(F.col("age") == _months(F.col("entry_month"), close)).join(to_come, ["company_id", "age"], "left")
    return at_close.select(
        "company_id", "entry_month", money("arrived").alias("arrived"), (F.col("arrived").cast("double") * F.coalesce("factor", F.lit(1.0))).alias("expected")
    )


def _months(first, last):
    """Whole months from one first day of a month to another."""
    return ((F.year(last) - F.year(first)) * 12 + F.month(last) - F.month(first)).cast("int")
