"""Every version of the month-end figures, with the days on which it held."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.columns import ASSETS, COST, EQUITY, EXPENSE, INCOME, LIABILITIES, class_amount, money, utc_date
from ledgerlens.operators.chart import chart_of_accounts
from ledgerlens.sources.storage import materialize
from ledgerlens.sources.tables import Ledger

FIGURES = ("asset", "liability", "equity", "net_result")


def figure_validity_periods(ledger: Ledger) -> DataFrame:
    """One row for each company, month end and period in which its figures stayed the same.

    Figures hold from the day after the month end on, and sum up what is dated up to the month
    end and has arrived by the end of the day (UTC). ``valid_to`` is NULL for the latest period.

    What arrives in time for a month end only feeds its opening figures and those of later months,
    through one running sum over the months. Only late arrivals are repeated, once for each
    month end that they change after the fact.
    """
    chart = chart_of_accounts(ledger.accounts, ledger.types, ledger.classes).where("company_id is not null")
    month, loaded = F.last_day("entry_date"), utc_date("loaded_at")
    per_account = ledger.movements.where("entry_date is not null and account_id is not null").groupBy(
        "account_id", month.alias("month_end"), loaded.alias("day")
    ).agg(F.sum("amount").alias("amount"))

    def total(*classes: int):
        return F.sum(sum((class_amount("class_id", F.coalesce("amount", F.lit(0)), c) for c in classes), F.lit(0)))

    arrived = per_account.join(chart.select("account_id", "company_id", "class_id"), "account_id").groupBy("company_id", "month_end", "day").agg(
        total(ASSETS).alias("asset"), total(LIABILITIES).alias("liability"), total(EQUITY).alias("equity"),
        (total(INCOME) - total(COST, EXPENSE)).alias("net_result"),
    )
    arrived = materialize(arrived, "arrived_figures")  # one row for each company, month and load day

    # The first month end, from the entry's own on, that the rows reached by the day after it.
    in_time = F.greatest("month_end", F.last_day(F.date_sub("day", 1)))
    spans = arrived.groupBy("company_id").agg(F.min("month_end").alias("first"), F.max("month_end").alias("last"))
    every = spans.select("company_id", F.explode(_month_ends("first", "last")).alias("month_end"))
    nothing = [F.lit(0).cast("decimal(38,2)").alias(c) for c in FIGURES]
    opening = (
        arrived.select("company_id", in_time.alias("month_end"), *FIGURES).union(every.select("company_id", "month_end", *nothing))
        .groupBy("company_id", "month_end").agg(*[F.sum(c).alias(c) for c in FIGURES])
    )
    so_far = Window.partitionBy("company_id").orderBy("month_end").rowsBetween(Window.unboundedPreceding, 0)
    opening = opening.select("company_id", "month_end", F.date_add("month_end", 1).alias("day"), *[F.sum(c).over(so_far).alias(c) for c in FIGURES])
    opening = opening.join(every, ["company_id", "month_end"], "left_semi")

    late = arrived.join(spans.select("company_id", "last"), "company_id").where(in_time > F.col("month_end"))
    changed = F.explode(_month_ends("month_end", F.least("last", F.add_months(in_time, -1))))
    late = late.select("company_id", changed.alias("month_end"), "day", *FIGURES)

    month = Window.partitionBy("company_id", "month_end").orderBy("day")
    running = month.rowsBetween(Window.unboundedPreceding, 0)
    by_day = opening.union(late).groupBy("company_id", "month_end", "day").agg(*[F.sum(c).alias(c) for c in FIGURES])
    versions = by_day.select("company_id", "month_end", "day", F.struct(*[F.sum(c).over(running).alias(c) for c in FIGURES]).alias("figures"))
    news = versions.withColumn("before", F.lag("figures").over(month)).where("before is null or figures <> before")
    return news.select(
        "company_id", "month_end", F.col("day").alias("valid_from"), F.date_sub(F.lead("day").over(month), 1).alias("valid_to"),
        *[money(F.col(f"figures.{c}")).alias(c) for c in FIGURES],
    )


def _month_ends(first, last):
    """All month ends between two."""
    months = F.sequence(F.trunc(first, "month"), F.trunc(last, "month"), F.expr("interval 1 month"))
    return F.transform(months, F.last_day)
