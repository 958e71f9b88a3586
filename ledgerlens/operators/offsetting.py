"""Movements of different companies that cancel each other out.

Whether two movements fit depends on their amount, dates and companies only. So movements are
first counted by these, and pairs are chosen among the counts: an amount has at most one count
for each company, day and side, however many movements it has. The chosen pairs name places in
each count, and the accounts are looked up by place afterwards.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.columns import ASSETS, LIABILITIES, money
from ledgerlens.operators.chart import chart_of_accounts
from ledgerlens.operators.grouped import in_sorted_groups
from ledgerlens.sources.storage import materialize
from ledgerlens.sources.tables import Ledger


def match_offsetting_movements(ledger: Ledger, days: int = 5) -> DataFrame:
    """Pairs of one movement that raises a company's net assets and one that lowers another's.

    Both have the same absolute amount and lie at most ``days`` days apart. No movement is in two
    pairs. Near dates go first: of two movements that would fit, at least one is in a pair that is
    no further apart. Only asset and liability accounts with a company take part.
    """
    if days < 0:
        raise ValueError("days must be non-negative")
    chart = chart_of_accounts(ledger.accounts, ledger.types, ledger.classes)
    owners = chart.where(F.col("company_id").isNotNull() & F.col("class_id").isin(ASSETS, LIABILITIES)).select("account_id", "company_id", "class_id")
    counted = ledger.movements.where("entry_date is not null and amount <> 0").groupBy("account_id", "entry_date", "amount").agg(F.count("*").alias("n"))
    by_account = (
        counted.join(owners, "account_id")
        .select(
            money(F.abs("amount")).alias("amount"), "entry_date", "company_id",
            ((F.col("class_id") == ASSETS) == (F.col("amount") > 0)).cast("int").alias("raises"), "account_id", "n",
        )
    )
    by_account = materialize(by_account, "offsetting_candidates")
    place = ["amount", "entry_date", "company_id", "raises"]
    counts = by_account.groupBy(*place).agg(F.sum("n").alias("n"))
    matches = in_sorted_groups(
        counts, ["amount"], ["entry_date"], lambda key, rows: _matches(key[0], rows, days),
        {
            "amount": "decimal(22,2)", "raising_date": "date", "raising_company": "int", "raising_place": "bigint",
            "lowering_date": "date", "lowering_company": "int", "lowering_place": "bigint", "n": "bigint",
        },
    )
    each = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("n") - 1)).alias("step")
    pairs = matches.select("*", each)
    before = Window.partitionBy(*place).orderBy("account_id").rowsBetween(Window.unboundedPreceding, 0)
    accounts = by_account.withColumn("first", F.sum("n").over(before) - F.col("n")).select("*", each)

    def accounts_of(side: str, raises: int) -> DataFrame:
        return accounts.where(F.col("raises") == raises).select(
            "amount", F.col("entry_date").alias(f"{side}_date"), F.col("company_id").alias(f"{side}_company"),
            (F.col("first") + F.col("step")).alias(f"{side}_place"), F.col("account_id").alias(f"{side}_account"),
        )

    for side, raises in (("raising", 1), ("lowering", 0)):
        at = pairs.withColumn(f"{side}_place", F.col(f"{side}_place") + F.col("step"))
        pairs = at.join(accounts_of(side, raises), ["amount", f"{side}_date", f"{side}_company", f"{side}_place"])
    return pairs.select("amount", "raising_account", "raising_date", "lowering_account", "lowering_date")


def _matches(amount, rows: Iterator[tuple], days: int) -> Iterator[tuple]:
    """Pairs of counts for one amount, the nearest dates first."""
    # By side and date: each company's count that is left, and the next place in it.
    sides: tuple[dict[date, dict[int, list[int]]], ...] = (defaultdict(dict), defaultdict(dict))
    for _, day, company, raises, n in rows:
        sides[raises][day][company] = [n, 0]
    lowering, raising = sides
    if not lowering or not raising:
        return
    for distance in map(timedelta, range(days + 1)):
        for day, ups in raising.items():
            for other in {day - distance, day + distance} & lowering.keys():
                downs = lowering[other]
                # Counts that are used up leave, so that each step uses one up or ends a company's turn.
                for company, up in list(ups.items()):
                    while up[0] and (partner := next((c for c in downs if c != company), None)) is not None:
                        down = downs[partner]
                        n = min(up[0], down[0])
                        yield amount, day, company, up[1], other, partner, down[1], n
                        for count in (up, down):
                            count[0] -= n
                            count[1] += n
                        if not down[0]:
                            del downs[partner]
                    if not up[0]:
                        del ups[company]
