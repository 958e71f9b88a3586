"""Which open items each payment settles together.

Payments that one item settles are found first, by account and amount. Each payment left is tried
with sets of two items, then of three, and so on, so that it takes no more items than it needs. A
payment can only reach back some days, so an account's history is cut into stretches twice as long
that are searched side by side, and once more with the cuts moved by half a stretch. Payments in
the later half of a stretch have all their items in it, so each payment is tried just once.
"""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Iterator
from datetime import date
from decimal import Decimal
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.columns import ASSETS, LIABILITIES
from ledgerlens.operators.chart import chart_of_accounts
from ledgerlens.operators.grouped import in_sorted_groups
from ledgerlens.sources.storage import materialize
from ledgerlens.sources.tables import Ledger

# Rows without items are what a search leaves open: payments below 0, items above.
_FOUND = {"account_id": "bigint", "entry_date": "date", "amount": "decimal(22,2)", "n": "bigint", "item_dates": "array<date>", "items": "array<decimal(22,2)>"}

_EPOCH = date(1970, 1, 1).toordinal()


def settled_item_sets(ledger: Ledger, activities: DataFrame, days: int = 90, max_items: int = 3) -> DataFrame:
    """One row for each item that settles a payment, with a ``set_id`` for each payment.

    In asset and liability accounts other than cash, positive amounts are items and negative ones
    payments. The one to ``max_items`` items of a payment add up to it exactly and are dated at
    most ``days`` days before. No item settles two payments, no payment that the items left over
    could settle stays open, and none could be settled by fewer items.

    ``activities`` says which account types hold cash (``activity`` 'cash').
    """
    if days < 0 or max_items < 1:
        raise ValueError("days must be non-negative and max_items positive")
    cash = activities.where("activity = 'cash'").select("type_id")
    chart = chart_of_accounts(ledger.accounts, ledger.types, ledger.classes).where(F.col("class_id").isin(ASSETS, LIABILITIES))
    accounts = chart.join(cash, "type_id", "left_anti").select("account_id")
    counted = ledger.movements.where("entry_date is not null and amount <> 0").groupBy("account_id", "entry_date", "amount").agg(F.count("*").alias("n"))
    # Nothing can be settled in accounts that have only items or only payments.
    mixed = counted.groupBy("account_id").agg(F.min("amount").alias("low"), F.max("amount").alias("high")).where("low < 0 and high > 0")
    left = counted.join(accounts, "account_id", "left_semi").join(mixed, "account_id", "left_semi")

    def search(name: str, part, each) -> DataFrame:
        parts = left.withColumn("part", part)
        return materialize(in_sorted_groups(parts, ["account_id", "part"], ["entry_date", F.desc("amount")], each, _FOUND), name)

    def in_stretches(shift: int, last: bool):
        def each(key: tuple, rows: Iterator[tuple]) -> Iterator[tuple]:
            later_half = _EPOCH + (2 * key[1] + 1) * (days + 1) - shift
            found = _settled(key[0], rows, days, range(2, max_items + 1), later_half)
            return (row for row in found if row[-1]) if last else found

        return each

    found = search("settled_by_one", F.abs("amount"), lambda key, rows: _settled(key[0], rows, days, range(1, 2)))
    settled = found.where("items is not null")
    for shift in (0, days + 1) if max_items > 1 else ():
        left = found.where("items is null").select("account_id", "entry_date", "amount", "n")
        stretch = F.floor((F.unix_date("entry_date") + shift) / (2 * (days + 1)))
        found = search("settled_by_more", stretch, in_stretches(shift, last=shift > 0))
        settled = settled.union(found.where("items is not null"))
    sets = settled.select("*", F.explode(F.sequence(F.lit(1).cast("bigint"), "n"))).withColumn("set_id", F.monotonically_increasing_id())
    return sets.select("set_id", "account_id", F.col("entry_date").alias("payment_date"), F.col("amount").alias("payment"), F.explode(F.arrays_zip("item_dates", "items")).alias("item")).select(
        "set_id", "account_id", "payment_date", "payment", F.col("item.item_dates").alias("item_date"), F.col("item.items").alias("item")
    )


def _settled(account: int, rows: Iterator[tuple], days: int, sizes: range, since: int = 0) -> Iterator[tuple]:
    """Settle payments by the smallest sets of ``sizes`` items, in order of date; also yields what stays open.

    Payments before the day number ``since`` stay open. Only the items that a payment can still
    reach are remembered.
    """
    first, second = next(rows), next(rows, None)
    if second is None:  # A row by itself settles nothing, and most amounts occur once.
        yield account, *first[-3:], None, None
        return
    rows = chain((first, second), rows)
    held: deque[list] = deque()  # date, amount in cents and number of items, by date
    stock: dict[int, deque[list]] = defaultdict(deque)  # the same by amount, without those used up
    for *_, day, amount, n in rows:
        cents = int(amount.scaleb(2))
        if cents > 0:
            held.append([day, cents, n])
            stock[cents].append(held[-1])
            continue
        while held and (day - held[0][0]).days > days:
            yield from _left(account, held[0])
            old = held.popleft()
            if old[2]:
                _drop(stock, old[1])
        tried = sizes if day.toordinal() >= since else ()
        while n and (chosen := next((found for size in tried for found in _sets(-cents, size, stock)), None)):
            items = [stock[c][0] for c in chosen]
            times = min(n, *(item[2] for item in items)) if len(set(chosen)) == len(chosen) else 1
            dates = []
            for c in chosen:
                item = stock[c][0]
                dates.append(item[0])
                item[2] -= times
                if not item[2]:
                    _drop(stock, c)
            yield account, day, amount, times, dates, [Decimal(c).scaleb(-2) for c in chosen]
            n -= times
        if n:
            yield account, day, amount, n, None, None
    for item in held:
        yield from _left(account, item)


def _left(account: int, item: list) -> Iterator[tuple]:
    day, cents, n = item
    if n:
        yield account, day, Decimal(cents).scaleb(-2), n, None, None


def _drop(stock: dict[int, deque[list]], cents: int) -> None:
    stock[cents].popleft()
    if not stock[cents]:
        del stock[cents]


def _sets(total: int, size: int, stock: dict[int, deque[list]]) -> Iterator[list[int]]:
    """Sets of amounts in stock that add up to ``total``, in ascending order."""
    if size == 1:
        if total in stock:
            yield [total]
        return
    amounts = sorted(stock)

    def smallest_first(rest: int, more: int, at: int) -> Iterator[list[int]]:
        for i in range(at, len(amounts)):
            amount = amounts[i]
            if amount * more > rest:
                return
            if more > 2:
                yield from ([amount, *others] for others in smallest_first(rest - amount, more - 1, i))
            elif rest - amount in stock:
                yield [amount, rest - amount]

    for found in smallest_first(total, size, 0):
        if all(found.count(c) == 1 or sum(item[2] for item in stock[c]) >= found.count(c) for c in found):
            yield found
