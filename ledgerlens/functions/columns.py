"""Column expressions shared by the ledger operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlens.sources.schemas import MONEY

# Class keys of the chart of accounts and the report column each one feeds.
INCOME, COST, ASSETS, LIABILITIES, EXPENSE, EQUITY = 1, 2, 3, 4, 5, 6
CLASS_COLUMNS = (
    ("income", INCOME),
    ("cost", COST),
    ("expense", EXPENSE),
    ("asset", ASSETS),
    ("liability", LIABILITIES),
    ("equity", EQUITY),
)
BALANCE_SHEET_CLASSES = (ASSETS, LIABILITIES, EQUITY)
RESULT_CLASSES = (INCOME, COST, EXPENSE)

# Labels of the profit-or-loss line.
NET_PROFIT = "NET PROFIT"
NET_LOSS = "NET LOSS"

MICROS_PER_DAY = 86_400_000_000


def money(col: Column | str) -> Column:
    """Cast to the ledger's money type, decimal(22,2)."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast(MONEY)


def zero() -> Column:
    return F.lit(0).cast(MONEY)


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(MICROS_PER_DAY)).cast("int"))


def class_amount(class_id: Column | str, amount: Column | str, key: int) -> Column:
    """The amount when the row belongs to class ``key``, else 0."""
    cls = F.col(class_id) if isinstance(class_id, str) else class_id
    amt = F.col(amount) if isinstance(amount, str) else amount
    return F.when(cls == F.lit(key), amt).otherwise(F.lit(0))


def class_sums(class_id: str = "class_id", amount: str = "amount") -> list[Column]:
    """Six conditional sums, one per report class, named as the report names them."""
    return [F.sum(class_amount(class_id, amount, key)).alias(name) for name, key in CLASS_COLUMNS]


def net_of(income: Column | str, cost: Column | str, expense: Column | str) -> Column:
    """Income minus cost minus expense, a missing total counting as 0."""
    def c(x):
        return F.coalesce(F.col(x) if isinstance(x, str) else x, F.lit(0))

    return money(c(income) - c(cost) - c(expense))


def result_label(amount: Column | str) -> Column:
    """'NET PROFIT' when strictly positive, 'NET LOSS' otherwise (zero included)."""
    a = F.col(amount) if isinstance(amount, str) else amount
    return F.when(a > 0, F.lit(NET_PROFIT)).otherwise(F.lit(NET_LOSS))


def section_of(class_name: Column | str) -> Column:
    """Statement section from the class name, compared without letter case.

    'Liabilities' is section b, 'Equity' c, '-1' d, and everything else a,
    NULL included. Accents and white space are significant.
    """
    name = F.lower(F.col(class_name) if isinstance(class_name, str) else class_name)
    return (
        F.when(name == F.lit("liabilities"), F.lit("b"))
        .when(name == F.lit("equity"), F.lit("c"))
        .when(name == F.lit("-1"), F.lit("d"))
        .otherwise(F.lit("a"))
    )


def cutoff_from_text(text: Column | str) -> Column:
    """Parse a raw cutoff text into ``struct(as_of date, status string)``.

    NULL or '' means no cutoff (status 'ok'); exactly ``YYYY-MM-DD`` or
    ``YYYY-MM-DD HH:MM:SS`` holding a real calendar date and time gives that
    date; anything else is 'rejected' with a NULL date.
    """
    t = F.col(text) if isinstance(text, str) else text
    as_date = F.try_to_date(t, "yyyy-MM-dd")
    as_time = F.to_date(F.try_to_timestamp(t, F.lit("yyyy-MM-dd HH:mm:ss")))
    is_date = t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
    is_time = t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$")
    parsed = F.when(is_date, as_date).when(is_time, as_time)
    unset = t.isNull() | (t == F.lit(""))
    status = F.when(unset | parsed.isNotNull(), F.lit("ok")).otherwise(F.lit("rejected"))
    return F.struct(F.when(unset, F.lit(None).cast("date")).otherwise(parsed).alias("as_of"), status.alias("status"))


def scope_company(company_id: Column | str) -> Column:
    """0 and NULL both become NULL, which means every company."""
    c = F.col(company_id) if isinstance(company_id, str) else company_id
    return F.when(c == F.lit(0), F.lit(None).cast("int")).otherwise(c)
