"""Scoping operators: the cutoff on movements and the company on accounts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.params import normalize_company, parse_as_of


def movements_as_of(movements: DataFrame, as_of: date | str | None = None) -> DataFrame:
    """Movements that count toward a report with an optional inclusive cutoff.

    Without a cutoff every row stays, undated ones included. With one, only
    rows dated on or before it stay; a cutoff with a time of day keeps the
    whole cutoff day. The bare comparison reaches the Parquet scan as a pushed
    filter.
    """
    cutoff = parse_as_of(as_of)
    if cutoff is None:
        return movements
    return movements.where(F.col("entry_date") <= F.lit(cutoff))


def company_accounts(accounts: DataFrame, company_id: int | None = None) -> DataFrame:
    """Accounts of one company, or every account (NULL company included) for 0/None."""
    company = normalize_company(company_id)
    if company is None:
        return accounts
    return accounts.where(F.col("company_id") == F.lit(company))
