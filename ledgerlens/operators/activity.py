"""Feed activity: row volumes per account and company, skew and load delays.

All of these are single-pass aggregates with map-side partial aggregation, so
the hot account (a large share of all rows) is reduced inside each map task
before anything is shuffled. Quantiles are approximate and come from mergeable
sketches (``percentile_approx``); counts are exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.columns import utc_date
from ledgerlens.operators.chart import chart_of_accounts
from ledgerlens.sources.tables import Ledger


def account_row_counts(movements: DataFrame) -> DataFrame:
    """``account_id, rows`` for every non-NULL account id, repeats included."""
    return movements.where(F.col("account_id").isNotNull()).groupBy("account_id").agg(F.count(F.lit(1)).alias("rows"))


def hot_accounts(movements: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Accounts holding at least ``min_share`` of all rows with a non-NULL account."""
    counts = account_row_counts(movements)
    total = counts.agg(F.sum("rows").alias("_n"))
    return (
        counts.crossJoin(F.broadcast(total))
        .where(F.col("rows") >= F.col("_n") * F.lit(min_share))
        .select("account_id", "rows", (F.col("rows") / F.col("_n")).alias("share"))
    )


def approx_top_accounts_by_rows(movements: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` accounts with the most rows, largest first.

    Per-account counts are partial aggregates; the top ``n`` is a
    take-ordered over them, so each task ships at most ``n`` rows to the
    final merge. The counts are exact, which is within any estimate's error.
    """
    counts = account_row_counts(movements)
    return counts.orderBy(F.col("rows").desc(), F.col("account_id").asc()).limit(n).select(
        "account_id", F.col("rows").alias("est_rows")
    )


def _known_company_rows(movements: DataFrame, accounts: DataFrame) -> DataFrame:
    """Movements of existing accounts, with the account's company attached."""
    acc = accounts.select("account_id", "company_id")
    return movements.where(F.col("account_id").isNotNull()).join(acc, "account_id", "inner")


def approx_active_accounts_by_company(movements: DataFrame, accounts: DataFrame) -> DataFrame:
    """Accounts with at least one row, per company.

    Rows are reduced to one per account first, after which counting exactly costs no more than
    an estimate.
    """
    companies = accounts.select("account_id", "company_id").where(F.col("company_id").isNotNull())
    active = account_row_counts(movements).join(companies, "account_id")
    return active.groupBy("company_id").agg(F.count(F.lit(1)).alias("active_accounts"))


def approx_amount_quantiles_by_class(ledger: Ledger, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of absolute amounts per class."""
    chart = chart_of_accounts(ledger.accounts, ledger.types, ledger.classes).select("account_id", "class_id")
    rows = ledger.movements.where(F.col("account_id").isNotNull() & F.col("amount").isNotNull()).select(
        "account_id", F.abs(F.col("amount")).cast("double").alias("_v")
    )
    q = F.percentile_approx("_v", [0.5, 0.9, 0.99], accuracy)
    per = rows.join(chart, "account_id", "inner").groupBy("class_id").agg(q.alias("_q"))
    return per.select("class_id", *[F.col("_q")[i].alias(n) for i, n in enumerate(("p50", "p90", "p99"))])


def approx_load_lag_quantiles(movements: DataFrame, accounts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per company: approximate quantiles and the exact maximum of load lags in days."""
    rows = _known_company_rows(movements, accounts).where(
        F.col("company_id").isNotNull() & F.col("entry_date").isNotNull()
    )
    lag = F.datediff(utc_date("loaded_at"), F.col("entry_date"))
    per = rows.select("company_id", lag.alias("_lag")).groupBy("company_id").agg(
        F.percentile_approx("_lag", [0.5, 0.9, 0.99], accuracy).alias("_q"), F.max("_lag").alias("max_lag")
    )
    return per.select(
        "company_id",
        *[F.col("_q")[i].cast("int").alias(n) for i, n in enumerate(("p50", "p90", "p99"))],
        F.col("max_lag").cast("int"),
    )


def company_activity_summary(movements: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per company: rows, distinct accounts, entry-date span, latest load and NULL amounts.

    Rows are first reduced to one row per account (the hot account included),
    then rolled up to companies, so the distinct count needs no second shuffle
    of the raw rows.
    """
    per_account = movements.where(F.col("account_id").isNotNull()).groupBy("account_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("entry_date").alias("first_entry"),
        F.max("entry_date").alias("last_entry"),
        F.max("loaded_at").alias("last_loaded"),
        F.count(F.when(F.col("amount").isNull(), F.lit(1))).alias("null_amounts"),
    )
    acc = accounts.select("account_id", "company_id").where(F.col("company_id").isNotNull())
    return (
        per_account.join(acc, "account_id", "inner")
        .groupBy("company_id")
        .agg(
            F.sum("rows").cast("bigint").alias("rows"),
            F.count(F.lit(1)).alias("accounts"),
            F.min("first_entry").alias("first_entry"),
            F.max("last_entry").alias("last_entry"),
            F.max("last_loaded").alias("last_loaded"),
            F.sum("null_amounts").cast("bigint").alias("null_amounts"),
        )
    )
