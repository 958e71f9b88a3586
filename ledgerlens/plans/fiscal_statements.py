"""Statements of financial position at the end of companies' fiscal years."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.columns import BALANCE_SHEET_CLASSES, CLASS_COLUMNS, EQUITY, LIABILITIES, class_amount, money, result_label, scope_company
from ledgerlens.operators.chart import chart_of_accounts
from ledgerlens.operators.fiscal import account_year_sums, net_amount
from ledgerlens.operators.ranking import with_line_numbers
from ledgerlens.operators.statement import (
    DISPLAY_COLUMNS,
    FOOTER_ID,
    FOOTER_LABEL,
    NET_LINE_ID,
    footer_rows,
    net_result_lines,
    nonzero_with_row_count,
    order_columns,
    statement_rows,
)
from ledgerlens.plans.batch import KEY, anchors_by_key
from ledgerlens.sources.storage import materialize
from ledgerlens.sources.tables import Ledger


def requested_years(requests: DataFrame, years: DataFrame) -> DataFrame:
    """Fiscal years that a request names, for the year's company or for all companies."""
    asked = requests.select(scope_company("company_id").alias("_company"), F.col("fiscal_year").alias("_year")).distinct()
    named = F.col("_year") == F.col("fiscal_year").cast("string")
    return years.join(asked, named & (F.col("_company").isNull() | (F.col("_company") == F.col("company_id"))), "left_semi")


def statement_by_fiscal_year(ledger: Ledger, requests: DataFrame, years: DataFrame, path: str) -> DataFrame:
    """Lines, net result and closing total of every requested fiscal year, with their change in it.

    The same years' printed statements, with type subtotals and section totals, are written to
    ``path``, one row per printed line.
    """
    wanted = requested_years(requests, years)
    sums = materialize(account_year_sums(ledger, wanted), "fiscal_year_sums")
    chart = chart_of_accounts(ledger.accounts, ledger.types, ledger.classes).drop("company_id", "type_id", "class_id")
    accounts = sums.where(F.col("class_id").isin(*BALANCE_SHEET_CLASSES)).join(chart, "account_id")
    _printed(ledger, wanted, sums, accounts).write.mode("errorifexists").parquet(path)

    lines = accounts.dropna(subset=["account_code", "description", "type_name"]).select(
        "fiscal_year_id",
        F.lit("line").alias("kind"),
        F.col("class_name").alias("account"),
        F.col("type_name").alias("account_type"),
        F.col("account_id").alias("id"),
        F.col("account_code").alias("acc_id"),
        "description",
        F.col("balance").alias("amount"),
        F.col("change").alias("year_change"),
    )
    claims = F.col("class_id").isin(LIABILITIES, EQUITY)

    def both(column: str):
        net = net_amount(column)
        return F.sum(net), F.sum(F.when(claims, F.col(column)).otherwise(net))

    (result, closing), (result_change, closing_change) = both("balance"), both("change")
    totals = sums.groupBy("fiscal_year_id").agg(
        money(result).alias("result"),
        money(closing).alias("closing"),
        money(result_change).alias("result_change"),
        money(closing_change).alias("closing_change"),
    )

    def total(kind: str, account: str, account_type: str, number: int, code: str | None, description) -> DataFrame:
        return totals.select(
            "fiscal_year_id",
            F.lit(kind).alias("kind"),
            F.lit(account).alias("account"),
            F.lit(account_type).alias("account_type"),
            F.lit(number).cast("bigint").alias("id"),
            F.lit(code).cast("string").alias("acc_id"),
            description.alias("description"),
            F.col(kind).alias("amount"),
            F.col(f"{kind}_change").alias("year_change"),
        )

    net = total("result", "Equity", "Equity", NET_LINE_ID, str(NET_LINE_ID), result_label("result"))
    footer = total("closing", str(FOOTER_ID), FOOTER_LABEL, FOOTER_ID, None, F.lit(FOOTER_LABEL))
    return lines.unionByName(net).unionByName(footer).where("amount != 0")


def _printed(ledger: Ledger, years: DataFrame, sums: DataFrame, accounts: DataFrame) -> DataFrame:
    """The statements as printed: numbered lines with subtotals, per ``fiscal_year_id``."""
    totals = sums.groupBy(F.col("fiscal_year_id").alias(KEY)).agg(
        *[F.sum(class_amount("class_id", "balance", key)).alias(name) for name, key in CLASS_COLUMNS]
    )
    anchors = anchors_by_key(ledger, years.select(F.col("fiscal_year_id").alias(KEY), F.col("company_id").alias("scope_company")))
    lines = accounts.select(
        F.col("fiscal_year_id").alias(KEY),
        "account_id",
        "account_code",
        "description",
        "type_id",
        "type_name",
        "class_id",
        "class_name",
        F.col("balance").alias("amount"),
    )
    rows = statement_rows(lines, net_result_lines(totals, anchors, [KEY]), footer_rows(totals, [KEY]), [KEY])
    numbered = with_line_numbers(nonzero_with_row_count(rows, [KEY]), order_columns(), partition_cols=[KEY])
    return numbered.select(F.col(KEY).alias("fiscal_year_id"), "line_no", *DISPLAY_COLUMNS, "total_rows")
