"""The full statement of financial position for one company and cutoff.

The plan reads the fact table once: per-account sums (a map-side partial
aggregate, then one shuffle on ``account_id``) are joined to the scoped chart
and checkpointed, and the class totals, the lines and the subtotals all read
that one-row-per-account frame. Everything after it works on one row per
account or less.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.params import normalize_company, parse_as_of
from ledgerlens.operators.balances import account_sums, scoped_chart
from ledgerlens.operators.chart import CHART_COLUMNS
from ledgerlens.operators.ranking import with_line_numbers
from ledgerlens.operators.statement import (
    DISPLAY_COLUMNS,
    footer_rows,
    lines_from_balances,
    net_result_lines,
    nonzero_with_row_count,
    order_columns,
    statement_rows,
    subtotal_rows,
    suppress_repeated_totals,
    with_net_result_line,
    with_sections,
)
from ledgerlens.operators.totals import class_totals, equity_anchor_type
from ledgerlens.sources.storage import materialize
from ledgerlens.sources.tables import Ledger


class StatementParts:
    """The intermediate frames of one statement, shared by its pieces."""

    def __init__(
        self,
        ledger: Ledger,
        as_of: date | str | None = None,
        company_id: int | None = None,
        share_accounts: bool = True,
    ):
        """With ``share_accounts`` (the default, for whole statements) the
        per-account frame is written once and every piece reads it; without it
        each piece stays a plain lazy plan, cheaper when only one piece is used."""
        self.as_of = parse_as_of(as_of)
        self.company_id = normalize_company(company_id)
        chart = scoped_chart(ledger, self.company_id)
        sums = account_sums(ledger.movements, self.as_of)
        # One row per account in scope with its sums (NULL when nothing qualifies).
        accounts = chart.join(sums, "account_id", "left")
        self.accounts = materialize(accounts, "statement_accounts") if share_accounts else accounts
        self.chart = self.accounts.select(*CHART_COLUMNS) if share_accounts else chart
        self.sums = self.accounts.where(F.col("rows").isNotNull()).select("account_id", "balance", "rows")
        self.balances = self.accounts.where(F.col("rows").isNotNull())
        self.totals = class_totals(self.balances)
        self.anchor = equity_anchor_type(ledger.accounts, ledger.types, self.company_id)
        self.lines = lines_from_balances(self.chart, self.sums, with_cutoff=self.as_of is not None)
        self.net_line = net_result_lines(self.totals, self.anchor)
        self.footer = footer_rows(self.totals)

    def rows(self) -> DataFrame:
        """Statement rows after suppression, before zero removal."""
        return statement_rows(self.lines, self.net_line, self.footer)

    def final_rows(self) -> DataFrame:
        return nonzero_with_row_count(self.rows())

    def all_lines(self) -> DataFrame:
        """Account lines plus the net-result line, each with its section."""
        return with_sections(with_net_result_line(self.lines, self.net_line))

    def subtotals(self) -> DataFrame:
        """Type subtotals and section totals with member counts, before suppression."""
        return subtotal_rows(self.all_lines())

    def kept_subtotals(self) -> DataFrame:
        """The summary rows that survive the repeated-count walk."""
        return suppress_repeated_totals(self.subtotals())


def financial_position(ledger: Ledger, as_of: date | str | None = None, company_id: int | None = None) -> DataFrame:
    """The statement as the report returns it, with a line number in printed order.

    Columns: line_no, account, account_type, id, acc_id, description, amount,
    total_rows. Zero rows are removed last; ``total_rows`` counts what remains.
    """
    # Written once: the sort that numbers the lines samples its input, which
    # would otherwise recompute the whole statement plan a second time.
    final = materialize(StatementParts(ledger, as_of, company_id).final_rows(), "statement_rows")
    numbered = with_line_numbers(final, order_columns())
    return numbered.select("line_no", *DISPLAY_COLUMNS, "total_rows")


def statement_order(ledger: Ledger, as_of: date | str | None = None, company_id: int | None = None) -> DataFrame:
    """Printed rows in report order with their row kind and line number."""
    final = materialize(StatementParts(ledger, as_of, company_id).final_rows(), "statement_rows")
    numbered = with_line_numbers(final, order_columns())
    return numbered.select("line_no", "kind", *DISPLAY_COLUMNS)


__all__ = ["StatementParts", "financial_position", "statement_order"]
