"""Ready-to-run jobs: each reads the ledger tables under a data folder and
returns one result DataFrame.

Every job takes ``(spark, data_dir)``; its report parameters are the module
constants below, so a job is a fixed, repeatable report that a scheduler can
run against any copy of the ledger. Where a job's result can be stated
exactly in SQL, that SQL sits beside it (``*_SQL``) over views named like the
tables; the test suite runs both and compares them.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import (
    accruals,
    activity,
    aging,
    audit,
    balances,
    behaviour,
    bursts,
    chart,
    consolidation,
    fiscal,
    forecast,
    level_shifts,
    offsetting,
    postings,
    quality,
    requests,
    scope,
    seasons,
    series,
    settlement,
    totals,
    type_prediction,
    validity,
)
from ledgerlens.operators.statement import DISPLAY_COLUMNS, LINE_COLUMNS
from ledgerlens.plans import archiving, batch, fiscal_statements, incremental, loading, report, restatement
from ledgerlens.sources.storage import new_run_dir
from ledgerlens.sources.tables import Ledger, read_ledger, read_requests, read_table
from ledgerlens.streaming import feeds

# Parameters of the single-report jobs: one company at a year-end cutoff.
REPORT_COMPANY = 1
REPORT_AS_OF = date(2023, 12, 31)
# Comparative and roll-forward periods.
PRIOR_AS_OF = date(2022, 12, 31)
PERIOD_FROM = date(2023, 1, 1)
PERIOD_TO = date(2023, 12, 31)
# Late arrivals: rows loaded more than this many days after their entry date.
LATE_LAG_DAYS = 90
# Close moment for restatements.
CLOSE_AT = datetime(2024, 1, 1, tzinfo=timezone.utc)
# Audit sample size per company and its seed.
AUDIT_SAMPLE_SIZE = 100
AUDIT_SEED = 7

# Reconciliation: how far apart matching movements may lie, and how many items a payment settles.
OFFSETTING_DAYS = 5
SETTLEMENT_DAYS, SETTLEMENT_ITEMS = 90, 3
# Months in which lasting changes of level are looked for.
LEVELS_FROM, LEVELS_TO = date(2019, 1, 1), date(2024, 12, 1)
# The month at whose close missing costs are estimated.
CLOSE_MONTH = date(2023, 12, 1)
# The silence that ends a burst of arrivals.
BURST_GAP = timedelta(hours=2)

_D = f"DATE '{REPORT_AS_OF.isoformat()}'"

# Accounts whose type and class exist, with both attached.
CHART_CTE = """chart AS (
  SELECT a.account_id, a.account_code, a.description, a.company_id, a.type_id,
         t.type_name, c.class_id, c.class_name
  FROM ledger_accounts a
  JOIN account_types t ON a.type_id = t.type_id
  JOIN account_classes c ON t.class_id = c.class_id)"""

# Qualifying movement rows of the single report (company and cutoff) with their chart row.
REPORT_ROWS_CTE = CHART_CTE + f""",
rows_in AS (
  SELECT m.account_id, m.amount, c.company_id, c.class_id, c.type_id
  FROM daily_movements m JOIN chart c ON m.account_id = c.account_id
  WHERE c.company_id = {REPORT_COMPANY} AND m.entry_date <= {_D})"""

# The six class totals of the single report as one row.
REPORT_TOTALS_CTE = REPORT_ROWS_CTE + """,
tot AS (
  SELECT
    CASE WHEN count(*) > 0 THEN coalesce(sum(CASE WHEN class_id = 1 THEN amount END), 0) END AS income,
    CASE WHEN count(*) > 0 THEN coalesce(sum(CASE WHEN class_id = 2 THEN amount END), 0) END AS cost,
    CASE WHEN count(*) > 0 THEN coalesce(sum(CASE WHEN class_id = 5 THEN amount END), 0) END AS expense,
    CASE WHEN count(*) > 0 THEN coalesce(sum(CASE WHEN class_id = 3 THEN amount END), 0) END AS asset,
    CASE WHEN count(*) > 0 THEN coalesce(sum(CASE WHEN class_id = 4 THEN amount END), 0) END AS liability,
    CASE WHEN count(*) > 0 THEN coalesce(sum(CASE WHEN class_id = 6 THEN amount END), 0) END AS equity
  FROM rows_in),
net AS (
  SELECT CAST(coalesce(income, 0) - coalesce(cost, 0) - coalesce(expense, 0) AS DECIMAL(22,2)) AS net_result,
         CAST(coalesce(liability, 0) + coalesce(equity, 0)
              + coalesce(income, 0) - coalesce(cost, 0) - coalesce(expense, 0) AS DECIMAL(22,2)) AS total
  FROM tot)"""

# Per-account sums of the single report.
REPORT_SUMS_CTE = CHART_CTE + f""",
sums AS (
  SELECT m.account_id, sum(m.amount) AS balance
  FROM daily_movements m WHERE m.entry_date <= {_D} GROUP BY m.account_id),
bal AS (
  SELECT c.*, s.balance FROM chart c JOIN sums s ON c.account_id = s.account_id
  WHERE c.company_id = {REPORT_COMPANY})"""

# Counted rows of all companies at the cutoff, with company and class.
CUTOFF_ROWS_CTE = CHART_CTE + f""",
rows_in AS (
  SELECT m.account_id, m.amount, m.entry_date, c.company_id, c.class_id, c.type_id, c.type_name
  FROM daily_movements m JOIN chart c ON m.account_id = c.account_id
  WHERE m.entry_date <= {_D})"""


def _ledger(spark: SparkSession, data_dir: str):
    return read_ledger(spark, data_dir)


def _parts(spark: SparkSession, data_dir: str, whole: bool = True) -> report.StatementParts:
    """The pieces of the single report; ``whole=False`` when a job uses only one piece."""
    return report.StatementParts(_ledger(spark, data_dir), REPORT_AS_OF, REPORT_COMPANY, share_accounts=whole)


# ---------------------------------------------------------------- single report


def movements_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return scope.movements_as_of(read_table(spark, data_dir, "daily_movements"), REPORT_AS_OF)


MOVEMENTS_AS_OF_SQL = f"SELECT * FROM daily_movements WHERE entry_date <= {_D}"


def company_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return scope.company_accounts(read_table(spark, data_dir, "ledger_accounts"), REPORT_COMPANY)


COMPANY_ACCOUNTS_SQL = f"SELECT * FROM ledger_accounts WHERE company_id = {REPORT_COMPANY}"


def account_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    out = balances.account_balances(_ledger(spark, data_dir), REPORT_AS_OF, REPORT_COMPANY)
    return out.select(
        "account_id", "account_code", "description", "company_id", "type_id", "class_id", "class_name", "balance"
    )


ACCOUNT_BALANCES_SQL = "WITH " + REPORT_SUMS_CTE + """
SELECT account_id, account_code, description, company_id, type_id, class_id, class_name,
       CAST(balance AS DECIMAL(22,2)) AS balance
FROM bal"""


def class_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return _parts(spark, data_dir, whole=False).totals


CLASS_TOTALS_SQL = "WITH " + REPORT_TOTALS_CTE + """
SELECT CAST(income AS DECIMAL(22,2)) AS income, CAST(cost AS DECIMAL(22,2)) AS cost,
       CAST(expense AS DECIMAL(22,2)) AS expense, CAST(asset AS DECIMAL(22,2)) AS asset,
       CAST(liability AS DECIMAL(22,2)) AS liability, CAST(equity AS DECIMAL(22,2)) AS equity
FROM tot"""


def net_result(spark: SparkSession, data_dir: str) -> DataFrame:
    return totals.net_result(_parts(spark, data_dir, whole=False).totals)


NET_RESULT_SQL = "WITH " + REPORT_TOTALS_CTE + """
SELECT net_result, CASE WHEN net_result > 0 THEN 'NET PROFIT' ELSE 'NET LOSS' END AS label FROM net"""


def equity_anchor_type(spark: SparkSession, data_dir: str) -> DataFrame:
    ledger = _ledger(spark, data_dir)
    return totals.equity_anchor_type(ledger.accounts, ledger.types, REPORT_COMPANY)


EQUITY_ANCHOR_TYPE_SQL = f"""
SELECT CAST(coalesce(max(t.type_id), 0) AS INTEGER) AS type_id
FROM ledger_accounts a JOIN account_types t ON a.type_id = t.type_id
WHERE t.class_id = 6 AND a.company_id = {REPORT_COMPANY}"""


def liabilities_and_equity_total(spark: SparkSession, data_dir: str) -> DataFrame:
    return totals.liabilities_and_equity_total(_parts(spark, data_dir, whole=False).totals)


LIABILITIES_AND_EQUITY_TOTAL_SQL = "WITH " + REPORT_TOTALS_CTE + "\nSELECT total FROM net"


def position_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return _parts(spark, data_dir, whole=False).lines.select(*LINE_COLUMNS)


POSITION_LINES_SQL = "WITH " + REPORT_SUMS_CTE + """
SELECT account_id, account_code, description, type_id, type_name, class_id, class_name,
       CAST(balance AS DECIMAL(22,2)) AS amount
FROM bal WHERE class_id IN (3, 4, 6)"""


def net_result_line(spark: SparkSession, data_dir: str) -> DataFrame:
    return _parts(spark, data_dir, whole=False).net_line.select(
        "account", "account_type", "type_id", F.col("id").cast("int"), "acc_id", "description", "amount"
    )


NET_RESULT_LINE_SQL = "WITH " + REPORT_TOTALS_CTE + f""",
anchor AS (
  SELECT CAST(coalesce(max(t.type_id), 0) AS INTEGER) AS type_id
  FROM ledger_accounts a JOIN account_types t ON a.type_id = t.type_id
  WHERE t.class_id = 6 AND a.company_id = {REPORT_COMPANY})
SELECT 'Equity' AS account, 'Equity' AS account_type, anchor.type_id, -1 AS id, '-1' AS acc_id,
       CASE WHEN net_result > 0 THEN 'NET PROFIT' ELSE 'NET LOSS' END AS description,
       net_result AS amount
FROM net, anchor"""


def statement_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    return _parts(spark, data_dir).all_lines().select("account_id", "class_name", "section")


STATEMENT_SECTIONS_SQL = "WITH " + REPORT_SUMS_CTE + """,
lines AS (
  SELECT account_id, class_name FROM bal WHERE class_id IN (3, 4, 6)
  UNION ALL SELECT -1, 'Equity')
SELECT account_id, class_name,
       CASE lower(class_name) WHEN 'liabilities' THEN 'b' WHEN 'equity' THEN 'c' WHEN '-1' THEN 'd' ELSE 'a' END
         AS section
FROM lines"""


def statement_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    return _parts(spark, data_dir).subtotals().select("kind", "account", "account_type", "type_id", "amount", "n")


def suppress_repeated_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return _parts(spark, data_dir).kept_subtotals().select("kind", "account", "account_type", "type_id", "amount", "n")


def statement_footer(spark: SparkSession, data_dir: str) -> DataFrame:
    return _parts(spark, data_dir, whole=False).footer.select(*DISPLAY_COLUMNS[:2], F.col("id").cast("int"), *DISPLAY_COLUMNS[3:])


STATEMENT_FOOTER_SQL = "WITH " + REPORT_TOTALS_CTE + """
SELECT '99999999' AS account, 'Total Liability and Equity' AS account_type, 99999999 AS id,
       CAST(NULL AS VARCHAR) AS acc_id, 'Total Liability and Equity' AS description, total AS amount
FROM net"""


def statement_net_result_row(spark: SparkSession, data_dir: str) -> DataFrame:
    line = _parts(spark, data_dir, whole=False).net_line
    return line.where(F.col("amount") != 0).select(
        "account", "account_type", F.col("id").cast("int"), "acc_id", "description", "amount"
    )


STATEMENT_NET_RESULT_ROW_SQL = "WITH " + REPORT_TOTALS_CTE + """
SELECT 'Equity' AS account, 'Equity' AS account_type, -1 AS id, '-1' AS acc_id,
       CASE WHEN net_result > 0 THEN 'NET PROFIT' ELSE 'NET LOSS' END AS description, net_result AS amount
FROM net WHERE net_result <> 0"""


def statement_account_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = _parts(spark, data_dir, whole=False).lines
    return lines.where(
        F.col("amount").isNotNull()
        & (F.col("amount") != 0)
        & F.col("account_code").isNotNull()
        & F.col("description").isNotNull()
        & F.col("type_name").isNotNull()
        & F.col("class_name").isNotNull()
    ).select(
        F.col("class_name").alias("account"),
        F.col("type_name").alias("account_type"),
        F.col("account_id").alias("id"),
        F.col("account_code").alias("acc_id"),
        "description",
        "amount",
    )


STATEMENT_ACCOUNT_LINES_SQL = "WITH " + REPORT_SUMS_CTE + """
SELECT class_name AS account, type_name AS account_type, account_id AS id, account_code AS acc_id,
       description, CAST(balance AS DECIMAL(22,2)) AS amount
FROM bal
WHERE class_id IN (3, 4, 6) AND balance IS NOT NULL AND balance <> 0 AND account_code IS NOT NULL
  AND description IS NOT NULL AND type_name IS NOT NULL AND class_name IS NOT NULL"""


def hidden_statement_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return balances.hidden_statement_lines(_ledger(spark, data_dir), REPORT_AS_OF, REPORT_COMPANY)


HIDDEN_STATEMENT_LINES_SQL = "WITH " + REPORT_SUMS_CTE + """
SELECT account_id, company_id, type_id, class_id,
       CASE WHEN account_code IS NULL THEN 'code' WHEN description IS NULL THEN 'description'
            ELSE 'type_name' END AS missing,
       CAST(balance AS DECIMAL(22,2)) AS amount
FROM bal
WHERE class_id IN (3, 4, 6) AND balance IS NOT NULL AND balance <> 0
  AND (account_code IS NULL OR description IS NULL OR type_name IS NULL)"""


def negative_asset_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    return balances.negative_asset_balances(_ledger(spark, data_dir), REPORT_AS_OF, REPORT_COMPANY)


NEGATIVE_ASSET_BALANCES_SQL = "WITH " + REPORT_SUMS_CTE + """
SELECT account_id, company_id, account_code, description, type_id, CAST(balance AS DECIMAL(22,2)) AS balance
FROM bal WHERE class_id = 3 AND balance < 0"""


def financial_position(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.financial_position(_ledger(spark, data_dir), REPORT_AS_OF, REPORT_COMPANY)


def financial_position_all_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.financial_position(_ledger(spark, data_dir), None, None)


def statement_order(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.statement_order(_ledger(spark, data_dir), REPORT_AS_OF, REPORT_COMPANY)


def nonzero_with_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return _parts(spark, data_dir).final_rows().select("kind", *DISPLAY_COLUMNS, "total_rows")


# ---------------------------------------------------------------- all companies at the cutoff


def class_totals_by_company(spark: SparkSession, data_dir: str) -> DataFrame:
    return totals.class_totals_by_company(_ledger(spark, data_dir), REPORT_AS_OF)


_CLASS_SUMS = """
  CAST(coalesce(sum(CASE WHEN class_id = 1 THEN amount END), 0) AS DECIMAL(22,2)) AS income,
  CAST(coalesce(sum(CASE WHEN class_id = 2 THEN amount END), 0) AS DECIMAL(22,2)) AS cost,
  CAST(coalesce(sum(CASE WHEN class_id = 5 THEN amount END), 0) AS DECIMAL(22,2)) AS expense,
  CAST(coalesce(sum(CASE WHEN class_id = 3 THEN amount END), 0) AS DECIMAL(22,2)) AS asset,
  CAST(coalesce(sum(CASE WHEN class_id = 4 THEN amount END), 0) AS DECIMAL(22,2)) AS liability,
  CAST(coalesce(sum(CASE WHEN class_id = 6 THEN amount END), 0) AS DECIMAL(22,2)) AS equity"""

CLASS_TOTALS_BY_COMPANY_SQL = "WITH " + CUTOFF_ROWS_CTE + f"""
SELECT company_id, {_CLASS_SUMS}
FROM rows_in WHERE company_id IS NOT NULL GROUP BY company_id"""


def type_balances_by_company(spark: SparkSession, data_dir: str) -> DataFrame:
    return totals_select(balances.type_balances_by_company(_ledger(spark, data_dir), REPORT_AS_OF))


def totals_select(df: DataFrame) -> DataFrame:
    return df.select("company_id", "type_id", "type_name", "class_id", "amount", "accounts")


TYPE_BALANCES_BY_COMPANY_SQL = "WITH " + CUTOFF_ROWS_CTE + """
SELECT company_id, type_id, type_name, class_id, CAST(sum(amount) AS DECIMAL(22,2)) AS amount,
       count(DISTINCT account_id) AS accounts
FROM rows_in WHERE company_id IS NOT NULL GROUP BY company_id, type_id, type_name, class_id"""


def top_accounts_by_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return balances.top_accounts_by_balance(_ledger(spark, data_dir), REPORT_AS_OF, 10)


TOP_ACCOUNTS_BY_BALANCE_SQL = "WITH " + CUTOFF_ROWS_CTE + """,
b AS (
  SELECT company_id, account_id, class_id, sum(amount) AS balance FROM rows_in
  WHERE class_id IN (3, 4, 6) AND company_id IS NOT NULL GROUP BY company_id, account_id, class_id
  HAVING sum(amount) IS NOT NULL),
r AS (
  SELECT *, row_number() OVER (PARTITION BY company_id ORDER BY abs(balance) DESC, account_id) AS rank FROM b)
SELECT company_id, CAST(rank AS INTEGER) AS rank, account_id, class_id, CAST(balance AS DECIMAL(22,2)) AS balance
FROM r WHERE rank <= 10"""


def account_code_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    return balances.account_code_balances(_ledger(spark, data_dir), REPORT_AS_OF)


ACCOUNT_CODE_BALANCES_SQL = "WITH " + CUTOFF_ROWS_CTE + """
SELECT c.account_code, CAST(sum(r.amount) AS DECIMAL(22,2)) AS balance,
       count(DISTINCT r.account_id) AS accounts, count(DISTINCT r.company_id) AS companies
FROM rows_in r JOIN chart c ON r.account_id = c.account_id
WHERE c.account_code IS NOT NULL GROUP BY c.account_code"""


def unscoped_account_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return balances.unscoped_account_totals(_ledger(spark, data_dir), REPORT_AS_OF)


UNSCOPED_ACCOUNT_TOTALS_SQL = "WITH " + CUTOFF_ROWS_CTE + """
SELECT class_id, CAST(sum(amount) AS DECIMAL(22,2)) AS amount, count(DISTINCT account_id) AS accounts
FROM rows_in WHERE company_id IS NULL GROUP BY class_id"""


def leverage_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    return totals.leverage_ratios(_ledger(spark, data_dir), REPORT_AS_OF)


LEVERAGE_RATIOS_SQL = "WITH " + CUTOFF_ROWS_CTE + f""",
t AS (SELECT company_id, {_CLASS_SUMS} FROM rows_in WHERE company_id IS NOT NULL GROUP BY company_id),
e AS (SELECT *, CAST(equity + income - cost - expense AS DECIMAL(22,2)) AS total_equity FROM t)
SELECT company_id, total_equity,
       CASE WHEN total_equity <> 0 THEN CAST(liability AS DOUBLE) / CAST(total_equity AS DOUBLE) END
         AS debt_to_equity,
       CASE WHEN asset <> 0 THEN CAST(total_equity AS DOUBLE) / CAST(asset AS DOUBLE) END AS equity_ratio
FROM e"""


def statement_balance_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return totals.statement_balance_check(_ledger(spark, data_dir), REPORT_AS_OF)


STATEMENT_BALANCE_CHECK_SQL = "WITH " + CUTOFF_ROWS_CTE + f""",
t AS (SELECT company_id, {_CLASS_SUMS} FROM rows_in WHERE company_id IS NOT NULL GROUP BY company_id)
SELECT company_id, asset,
       CAST(liability + equity + income - cost - expense AS DECIMAL(22,2)) AS liabilities_and_equity,
       CAST(asset - (liability + equity + income - cost - expense) AS DECIMAL(22,2)) AS difference
FROM t"""


def dormant_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    ledger = _ledger(spark, data_dir)
    return balances.dormant_accounts(ledger.accounts, ledger.movements, REPORT_AS_OF)


DORMANT_ACCOUNTS_SQL = f"""
SELECT * FROM ledger_accounts a
WHERE NOT EXISTS (SELECT 1 FROM daily_movements m WHERE m.account_id = a.account_id AND m.entry_date <= {_D})"""


def comparative_class_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return totals.comparative_class_totals(_ledger(spark, data_dir), PRIOR_AS_OF, REPORT_AS_OF)


def _cmp(which: str, d: str) -> str:
    def s(k: int) -> str:
        return f"coalesce(sum(CASE WHEN class_id = {k} AND entry_date <= DATE '{d}' THEN amount END), 0)"

    return (
        f"CAST({s(3)} AS DECIMAL(22,2)) AS {which}_asset, CAST({s(4)} AS DECIMAL(22,2)) AS {which}_liability, "
        f"CAST({s(6)} AS DECIMAL(22,2)) AS {which}_equity, "
        f"CAST({s(1)} - {s(2)} - {s(5)} AS DECIMAL(22,2)) AS {which}_net_result"
    )


COMPARATIVE_CLASS_TOTALS_SQL = "WITH " + CUTOFF_ROWS_CTE + f""",
t AS (SELECT company_id, {_cmp('prior', PRIOR_AS_OF.isoformat())}, {_cmp('current', REPORT_AS_OF.isoformat())}
      FROM rows_in WHERE company_id IS NOT NULL GROUP BY company_id)
SELECT company_id, prior_asset, current_asset, prior_liability, current_liability, prior_equity,
       current_equity, prior_net_result, current_net_result FROM t"""


def account_period_rollforward(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.account_period_rollforward(_ledger(spark, data_dir), PERIOD_FROM, PERIOD_TO)


ACCOUNT_PERIOD_ROLLFORWARD_SQL = "WITH " + CHART_CTE + f""",
s AS (
  SELECT m.account_id,
         coalesce(sum(CASE WHEN m.entry_date < DATE '{PERIOD_FROM}' THEN m.amount END), 0) AS opening,
         coalesce(sum(CASE WHEN m.entry_date >= DATE '{PERIOD_FROM}' THEN m.amount END), 0) AS period_change
  FROM daily_movements m WHERE m.entry_date <= DATE '{PERIOD_TO}' GROUP BY m.account_id)
SELECT c.account_id, c.company_id, c.class_id, CAST(opening AS DECIMAL(22,2)) AS opening,
       CAST(period_change AS DECIMAL(22,2)) AS period_change,
       CAST(opening + period_change AS DECIMAL(22,2)) AS closing
FROM chart c JOIN s ON c.account_id = s.account_id"""


# ---------------------------------------------------------------- chart and feed quality


def load_chart_of_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the joined chart to a fresh folder and returns it as stored."""
    return loading.write_chart_of_accounts(_ledger(spark, data_dir), new_run_dir(spark, "chart_of_accounts"))


LOAD_CHART_OF_ACCOUNTS_SQL = "WITH " + CHART_CTE + "\nSELECT * FROM chart"


def chart_integrity_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    ledger = _ledger(spark, data_dir)
    return chart.chart_integrity_issues(ledger.accounts, ledger.types, ledger.classes)


CHART_INTEGRITY_ISSUES_SQL = """
WITH acc AS (
  SELECT a.*, t.type_id AS t_id, c.class_id AS c_id
  FROM ledger_accounts a LEFT JOIN account_types t ON a.type_id = t.type_id
  LEFT JOIN account_classes c ON t.class_id = c.class_id)
SELECT 'account' AS item_kind, account_id AS item_id, 'unknown_type' AS issue FROM acc WHERE t_id IS NULL
UNION ALL SELECT 'account', account_id, 'orphan_class' FROM acc WHERE t_id IS NOT NULL AND c_id IS NULL
UNION ALL SELECT 'account', account_id, 'null_code' FROM acc WHERE account_code IS NULL
UNION ALL SELECT 'account', account_id, 'null_description' FROM acc WHERE description IS NULL
UNION ALL SELECT 'account', account_id, 'null_company' FROM acc WHERE company_id IS NULL
UNION ALL SELECT 'type', t.type_id, 'type_unknown_class' FROM account_types t
  WHERE NOT EXISTS (SELECT 1 FROM account_classes c WHERE c.class_id = t.class_id)
UNION ALL SELECT 'type', type_id, 'type_null_name' FROM account_types WHERE type_name IS NULL"""


def load_daily_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes clean and quarantined rows in one pass; returns the clean table."""
    ledger = _ledger(spark, data_dir)
    out = new_run_dir(spark, "load_daily_movements")
    loading.write_checked_movements(ledger.movements, ledger.accounts, out)
    return loading.clean_movements_table(spark, out)


LOAD_DAILY_MOVEMENTS_SQL = """
SELECT m.* FROM daily_movements m
WHERE m.account_id IN (SELECT account_id FROM ledger_accounts)
  AND m.entry_date IS NOT NULL AND m.amount IS NOT NULL"""


def quarantine_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    ledger = _ledger(spark, data_dir)
    return quality.quarantine_movements(ledger.movements, ledger.accounts)


QUARANTINE_MOVEMENTS_SQL = """
WITH r AS (
  SELECT m.*,
    CASE WHEN m.account_id IS NULL THEN 'null_account'
         WHEN NOT EXISTS (SELECT 1 FROM ledger_accounts a WHERE a.account_id = m.account_id) THEN 'unknown_account'
         WHEN m.entry_date IS NULL THEN 'null_date'
         WHEN m.amount IS NULL THEN 'null_amount' END AS reason
  FROM daily_movements m)
SELECT * FROM r WHERE reason IS NOT NULL"""


def duplicate_movement_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_movement_rows(read_table(spark, data_dir, "daily_movements"))


DUPLICATE_MOVEMENT_ROWS_SQL = """
SELECT account_id, entry_date, amount, loaded_at, count(*) AS copies
FROM daily_movements GROUP BY ALL HAVING count(*) >= 2"""


def orphaned_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.orphaned_amounts(_ledger(spark, data_dir))


ORPHANED_AMOUNTS_SQL = """
WITH r AS (
  SELECT m.amount, a.company_id,
    CASE WHEN m.account_id IS NULL THEN 'null_account'
         WHEN a.account_id IS NULL THEN 'unknown_account'
         WHEN t.type_id IS NULL THEN 'unknown_type'
         WHEN c.class_id IS NULL THEN 'unknown_class' END AS reason
  FROM daily_movements m
  LEFT JOIN ledger_accounts a ON m.account_id = a.account_id
  LEFT JOIN account_types t ON a.type_id = t.type_id
  LEFT JOIN account_classes c ON t.class_id = c.class_id)
SELECT company_id, reason, CAST(sum(amount) AS DECIMAL(22,2)) AS amount, count(*) AS rows
FROM r WHERE reason IS NOT NULL GROUP BY company_id, reason"""


def late_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.late_movements(read_table(spark, data_dir, "daily_movements"), LATE_LAG_DAYS)


LATE_MOVEMENTS_SQL = f"""
WITH r AS (
  SELECT *, CAST(date_diff('day', entry_date, CAST(timezone('UTC', loaded_at) AS DATE)) AS INTEGER) AS delay_days
  FROM daily_movements WHERE entry_date IS NOT NULL)
SELECT * FROM r WHERE delay_days > {LATE_LAG_DAYS}"""


def restated_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.restated_months(_ledger(spark, data_dir), CLOSE_AT)


RESTATED_MONTHS_SQL = "WITH " + CHART_CTE + f""",
r AS (
  SELECT m.amount, c.company_id, c.class_id, date_trunc('month', m.entry_date) AS month
  FROM daily_movements m JOIN chart c ON m.account_id = c.account_id
  WHERE m.loaded_at > TIMESTAMPTZ '{CLOSE_AT.strftime('%Y-%m-%d %H:%M:%S')}+00'
    AND m.entry_date <= DATE '{CLOSE_AT.date().isoformat()}' AND c.company_id IS NOT NULL)
SELECT company_id, CAST(month AS DATE) AS month, {_CLASS_SUMS}, count(*) AS rows
FROM r GROUP BY company_id, month"""


def company_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    ledger = _ledger(spark, data_dir)
    return activity.company_activity_summary(ledger.movements, ledger.accounts)


COMPANY_ACTIVITY_SUMMARY_SQL = """
SELECT a.company_id, count(*) AS rows, count(DISTINCT m.account_id) AS accounts,
       min(m.entry_date) AS first_entry, max(m.entry_date) AS last_entry, max(m.loaded_at) AS last_loaded,
       count(*) FILTER (WHERE m.amount IS NULL) AS null_amounts
FROM daily_movements m JOIN ledger_accounts a ON m.account_id = a.account_id
WHERE a.company_id IS NOT NULL GROUP BY a.company_id"""


def hot_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.hot_accounts(read_table(spark, data_dir, "daily_movements"))


HOT_ACCOUNTS_SQL = """
WITH c AS (SELECT account_id, count(*) AS rows FROM daily_movements WHERE account_id IS NOT NULL GROUP BY account_id),
n AS (SELECT count(*) AS n FROM daily_movements WHERE account_id IS NOT NULL)
SELECT account_id, rows, rows / n AS share FROM c, n WHERE rows >= n / 100.0"""


def approx_top_accounts_by_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.approx_top_accounts_by_rows(read_table(spark, data_dir, "daily_movements"))


def approx_active_accounts_by_company(spark: SparkSession, data_dir: str) -> DataFrame:
    ledger = _ledger(spark, data_dir)
    return activity.approx_active_accounts_by_company(ledger.movements, ledger.accounts)


def approx_amount_quantiles_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.approx_amount_quantiles_by_class(_ledger(spark, data_dir))


def approx_load_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    ledger = _ledger(spark, data_dir)
    return activity.approx_load_lag_quantiles(ledger.movements, ledger.accounts)


def movement_amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    ledger = _ledger(spark, data_dir)
    return audit.movement_amount_outliers(ledger.movements, ledger.accounts)


MOVEMENT_AMOUNT_OUTLIERS_SQL = """
WITH r AS (
  SELECT m.* FROM daily_movements m JOIN ledger_accounts a ON m.account_id = a.account_id
  WHERE m.amount IS NOT NULL),
s AS (
  SELECT account_id, avg(CAST(amount AS DOUBLE)) AS mu, stddev_pop(CAST(amount AS DOUBLE)) AS sd
  FROM r GROUP BY account_id HAVING count(*) >= 30)
SELECT r.account_id, r.entry_date, r.amount, r.loaded_at, (CAST(r.amount AS DOUBLE) - mu) / sd AS z
FROM r JOIN s ON r.account_id = s.account_id
WHERE sd > 0 AND abs(CAST(r.amount AS DOUBLE) - mu) > 6 * sd"""


def movement_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    ledger = _ledger(spark, data_dir)
    return audit.movement_anomaly_scores(ledger.movements, ledger.accounts)


def audit_sample_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    ledger = _ledger(spark, data_dir)
    return audit.audit_sample_movements(ledger.movements, ledger.accounts, AUDIT_SAMPLE_SIZE, AUDIT_SEED)


def consolidation_account_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return consolidation.consolidation_account_groups(read_table(spark, data_dir, "ledger_accounts"))


def equity_anchor_by_company(spark: SparkSession, data_dir: str) -> DataFrame:
    ledger = _ledger(spark, data_dir)
    return totals.equity_anchor_by_company(ledger.accounts, ledger.types)


EQUITY_ANCHOR_BY_COMPANY_SQL = """
SELECT a.company_id, CAST(coalesce(max(t.type_id), 0) AS INTEGER) AS type_id
FROM ledger_accounts a LEFT JOIN account_types t ON a.type_id = t.type_id AND t.class_id = 6
WHERE a.company_id IS NOT NULL GROUP BY a.company_id"""


# ---------------------------------------------------------------- series


def daily_net_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the compacted table, partitioned by entry month; returns it as stored."""
    movements = read_table(spark, data_dir, "daily_movements")
    return loading.write_daily_net_changes(movements, new_run_dir(spark, "daily_net_changes"))


DAILY_NET_CHANGES_SQL = """
SELECT account_id, entry_date, CAST(sum(amount) AS DECIMAL(22,2)) AS amount, count(*) AS rows
FROM daily_movements WHERE account_id IS NOT NULL AND entry_date IS NOT NULL GROUP BY account_id, entry_date"""


def account_daily_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    ledger = _ledger(spark, data_dir)
    return series.account_daily_balances(ledger.movements, ledger.accounts)


ACCOUNT_DAILY_BALANCES_SQL = """
WITH d AS (
  SELECT m.account_id, m.entry_date, coalesce(sum(m.amount), 0) AS change
  FROM daily_movements m JOIN ledger_accounts a ON m.account_id = a.account_id
  WHERE m.entry_date IS NOT NULL GROUP BY m.account_id, m.entry_date)
SELECT account_id, entry_date, CAST(change AS DECIMAL(22,2)) AS day_change,
       CAST(sum(change) OVER (PARTITION BY account_id ORDER BY entry_date) AS DECIMAL(22,2)) AS balance
FROM d"""


def account_month_end_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    ledger = _ledger(spark, data_dir)
    return series.account_month_end_balances(ledger.movements, ledger.accounts)


ACCOUNT_MONTH_END_BALANCES_SQL = """
WITH d AS (
  SELECT m.account_id, last_day(m.entry_date) AS month_end, coalesce(sum(m.amount), 0) AS change
  FROM daily_movements m JOIN ledger_accounts a ON m.account_id = a.account_id
  WHERE m.entry_date IS NOT NULL GROUP BY m.account_id, last_day(m.entry_date))
SELECT account_id, month_end, CAST(change AS DECIMAL(22,2)) AS month_change,
       CAST(sum(change) OVER (PARTITION BY account_id ORDER BY month_end) AS DECIMAL(22,2)) AS balance
FROM d"""


def monthly_net_result(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.monthly_net_result(_ledger(spark, data_dir))


MONTHLY_NET_RESULT_SQL = "WITH " + CHART_CTE + """,
r AS (
  SELECT c.company_id, CAST(date_trunc('month', m.entry_date) AS DATE) AS month,
    CAST(coalesce(sum(CASE WHEN c.class_id = 1 THEN m.amount END), 0)
       - coalesce(sum(CASE WHEN c.class_id = 2 THEN m.amount END), 0)
       - coalesce(sum(CASE WHEN c.class_id = 5 THEN m.amount END), 0) AS DECIMAL(22,2)) AS net_result
  FROM daily_movements m JOIN chart c ON m.account_id = c.account_id
  WHERE m.entry_date IS NOT NULL AND c.company_id IS NOT NULL AND c.class_id IN (1, 2, 5)
  GROUP BY 1, 2)
SELECT company_id, month, net_result, CASE WHEN net_result > 0 THEN 'NET PROFIT' ELSE 'NET LOSS' END AS label
FROM r"""


def month_end_class_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.month_end_class_totals(_ledger(spark, data_dir))


MONTH_END_CLASS_TOTALS_SQL = "WITH " + CHART_CTE + """,
r AS (
  SELECT c.company_id, c.class_id, m.amount, m.entry_date
  FROM daily_movements m JOIN chart c ON m.account_id = c.account_id
  WHERE m.entry_date IS NOT NULL AND c.company_id IS NOT NULL),
span AS (
  SELECT company_id, CAST(date_trunc('month', min(entry_date)) AS DATE) AS first_m,
         CAST(date_trunc('month', max(entry_date)) AS DATE) AS last_m FROM r GROUP BY company_id),
grid AS (
  SELECT company_id, last_day(CAST(g.m AS DATE)) AS month_end
  FROM span, LATERAL (SELECT unnest(generate_series(first_m, last_m, INTERVAL 1 MONTH)) AS m) g)
SELECT g.company_id, g.month_end,
  CAST(coalesce(sum(CASE WHEN r.class_id = 1 THEN r.amount END), 0) AS DECIMAL(22,2)) AS income,
  CAST(coalesce(sum(CASE WHEN r.class_id = 2 THEN r.amount END), 0) AS DECIMAL(22,2)) AS cost,
  CAST(coalesce(sum(CASE WHEN r.class_id = 5 THEN r.amount END), 0) AS DECIMAL(22,2)) AS expense,
  CAST(coalesce(sum(CASE WHEN r.class_id = 3 THEN r.amount END), 0) AS DECIMAL(22,2)) AS asset,
  CAST(coalesce(sum(CASE WHEN r.class_id = 4 THEN r.amount END), 0) AS DECIMAL(22,2)) AS liability,
  CAST(coalesce(sum(CASE WHEN r.class_id = 6 THEN r.amount END), 0) AS DECIMAL(22,2)) AS equity
FROM grid g LEFT JOIN r ON r.company_id = g.company_id AND r.entry_date <= g.month_end
GROUP BY g.company_id, g.month_end"""


def retained_earnings_rollforward(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.retained_earnings_rollforward(_ledger(spark, data_dir))


RETAINED_EARNINGS_ROLLFORWARD_SQL = "WITH " + CHART_CTE + """,
r AS (
  SELECT c.company_id, year(m.entry_date) AS y,
    CASE c.class_id WHEN 1 THEN coalesce(m.amount, 0) ELSE -coalesce(m.amount, 0) END AS v
  FROM daily_movements m JOIN chart c ON m.account_id = c.account_id
  WHERE m.entry_date IS NOT NULL AND c.company_id IS NOT NULL AND c.class_id IN (1, 2, 5)),
span AS (SELECT company_id, min(y) AS y0, max(y) AS y1 FROM r GROUP BY company_id),
grid AS (SELECT company_id, unnest(generate_series(y0, y1)) AS year FROM span)
SELECT g.company_id, CAST(g.year AS INTEGER) AS year,
  CAST(coalesce(sum(CASE WHEN r.y < g.year THEN r.v END), 0) AS DECIMAL(22,2)) AS opening,
  CAST(coalesce(sum(CASE WHEN r.y = g.year THEN r.v END), 0) AS DECIMAL(22,2)) AS year_result,
  CAST(coalesce(sum(r.v), 0) AS DECIMAL(22,2)) AS closing
FROM grid g LEFT JOIN r ON r.company_id = g.company_id AND r.y <= g.year
GROUP BY g.company_id, g.year"""


def unbalanced_company_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.unbalanced_company_days(_ledger(spark, data_dir))


UNBALANCED_COMPANY_DAYS_SQL = "WITH " + CHART_CTE + """,
d AS (
  SELECT c.company_id, m.entry_date,
    coalesce(sum(CASE WHEN c.class_id IN (3, 2, 5) THEN m.amount WHEN c.class_id IN (4, 6, 1) THEN -m.amount END), 0)
      AS imbalance,
    count(*) AS rows
  FROM daily_movements m JOIN chart c ON m.account_id = c.account_id
  WHERE m.entry_date IS NOT NULL AND c.company_id IS NOT NULL GROUP BY 1, 2)
SELECT company_id, entry_date, CAST(imbalance AS DECIMAL(22,2)) AS imbalance, rows FROM d WHERE imbalance <> 0"""


# ---------------------------------------------------------------- request log


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_requests(spark, data_dir)


def validate_statement_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes valid and rejected requests (with the raw text); returns the parsed rows."""
    stored = loading.write_validated_requests(_requests(spark, data_dir), new_run_dir(spark, "statement_requests"))
    return stored.select("request_id", "scope_company", "as_of", "status")


PARSED_REQUESTS_CTE = r"""parsed AS (
  SELECT request_id, requested_at, requested_by,
    CASE WHEN company_id = 0 THEN NULL ELSE company_id END AS scope_company,
    date_to IS NULL OR date_to = '' AS unset,
    CASE WHEN regexp_full_match(date_to, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
           THEN CAST(try_strptime(date_to, '%Y-%m-%d') AS DATE)
         WHEN regexp_full_match(date_to, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
           THEN CAST(try_strptime(date_to, '%Y-%m-%d %H:%M:%S') AS DATE) END AS parsed_date
  FROM statement_requests),
checked AS (
  SELECT request_id, requested_at, requested_by, scope_company,
    CASE WHEN unset THEN NULL ELSE parsed_date END AS as_of,
    CASE WHEN unset OR parsed_date IS NOT NULL THEN 'ok' ELSE 'rejected' END AS status
  FROM parsed)"""

VALIDATE_STATEMENT_REQUESTS_SQL = "WITH " + PARSED_REQUESTS_CTE + """
SELECT request_id, scope_company, as_of, status FROM checked"""


def unique_report_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.unique_report_parameters(_requests(spark, data_dir)).drop("report_key")


UNIQUE_REPORT_PARAMETERS_SQL = "WITH " + PARSED_REQUESTS_CTE + """
SELECT scope_company, as_of, count(*) AS requests, min(requested_at) AS first_requested,
       max(requested_at) AS last_requested, count(DISTINCT requested_by) AS users
FROM checked WHERE status = 'ok' GROUP BY scope_company, as_of"""

# Class totals of every valid request, by brute force over all its qualifying rows.
REQUEST_TOTALS_CTE = PARSED_REQUESTS_CTE + ",\n" + CHART_CTE + """,
req_rows AS (
  SELECT q.request_id, c.class_id, m.amount, m.loaded_at AS seen
  FROM checked q
  LEFT JOIN chart c ON q.scope_company IS NULL OR c.company_id = q.scope_company
  LEFT JOIN daily_movements m ON m.account_id = c.account_id
       AND (q.as_of IS NULL OR m.entry_date <= q.as_of)
  WHERE q.status = 'ok'),
req_tot AS (
  SELECT request_id,
    CASE WHEN count(seen) > 0 THEN 1 END AS any_row,
    coalesce(sum(CASE WHEN class_id = 1 THEN amount END), 0) AS income,
    coalesce(sum(CASE WHEN class_id = 2 THEN amount END), 0) AS cost,
    coalesce(sum(CASE WHEN class_id = 5 THEN amount END), 0) AS expense,
    coalesce(sum(CASE WHEN class_id = 3 THEN amount END), 0) AS asset,
    coalesce(sum(CASE WHEN class_id = 4 THEN amount END), 0) AS liability,
    coalesce(sum(CASE WHEN class_id = 6 THEN amount END), 0) AS equity
  FROM req_rows GROUP BY request_id)"""


def request_class_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return batch.request_class_totals(_ledger(spark, data_dir), _requests(spark, data_dir))


def _req_cols() -> str:
    return ", ".join(
        f"CAST(CASE WHEN any_row = 1 THEN {n} END AS DECIMAL(22,2)) AS {n}"
        for n in ("income", "cost", "expense", "asset", "liability", "equity")
    )


REQUEST_CLASS_TOTALS_SQL = "WITH " + REQUEST_TOTALS_CTE + f"\nSELECT request_id, {_req_cols()} FROM req_tot"


def request_net_result(spark: SparkSession, data_dir: str) -> DataFrame:
    return batch.request_net_result(_ledger(spark, data_dir), _requests(spark, data_dir))


REQUEST_NET_RESULT_SQL = "WITH " + REQUEST_TOTALS_CTE + """
SELECT request_id, CAST(income - cost - expense AS DECIMAL(22,2)) AS net_result,
  CASE WHEN income - cost - expense > 0 THEN 'NET PROFIT' ELSE 'NET LOSS' END AS label,
  CAST(liability + equity + income - cost - expense AS DECIMAL(22,2)) AS footer,
  CAST(asset AS DECIMAL(22,2)) AS asset
FROM req_tot"""


def request_balance_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return batch.request_balance_check(_ledger(spark, data_dir), _requests(spark, data_dir))


REQUEST_BALANCE_CHECK_SQL = "WITH " + REQUEST_TOTALS_CTE + """
SELECT request_id, CAST(asset AS DECIMAL(22,2)) AS asset,
  CAST(liability + equity + income - cost - expense AS DECIMAL(22,2)) AS footer,
  CAST(asset - (liability + equity + income - cost - expense) AS DECIMAL(22,2)) AS difference
FROM req_tot WHERE asset <> liability + equity + income - cost - expense"""


def request_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    return restatement.request_restatement(_ledger(spark, data_dir), _requests(spark, data_dir))


REQUEST_RESTATEMENT_SQL = "WITH " + PARSED_REQUESTS_CTE + ",\n" + CHART_CTE + """,
r AS (
  SELECT q.request_id, q.requested_at, c.class_id, m.amount, m.loaded_at,
    CASE WHEN c.class_id = 1 THEN coalesce(m.amount, 0)
         WHEN c.class_id IN (2, 5) THEN -coalesce(m.amount, 0) ELSE 0 END AS net
  FROM checked q
  LEFT JOIN chart c ON q.scope_company IS NULL OR c.company_id = q.scope_company
  LEFT JOIN daily_movements m ON m.account_id = c.account_id AND (q.as_of IS NULL OR m.entry_date <= q.as_of)
  WHERE q.status = 'ok')
SELECT request_id,
  CAST(coalesce(sum(CASE WHEN class_id = 3 AND loaded_at <= requested_at THEN amount END), 0) AS DECIMAL(22,2))
    AS asset_then,
  CAST(coalesce(sum(CASE WHEN class_id = 3 AND loaded_at IS NOT NULL THEN amount END), 0) AS DECIMAL(22,2))
    AS asset_now,
  CAST(coalesce(sum(CASE WHEN loaded_at <= requested_at THEN net END), 0) AS DECIMAL(22,2)) AS net_result_then,
  CAST(coalesce(sum(CASE WHEN loaded_at IS NOT NULL THEN net END), 0) AS DECIMAL(22,2)) AS net_result_now,
  count(loaded_at) FILTER (WHERE loaded_at > requested_at) AS late_rows
FROM r GROUP BY request_id"""


def request_restatement_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return restatement.request_restatement_by_day(_ledger(spark, data_dir), _requests(spark, data_dir))


REQUEST_RESTATEMENT_BY_DAY_SQL = "WITH " + PARSED_REQUESTS_CTE + ",\n" + CHART_CTE + """,
late AS (
  SELECT q.request_id, CAST(m.loaded_at AS DATE) AS load_day, count(*) AS n,
    sum(CASE WHEN c.class_id = 3 THEN coalesce(m.amount, 0) ELSE 0 END) AS asset,
    sum(CASE WHEN c.class_id = 1 THEN coalesce(m.amount, 0)
             WHEN c.class_id IN (2, 5) THEN -coalesce(m.amount, 0) ELSE 0 END) AS net
  FROM checked q
  JOIN chart c ON q.scope_company IS NULL OR c.company_id = q.scope_company
  JOIN daily_movements m ON m.account_id = c.account_id AND m.loaded_at > q.requested_at
    AND (q.as_of IS NULL OR m.entry_date <= q.as_of)
  WHERE q.status = 'ok'
  GROUP BY ALL)
SELECT request_id, load_day,
  CAST(sum(n) OVER w AS BIGINT) AS late_rows,
  CAST(sum(asset) OVER w AS DECIMAL(22,2)) AS asset_change,
  CAST(sum(net) OVER w AS DECIMAL(22,2)) AS net_result_change
FROM late WINDOW w AS (PARTITION BY request_id ORDER BY load_day)"""


def financial_position_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return batch.financial_position_batch(_ledger(spark, data_dir), _requests(spark, data_dir))


def write_financial_position_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    path = new_run_dir(spark, "financial_position_reports")
    return batch.write_financial_position_reports(_ledger(spark, data_dir), _requests(spark, data_dir), path)


# ---------------------------------------------------------------- fiscal years and open balances


def statement_by_fiscal_year(spark: SparkSession, data_dir: str) -> DataFrame:
    years = read_table(spark, data_dir, "fiscal_years")
    path = new_run_dir(spark, "fiscal_year_statements")
    return fiscal_statements.statement_by_fiscal_year(_ledger(spark, data_dir), _requests(spark, data_dir), years, path)


# Every movement of a fiscal year's company up to the year's end.
FISCAL_ROWS_CTE = CHART_CTE + """,
fiscal_rows AS (
  SELECT y.fiscal_year_id, y.company_id, y.end_date, c.* EXCLUDE (company_id),
    m.amount AS amount, m.entry_date >= y.start_date AS in_year
  FROM fiscal_years y JOIN chart c ON c.company_id = y.company_id
  JOIN daily_movements m ON m.account_id = c.account_id AND m.entry_date <= y.end_date)"""

STATEMENT_BY_FISCAL_YEAR_SQL = "WITH " + FISCAL_ROWS_CTE + """,
wanted AS (
  SELECT * FROM fiscal_rows WHERE fiscal_year_id IN (
    SELECT y.fiscal_year_id FROM fiscal_years y JOIN statement_requests q
      ON q.fiscal_year = CAST(y.fiscal_year AS VARCHAR) AND coalesce(q.company_id, 0) IN (0, y.company_id))),
totals AS (
  SELECT fiscal_year_id, in_year, amount,
    CASE class_id WHEN 1 THEN amount WHEN 2 THEN -amount WHEN 5 THEN -amount ELSE 0 END AS net,
    CASE class_id WHEN 3 THEN 0 WHEN 7 THEN 0 WHEN 2 THEN -amount WHEN 5 THEN -amount ELSE amount END AS total
  FROM wanted),
rows_out AS (
  SELECT fiscal_year_id, 'line' AS kind, class_name AS account, type_name AS account_type, account_id AS id,
    account_code AS acc_id, description, sum(amount) AS amount, sum(amount) FILTER (WHERE in_year) AS year_change
  FROM wanted WHERE class_id IN (3, 4, 6) AND account_code IS NOT NULL AND description IS NOT NULL AND type_name IS NOT NULL
  GROUP BY ALL
  UNION ALL
  SELECT fiscal_year_id, 'result', 'Equity', 'Equity', -1, '-1',
    CASE WHEN sum(net) > 0 THEN 'NET PROFIT' ELSE 'NET LOSS' END, sum(net), sum(net) FILTER (WHERE in_year)
  FROM totals GROUP BY fiscal_year_id
  UNION ALL
  SELECT fiscal_year_id, 'closing', '99999999', 'Total Liability and Equity', 99999999, NULL,
    'Total Liability and Equity', sum(total), sum(total) FILTER (WHERE in_year)
  FROM totals GROUP BY fiscal_year_id)
SELECT * REPLACE (CAST(amount AS DECIMAL(22,2)) AS amount, CAST(coalesce(year_change, 0) AS DECIMAL(22,2)) AS year_change)
FROM rows_out WHERE amount <> 0"""


def cash_flow_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    years, activities = read_table(spark, data_dir, "fiscal_years"), read_table(spark, data_dir, "cash_flow_types")
    return fiscal.cash_flow_statement(_ledger(spark, data_dir), years, activities)


CASH_FLOW_STATEMENT_SQL = "WITH " + FISCAL_ROWS_CTE + """,
r AS (
  SELECT f.*, t.activity, f.class_id = 3 AND coalesce(t.activity, '') = 'cash' AS is_cash
  FROM fiscal_rows f LEFT JOIN cash_flow_types t ON t.type_id = f.type_id),
changes AS (
  SELECT fiscal_year_id, coalesce(activity, 'unclassified') AS activity, type_id,
    coalesce(sum(CASE WHEN class_id = 3 THEN -amount ELSE amount END), 0) AS amount
  FROM r WHERE in_year AND NOT is_cash AND class_id IN (3, 4, 6) GROUP BY ALL),
tot AS (
  SELECT y.fiscal_year_id,
    coalesce(sum(r.amount) FILTER (WHERE is_cash AND NOT in_year), 0) AS opening,
    coalesce(sum(r.amount) FILTER (WHERE is_cash), 0) AS closing,
    coalesce(sum(CASE WHEN class_id = 1 THEN r.amount ELSE -r.amount END)
      FILTER (WHERE in_year AND class_id IN (1, 2, 5)), 0) AS net
  FROM fiscal_years y LEFT JOIN r ON r.fiscal_year_id = y.fiscal_year_id GROUP BY 1),
other AS (SELECT fiscal_year_id, sum(amount) AS amount FROM changes GROUP BY 1)
SELECT fiscal_year_id, 'change' AS line, activity, type_id, CAST(amount AS DECIMAL(22,2)) AS amount FROM changes
UNION ALL SELECT fiscal_year_id, 'opening cash', NULL, NULL, opening FROM tot
UNION ALL SELECT fiscal_year_id, 'closing cash', NULL, NULL, closing FROM tot
UNION ALL SELECT fiscal_year_id, 'net result', NULL, NULL, net FROM tot
UNION ALL SELECT tot.fiscal_year_id, 'unexplained', NULL, NULL, closing - opening - net - coalesce(other.amount, 0)
  FROM tot LEFT JOIN other ON other.fiscal_year_id = tot.fiscal_year_id"""


def close_fiscal_years(spark: SparkSession, data_dir: str) -> DataFrame:
    return fiscal.close_fiscal_years(_ledger(spark, data_dir), read_table(spark, data_dir, "fiscal_years"))


CLOSE_FISCAL_YEARS_SQL = "WITH " + FISCAL_ROWS_CTE + """,
equity AS (
  SELECT company_id, account_id FROM chart WHERE class_id = 6 AND company_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY company_id ORDER BY type_id DESC, account_id) = 1),
sums AS (
  SELECT f.fiscal_year_id, f.account_id, f.class_id, f.end_date, e.account_id AS equity_id, sum(f.amount) AS amount
  FROM fiscal_rows f JOIN equity e ON e.company_id = f.company_id
  WHERE f.in_year AND f.class_id IN (1, 2, 5) GROUP BY ALL HAVING sum(f.amount) <> 0)
SELECT fiscal_year_id, account_id, end_date AS entry_date, CAST(-amount AS DECIMAL(22,2)) AS amount FROM sums
UNION ALL
SELECT fiscal_year_id, equity_id, end_date, CAST(sum(CASE WHEN class_id = 1 THEN amount ELSE -amount END) AS DECIMAL(22,2))
FROM sums GROUP BY ALL HAVING sum(CASE WHEN class_id = 1 THEN amount ELSE -amount END) <> 0"""


def aged_open_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    return aging.aged_open_balances(_ledger(spark, data_dir), REPORT_AS_OF)


AGED_OPEN_BALANCES_SQL = "WITH " + CHART_CTE + f""",
r AS (
  SELECT c.account_id, c.company_id, c.type_id, m.entry_date, m.amount,
    sum(m.amount) OVER (PARTITION BY c.account_id) AS balance
  FROM daily_movements m JOIN chart c ON c.account_id = m.account_id
  WHERE c.class_id IN (3, 4) AND m.entry_date <= {_D} AND m.amount IS NOT NULL),
own AS (
  SELECT *, sum(abs(amount)) OVER (PARTITION BY account_id ORDER BY entry_date DESC
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - abs(amount) AS later
  FROM r WHERE balance <> 0 AND sign(amount) = sign(balance)),
aged AS (
  SELECT *, {_D} - entry_date AS age,
    CAST(sign(balance) AS INT) * least(abs(amount), greatest(abs(balance) - later, 0)) AS still_open
  FROM own)
SELECT account_id, company_id, type_id, CAST(any_value(balance) AS DECIMAL(22,2)) AS balance,
  CAST(sum(CASE WHEN age <= 30 THEN still_open ELSE 0 END) AS DECIMAL(22,2)) AS days_0_30,
  CAST(sum(CASE WHEN age BETWEEN 31 AND 60 THEN still_open ELSE 0 END) AS DECIMAL(22,2)) AS days_31_60,
  CAST(sum(CASE WHEN age BETWEEN 61 AND 90 THEN still_open ELSE 0 END) AS DECIMAL(22,2)) AS days_61_90,
  CAST(sum(CASE WHEN age > 90 THEN still_open ELSE 0 END) AS DECIMAL(22,2)) AS over_90
FROM aged GROUP BY account_id, company_id, type_id"""


# ---------------------------------------------------------------- incremental and streaming


def merge_daily_net_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    movements = read_table(spark, data_dir, "daily_movements")
    path = new_run_dir(spark, "merge_daily_net_changes")
    return incremental.merge_daily_net_changes(spark, movements, path)


MERGE_DAILY_NET_CHANGES_SQL = DAILY_NET_CHANGES_SQL


def upsert_account_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    ledger = _ledger(spark, data_dir)
    path = new_run_dir(spark, "upsert_account_balances")
    return incremental.upsert_account_balances(spark, ledger.movements, ledger.accounts, path)


UPSERT_ACCOUNT_BALANCES_SQL = """
SELECT m.account_id, CAST(sum(m.amount) AS DECIMAL(22,2)) AS balance, count(*) AS rows,
       max(m.loaded_at) AS last_loaded_at
FROM daily_movements m JOIN ledger_accounts a ON m.account_id = a.account_id GROUP BY m.account_id"""


def incremental_month_end_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refreshes the table as the feed grows: once per year of arrivals, then once
    more over the whole feed (which finds nothing new)."""
    ledger = _ledger(spark, data_dir)
    path = new_run_dir(spark, "month_end_class_totals")
    years = [r.y for r in ledger.movements.select(F.year(incremental.load_day()).alias("y")).distinct().orderBy("y").collect()]
    for y in years:
        grown = ledger.movements.where(F.col("loaded_at") < F.lit(datetime(y + 1, 1, 1, tzinfo=timezone.utc)))
        incremental.incremental_month_end_refresh(spark, _with_movements(ledger, grown), path)
    return incremental.incremental_month_end_refresh(spark, ledger, path)


def _with_movements(ledger: Ledger, movements: DataFrame) -> Ledger:
    return Ledger(movements=movements, accounts=ledger.accounts, types=ledger.types, classes=ledger.classes)


INCREMENTAL_MONTH_END_REFRESH_SQL = MONTH_END_CLASS_TOTALS_SQL


def streaming_daily_net_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    run = new_run_dir(spark, "streaming_daily_net_changes")
    stream = feeds.movement_stream(spark, f"{data_dir}/daily_movements.parquet")
    table, query = feeds.daily_net_changes_stream(spark, stream, f"{run}/table", f"{run}/checkpoint")
    query.awaitTermination()
    return table.read()


STREAMING_DAILY_NET_CHANGES_SQL = DAILY_NET_CHANGES_SQL


def streaming_daily_load_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    run = new_run_dir(spark, "streaming_daily_load_volume")
    stream = feeds.movement_stream(spark, f"{data_dir}/daily_movements.parquet")
    accounts = read_table(spark, data_dir, "ledger_accounts")
    table, query = feeds.daily_load_volume_stream(spark, stream, accounts, f"{run}/table", f"{run}/checkpoint")
    query.awaitTermination()
    return table.read()


STREAMING_DAILY_LOAD_VOLUME_SQL = """
SELECT a.company_id, CAST(timezone('UTC', m.loaded_at) AS DATE) AS load_day, count(*) AS rows,
       CAST(sum(m.amount) AS DECIMAL(22,2)) AS amount
FROM daily_movements m LEFT JOIN ledger_accounts a ON m.account_id = a.account_id
GROUP BY 1, 2"""


def streaming_class_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    run = new_run_dir(spark, "streaming_class_totals")
    stream = feeds.movement_stream(spark, f"{data_dir}/daily_movements.parquet")
    table, query = feeds.class_totals_stream(spark, stream, _ledger(spark, data_dir), f"{run}/table", f"{run}/checkpoint")
    query.awaitTermination()
    return table.read()


STREAMING_CLASS_TOTALS_SQL = "WITH " + CHART_CTE + f"""
SELECT c.company_id, {_CLASS_SUMS}
FROM daily_movements m JOIN (SELECT account_id, company_id, class_id FROM chart) c ON m.account_id = c.account_id
WHERE c.company_id IS NOT NULL GROUP BY c.company_id"""


# ---------------------------------------------------------------- reconciliation and history


def match_offsetting_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    return offsetting.match_offsetting_movements(_ledger(spark, data_dir), OFFSETTING_DAYS)


def rebuild_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    return postings.rebuild_postings(_ledger(spark, data_dir))


def settled_item_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    activities = read_table(spark, data_dir, "cash_flow_types")
    return settlement.settled_item_sets(_ledger(spark, data_dir), activities, SETTLEMENT_DAYS, SETTLEMENT_ITEMS)


def account_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    return level_shifts.account_level_shifts(_ledger(spark, data_dir), LEVELS_FROM, LEVELS_TO)


def figure_validity_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    return validity.figure_validity_periods(_ledger(spark, data_dir))


# The figures of every month end on every day on which something arrived, then only where they change.
FIGURE_VALIDITY_PERIODS_SQL = "WITH " + CHART_CTE + """,
arrived AS (
  SELECT c.company_id, last_day(m.entry_date) AS month_end, CAST(timezone('UTC', m.loaded_at) AS DATE) AS day, c.class_id,
         sum(coalesce(m.amount, 0)) AS amount
  FROM daily_movements m JOIN chart c ON m.account_id = c.account_id
  WHERE m.entry_date IS NOT NULL AND c.company_id IS NOT NULL GROUP BY ALL),
months AS (
  SELECT company_id, last_day(CAST(unnest(generate_series(date_trunc('month', min(month_end)), max(month_end), INTERVAL 1 MONTH)) AS DATE)) AS month_end
  FROM arrived GROUP BY company_id),
days AS (
  SELECT DISTINCT x.company_id, x.month_end, greatest(a.day, x.month_end + 1) AS day
  FROM months x JOIN arrived a ON a.company_id = x.company_id
  UNION SELECT company_id, month_end, month_end + 1 FROM months),
changes AS (
  SELECT x.company_id, x.month_end, greatest(a.day, x.month_end + 1) AS day,
    sum(CASE WHEN class_id = 3 THEN amount ELSE 0 END) AS asset, sum(CASE WHEN class_id = 4 THEN amount ELSE 0 END) AS liability,
    sum(CASE WHEN class_id = 6 THEN amount ELSE 0 END) AS equity,
    sum(CASE WHEN class_id = 1 THEN amount WHEN class_id IN (2, 5) THEN -amount ELSE 0 END) AS net_result
  FROM months x JOIN arrived a ON a.company_id = x.company_id AND a.month_end <= x.month_end GROUP BY ALL),
figures AS (
  SELECT company_id, month_end, day, coalesce(sum(asset) OVER w, 0) AS asset, coalesce(sum(liability) OVER w, 0) AS liability,
         coalesce(sum(equity) OVER w, 0) AS equity, coalesce(sum(net_result) OVER w, 0) AS net_result
  FROM days LEFT JOIN changes USING (company_id, month_end, day) WINDOW w AS (PARTITION BY company_id, month_end ORDER BY day)),
news AS (
  SELECT *, row(asset, liability, equity, net_result) AS own, lag(row(asset, liability, equity, net_result)) OVER (PARTITION BY company_id, month_end ORDER BY day) AS before
  FROM figures)
SELECT company_id, month_end, day AS valid_from, lead(day) OVER (PARTITION BY company_id, month_end ORDER BY day) - 1 AS valid_to,
  CAST(asset AS DECIMAL(22,2)) AS asset, CAST(liability AS DECIMAL(22,2)) AS liability, CAST(equity AS DECIMAL(22,2)) AS equity, CAST(net_result AS DECIMAL(22,2)) AS net_result
FROM news WHERE before IS NULL OR own <> before"""


def posting_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Also writes the finished bursts to a table."""
    run = new_run_dir(spark, "posting_bursts")
    stream = feeds.movement_stream(spark, f"{data_dir}/daily_movements.parquet")
    accounts = read_table(spark, data_dir, "ledger_accounts")
    parts, query = feeds.posting_bursts_stream(spark, stream, accounts, BURST_GAP, f"{run}/parts", f"{run}/checkpoint")
    query.awaitTermination()
    return bursts.write_bursts(parts.rows(), BURST_GAP, f"{run}/bursts")


POSTING_BURSTS_SQL = f"""
WITH arrived AS (
  SELECT a.company_id, m.loaded_at, m.amount,
    m.loaded_at - lag(m.loaded_at) OVER (PARTITION BY a.company_id ORDER BY m.loaded_at) AS silence
  FROM daily_movements m LEFT JOIN ledger_accounts a ON m.account_id = a.account_id),
numbered AS (
  SELECT *, sum(CASE WHEN silence < INTERVAL '{BURST_GAP.total_seconds()} seconds' THEN 0 ELSE 1 END)
    OVER (PARTITION BY company_id ORDER BY loaded_at) AS burst
  FROM arrived)
SELECT company_id, min(loaded_at) AS first_at, max(loaded_at) AS last_at, count(*) AS rows, CAST(sum(amount) AS DECIMAL(22,2)) AS amount
FROM numbered GROUP BY company_id, burst"""


def seasonal_movement_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    return seasons.seasonal_movement_pattern(_ledger(spark, data_dir))


def accrue_late_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    return accruals.accrue_late_costs(_ledger(spark, data_dir), CLOSE_MONTH)


# Each factor and each product of factors is worked out from the movements anew.
ACCRUE_LATE_COSTS_SQL = "WITH " + CHART_CTE + f""",
rows_in AS (
  SELECT c.company_id, m.amount, date_diff('month', date_trunc('month', m.entry_date), DATE '{CLOSE_MONTH}') AS reached,
    greatest(date_diff('month', date_trunc('month', m.entry_date), date_trunc('month', CAST(timezone('UTC', m.loaded_at) AS DATE))), 0) AS age
  FROM daily_movements m JOIN chart c ON m.account_id = c.account_id
  WHERE c.class_id IN (2, 5) AND c.company_id IS NOT NULL AND m.amount IS NOT NULL AND m.entry_date < DATE '{CLOSE_MONTH}' + INTERVAL 1 MONTH
    AND timezone('UTC', m.loaded_at) < DATE '{CLOSE_MONTH}' + INTERVAL 1 MONTH),
ages AS (SELECT company_id, unnest(generate_series(0, max(reached))) AS age FROM rows_in GROUP BY company_id),
factors AS (
  SELECT a.company_id, a.age,
    CASE WHEN sum(CASE WHEN r.age <= a.age THEN r.amount END) > 0
      THEN CAST(sum(CASE WHEN r.age <= a.age + 1 THEN r.amount END) AS DOUBLE) / CAST(sum(CASE WHEN r.age <= a.age THEN r.amount END) AS DOUBLE)
      ELSE 1 END AS factor
  FROM ages a LEFT JOIN rows_in r ON r.company_id = a.company_id AND r.reached >= a.age + 1 GROUP BY ALL),
arrived AS (SELECT company_id, reached, sum(amount) AS arrived FROM rows_in GROUP BY ALL)
SELECT a.company_id, CAST(DATE '{CLOSE_MONTH}' - to_months(CAST(a.reached AS INTEGER)) AS DATE) AS entry_month, CAST(a.arrived AS DECIMAL(22,2)) AS arrived,
  CAST(a.arrived AS DOUBLE) * product(f.factor) AS expected
FROM arrived a JOIN factors f ON f.company_id = a.company_id AND f.age >= a.reached GROUP BY a.company_id, a.reached, a.arrived"""


def archive_old_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    movements = read_table(spark, data_dir, "daily_movements")
    return archiving.archive_old_movements(movements, PRIOR_AS_OF, new_run_dir(spark, "archive_old_movements"))


ARCHIVE_OLD_MOVEMENTS_SQL = f"""
SELECT 'kept' AS kind, account_id, entry_date, amount, loaded_at FROM daily_movements
WHERE entry_date IS NULL OR entry_date > DATE '{PRIOR_AS_OF}'
UNION ALL
SELECT 'opening', account_id, DATE '{PRIOR_AS_OF}', CAST(sum(amount) AS DECIMAL(22,2)), max(loaded_at) FROM daily_movements
WHERE entry_date <= DATE '{PRIOR_AS_OF}' GROUP BY account_id"""


# ---------------------------------------------------------------- models


def forecast_month_end_cash(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.forecast_month_end_cash(_ledger(spark, data_dir))


def predict_account_type(spark: SparkSession, data_dir: str) -> DataFrame:
    ledger = _ledger(spark, data_dir)
    return type_prediction.predict_account_type(ledger.accounts, ledger.types, ledger.classes)


def account_behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    ledger = _ledger(spark, data_dir)
    return behaviour.account_behaviour_clusters(ledger.movements, ledger.accounts)
