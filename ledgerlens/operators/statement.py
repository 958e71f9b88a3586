"""The statement of financial position, built from composable pieces.

A statement has five kinds of row, told apart in the output only by NULLs and
sentinel values:

=================  ===========  ==========================  ==========  ======  ==========================
kind               account      account_type                id          acc_id  description
=================  ===========  ==========================  ==========  ======  ==========================
account line       class name   type name                   account id  code    account description
net-result line    'Equity'     'Equity'                    -1          '-1'    'NET PROFIT' / 'NET LOSS'
type subtotal      class name   type name                   NULL        NULL    NULL
section total      NULL         NULL                        NULL        NULL    NULL
footer             '99999999'   'Total Liability and Equity'  99999999  NULL    'Total Liability and Equity'
=================  ===========  ==========================  ==========  ======  ==========================

Every function here is keyed by an optional list of report key columns, so
the same operators build one statement (no keys) or a batch of statements for
many (company, cutoff) requests at once (keyed by report id). Per-report rows
are small (one per report); lines grow with the chart and are never gathered
into a single task: only summary rows, whose number is bounded by the account
types, go through ordered windows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.columns import BALANCE_SHEET_CLASSES, money, net_of, result_label, section_of

FOOTER_LABEL = "Total Liability and Equity"
FOOTER_ID = 99999999
NET_LINE_ID = -1

LINE_COLUMNS = (
    "account_id",
    "account_code",
    "description",
    "type_id",
    "type_name",
    "class_id",
    "class_name",
    "amount",
)
DISPLAY_COLUMNS = ("account", "account_type", "id", "acc_id", "description", "amount")
ORDER_COLUMNS = (
    "_o_footer",
    "_o_section",
    "_o_type_total",
    "_o_type",
    "_o_class_total",
    "_o_class",
    "_o_type_id_total",
    "_o_type_id",
    "_o_line_total",
    "_o_id",
    "_o_code",
    "_o_desc",
)


def order_columns() -> list[Column]:
    """The printed order: sections, then type name, class name, type id and account id
    as text, each level's data NULLs first and its total after its members."""
    return [F.col(c).asc_nulls_first() for c in ORDER_COLUMNS]


def lines_from_balances(chart: DataFrame, sums: DataFrame, with_cutoff: bool, keys: Sequence[str] = ()) -> DataFrame:
    """Statement lines: one per asset, liability and equity account in scope.

    With a cutoff only accounts with qualifying movements appear; without one
    dormant accounts are kept with a NULL amount (they are never printed but
    they count as members of their totals).
    """
    sheet = chart.where(F.col("class_id").isin(*BALANCE_SHEET_CLASSES))
    amounts = sums.select(*keys, "account_id", F.col("balance").alias("amount"))
    how = "inner" if with_cutoff else "left"
    return sheet.join(amounts, [*keys, "account_id"], how).select(
        *keys,
        "account_id",
        "account_code",
        "description",
        "type_id",
        "type_name",
        "class_id",
        "class_name",
        money("amount").alias("amount"),
    )


def net_result_lines(totals: DataFrame, anchors: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """The profit-or-loss line of each report, filed under the equity anchor type."""
    nets = totals.select(*keys, net_of("income", "cost", "expense").alias("amount"))
    joined = nets.crossJoin(F.broadcast(anchors)) if not keys else nets.join(anchors, list(keys), "left")
    return joined.select(
        *keys,
        F.lit("Equity").alias("account"),
        F.lit("Equity").alias("account_type"),
        F.coalesce(F.col("type_id"), F.lit(0)).cast("int").alias("type_id"),
        F.lit(NET_LINE_ID).alias("id"),
        F.lit(str(NET_LINE_ID)).alias("acc_id"),
        result_label("amount").alias("description"),
        F.col("amount"),
    )


def footer_rows(totals: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """The closing row: liabilities + equity + net result, in the report's layout.

    The report's label lands in ``account_type`` and ``account`` carries the
    text '99999999'; both are reproduced as the report prints them.
    """
    total = money(
        F.coalesce(F.col("liability"), F.lit(0)) + F.coalesce(F.col("equity"), F.lit(0)) + net_of("income", "cost", "expense")
    )
    return totals.select(
        *keys,
        F.lit(str(FOOTER_ID)).alias("account"),
        F.lit(FOOTER_LABEL).alias("account_type"),
        F.lit(FOOTER_ID).alias("id"),
        F.lit(None).cast("string").alias("acc_id"),
        F.lit(FOOTER_LABEL).alias("description"),
        total.alias("amount"),
    )


def net_result_as_lines(net_lines: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Net-result lines with the columns of account lines."""
    return net_lines.select(
        *keys,
        F.col("id").cast("bigint").alias("account_id"),
        F.col("acc_id").alias("account_code"),
        "description",
        "type_id",
        F.col("account_type").alias("type_name"),
        F.lit(None).cast("int").alias("class_id"),
        F.col("account").alias("class_name"),
        "amount",
    )


def with_net_result_line(lines: DataFrame, net_lines: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Append each report's net-result line to its account lines (before totals)."""
    return lines.unionByName(net_result_as_lines(net_lines, keys))


def with_sections(lines: DataFrame) -> DataFrame:
    """Add the section letter (a assets and others, b liabilities, c equity, d '-1')."""
    return lines.withColumn("section", section_of("class_name"))


def subtotal_rows(lines: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Type subtotals and section totals with their member counts.

    Lines are first summed per type group (a map-side aggregate), then the
    small per-type result is rolled up to sections. Only the levels the report
    prints survive, selected by NULL patterns rather than grouping flags, which
    is how the report behaves when a type or class name is NULL: such a group
    hides its lines and subtotal but shows up as an extra unlabelled total.

    ``lines`` may be summed up already; their column ``n`` then tells how many
    lines each row stands for.
    """
    sectioned = with_sections(lines) if "section" not in lines.columns else lines
    per_type = sectioned.groupBy(
        *keys,
        "section",
        F.lower("type_name").alias("type_key"),
        F.lower("class_name").alias("class_key"),
        "type_id",
    ).agg(
        F.sum("amount").alias("amount"),
        (F.sum("n") if "n" in lines.columns else F.count(F.lit(1))).alias("n"),
        F.min("type_name").alias("type_name"),
        F.min("class_name").alias("class_name"),
    )
    rolled = per_type.rollup(*keys, "section", "type_key", "class_key", "type_id").agg(
        F.sum("amount").alias("amount"),
        F.sum("n").alias("n"),
        F.min("type_name").alias("type_name"),
        F.min("class_name").alias("class_name"),
        F.grouping("section").alias("_g_section"),
        F.grouping("type_key").alias("_g_type"),
        F.grouping("class_key").alias("_g_class"),
        F.grouping("type_id").alias("_g_type_id"),
    )
    has_amount = F.col("amount").isNotNull()
    type_level = (F.col("_g_type_id") == 0) & F.col("type_name").isNotNull() & F.col("class_name").isNotNull()
    class_level = (
        (F.col("_g_type_id") == 1) & (F.col("_g_class") == 0) & F.col("type_key").isNull() & F.col("class_key").isNull()
    )
    name_level = (F.col("_g_class") == 1) & (F.col("_g_type") == 0) & F.col("type_key").isNull()
    section_level = F.col("_g_type") == 1
    kept = rolled.where((F.col("_g_section") == 0) & has_amount & (type_level | class_level | name_level | section_level))
    is_type = F.col("_g_type_id") == 0
    return kept.select(
        *keys,
        F.when(is_type, F.lit("type_total")).otherwise(F.lit("section_total")).alias("kind"),
        F.when(is_type, F.col("class_name")).alias("account"),
        F.when(is_type, F.col("type_name")).alias("account_type"),
        F.lit(None).cast("bigint").alias("id"),
        F.lit(None).cast("string").alias("acc_id"),
        F.lit(None).cast("string").alias("description"),
        money("amount").alias("amount"),
        F.col("n").cast("bigint").alias("n"),
        F.when(is_type, F.col("type_id")).alias("type_id"),
        F.lit(0).alias("_o_footer"),
        F.col("section").alias("_o_section"),
        F.col("_g_type").alias("_o_type_total"),
        F.col("type_key").alias("_o_type"),
        F.col("_g_class").alias("_o_class_total"),
        F.col("class_key").alias("_o_class"),
        F.col("_g_type_id").alias("_o_type_id_total"),
        F.col("type_id").alias("_o_type_id"),
        F.lit(1).alias("_o_line_total"),
        F.lit(None).cast("string").alias("_o_id"),
        F.lit(None).cast("string").alias("_o_code"),
        F.lit(None).cast("string").alias("_o_desc"),
    )


def suppress_repeated_totals(summary: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Keep a summary row only when the latest type-subtotal count differs from
    the latest section-total count, walking the summary rows in printed order.

    The walk starts with -1 for the type count and 0 for the section count;
    each row updates its own count before the test, and dropped rows still
    update it. The section count is never reset, so a subtotal whose count
    equals the previous section's count is also dropped, as in the report.
    """
    w = Window.partitionBy(*keys).orderBy(*order_columns()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last_type = F.last(F.when(F.col("kind") == "type_total", F.col("n")), ignorenulls=True).over(w)
    last_section = F.last(F.when(F.col("kind") == "section_total", F.col("n")), ignorenulls=True).over(w)
    walked = summary.withColumn("_t", F.coalesce(last_type, F.lit(-1))).withColumn("_s", F.coalesce(last_section, F.lit(0)))
    return walked.where(F.col("_t") != F.col("_s")).drop("_t", "_s")


def printed_lines(lines: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Account and net-result lines the statement prints: every label and the amount set."""
    sectioned = with_sections(lines) if "section" not in lines.columns else lines
    shown = sectioned.where(
        F.col("account_code").isNotNull()
        & F.col("description").isNotNull()
        & F.col("type_name").isNotNull()
        & F.col("class_name").isNotNull()
        & F.col("amount").isNotNull()
    )
    return shown.select(
        *keys,
        F.when(F.col("account_id") == NET_LINE_ID, F.lit("net_result")).otherwise(F.lit("account")).alias("kind"),
        F.col("class_name").alias("account"),
        F.col("type_name").alias("account_type"),
        F.col("account_id").alias("id"),
        F.col("account_code").alias("acc_id"),
        "description",
        "amount",
        F.lit(1).cast("bigint").alias("n"),
        "type_id",
        F.lit(0).alias("_o_footer"),
        F.col("section").alias("_o_section"),
        F.lit(0).alias("_o_type_total"),
        F.lower("type_name").alias("_o_type"),
        F.lit(0).alias("_o_class_total"),
        F.lower("class_name").alias("_o_class"),
        F.lit(0).alias("_o_type_id_total"),
        F.col("type_id").alias("_o_type_id"),
        F.lit(0).alias("_o_line_total"),
        F.col("account_id").cast("string").alias("_o_id"),
        F.col("account_code").alias("_o_code"),
        F.col("description").alias("_o_desc"),
    )


def footer_as_rows(footers: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    return footers.select(
        *keys,
        F.lit("footer").alias("kind"),
        "account",
        "account_type",
        F.col("id").cast("bigint").alias("id"),
        "acc_id",
        "description",
        "amount",
        F.lit(None).cast("bigint").alias("n"),
        F.lit(None).cast("int").alias("type_id"),
        F.lit(1).alias("_o_footer"),
        *[F.lit(None).alias(c) for c in ORDER_COLUMNS[1:]],
    )


def statement_rows(
    lines: DataFrame, net_lines: DataFrame, footers: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Every statement row after suppression and before zero removal, with its kind."""
    all_lines = with_sections(with_net_result_line(lines, net_lines, keys))
    summaries = suppress_repeated_totals(subtotal_rows(all_lines, keys), keys)
    return (
        printed_lines(all_lines, keys)
        .unionByName(summaries)
        .unionByName(footer_as_rows(footers, keys))
    )


def nonzero_with_row_count(rows: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Drop zero amounts (totals and footer included) and count what remains per report."""
    nonzero = rows.where(F.col("amount") != 0)
    counts = nonzero.groupBy(*keys).agg(F.count(F.lit(1)).alias("total_rows"))
    if not keys:
        return nonzero.crossJoin(F.broadcast(counts))
    return nonzero.join(counts, list(keys), "inner")
