"""Month-end forecasts of cash and class totals per company.

Each company's cumulative month-end series (cash plus the six class totals) is
built from per-account monthly sums. A straight line is fitted to the monthly
changes of all months on record with the built-in ``regr_slope``
and ``regr_intercept`` aggregates. The next ``horizon`` month ends are then
projected in closed form: the last actual balance plus the sum of the predicted
changes. Everything is grouped by (company, measure), and a group holds at most
one row per month of history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.columns import CLASS_COLUMNS, money
from ledgerlens.operators.chart import chart_of_accounts
from ledgerlens.sources.tables import Ledger

CASH = "cash"


def measure_month_series(ledger: Ledger) -> DataFrame:
    """``company_id, measure, month_end, change, balance`` on a dense monthly grid.

    Measures are the six class names and ``cash``: accounts whose type name
    contains "cash", in any letter case.
    """
    per = (
        ledger.movements.where(F.col("account_id").isNotNull() & F.col("entry_date").isNotNull())
        .groupBy("account_id", F.last_day("entry_date").alias("month_end"))
        .agg(F.coalesce(F.sum("amount"), F.lit(0)).alias("amount"))
    )
    chart = chart_of_accounts(ledger.accounts, ledger.types, ledger.classes).where(F.col("company_id").isNotNull())
    class_measure = F.element_at(F.create_map(*[x for n, k in CLASS_COLUMNS for x in (F.lit(k), F.lit(n))]), F.col("class_id"))
    is_cash = F.lower(F.coalesce(F.col("type_name"), F.lit(""))).contains("cash")
    tagged = chart.select(
        "account_id",
        "company_id",
        F.array_compact(F.array(class_measure, F.when(is_cash, F.lit(CASH)))).alias("measures"),
    ).select("account_id", "company_id", F.explode("measures").alias("measure"))
    monthly = per.join(tagged, "account_id").groupBy("company_id", "measure", "month_end").agg(F.sum("amount").alias("change"))
    bounds = monthly.groupBy("company_id").agg(F.min("month_end").alias("_a"), F.max("month_end").alias("_b"))
    measures = monthly.select("company_id", "measure").distinct()
    grid = (
        bounds.select(
            "company_id",
            F.explode(F.sequence(F.trunc("_a", "month"), F.trunc("_b", "month"), F.expr("interval 1 month"))).alias("_m"),
        )
        .select("company_id", F.last_day("_m").alias("month_end"))
        .join(measures, "company_id")
    )
    dense = grid.join(monthly, ["company_id", "measure", "month_end"], "left").withColumn(
        "change", F.coalesce("change", F.lit(0))
    )
    w = Window.partitionBy("company_id", "measure").orderBy("month_end").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return dense.withColumn("balance", F.sum("change").over(w))


def forecast_month_end_cash(ledger: Ledger, horizon: int = 6) -> DataFrame:
    """Forecast per company and measure for the next ``horizon`` month ends.

    Columns: company_id, measure, month_end, forecast (decimal), last_actual,
    last_month_end, slope (per month) and history (months used in the fit).
    """
    series = measure_month_series(ledger).withColumn(
        "_t", (F.year("month_end") * 12 + F.month("month_end")).cast("double")
    )
    y = F.col("change").cast("double")
    fit = series.groupBy("company_id", "measure").agg(
        F.regr_slope(y, F.col("_t")).alias("_slope"),
        F.regr_intercept(y, F.col("_t")).alias("_icpt"),
        F.avg(y).alias("_mean"),
        F.count(F.lit(1)).alias("history"),
        F.max_by("balance", "_t").alias("last_actual"),
        F.max("month_end").alias("last_month_end"),
        F.max("_t").alias("_t_last"),
    )
    # With fewer than two months the line is flat at the mean change.
    slope = F.coalesce(F.col("_slope"), F.lit(0.0))
    icpt = F.coalesce(F.col("_icpt"), F.col("_mean"))
    h = F.col("h").cast("double")
    # Sum of intercept + slope * (t_last + k) for k = 1..h.
    added = h * icpt + slope * (h * F.col("_t_last") + h * (h + 1) / 2)
    out = fit.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h"))
    return out.select(
        "company_id",
        "measure",
        F.last_day(F.add_months("last_month_end", F.col("h"))).alias("month_end"),
        money(F.col("last_actual").cast("double") + added).alias("forecast"),
        money("last_actual").alias("last_actual"),
        "last_month_end",
        slope.alias("slope"),
        "history",
    )
