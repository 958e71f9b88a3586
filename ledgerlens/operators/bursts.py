"""Bursts of arrivals, closed by silence.

A burst is a run of rows in which each comes less than a gap after the one before. Bursts are
built by company and day first, so that no company's rows meet in one task. Only the first and
last burst of a day can go on in another day's, and these few are joined along the calendar.
Bursts of parts of the rows can be put together in the same way, in any order.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.columns import money, utc_date


def bursts_by_day(parts: DataFrame, gap: timedelta) -> DataFrame:
    """``company_id, day, first_at, last_at, rows, amount``: bursts that are cut at midnight (UTC).

    ``parts`` has these columns without ``day``: single rows, or bursts that lie within a day.
    """
    return _joined(parts.withColumn("day", utc_date("first_at")), ["company_id", "day"], gap)


def join_bursts(parts: DataFrame, gap: timedelta) -> DataFrame:
    """``company_id, first_at, last_at, rows, amount``: whole bursts from those of ``bursts_by_day``."""
    days = bursts_by_day(parts, gap)
    day = Window.partitionBy("company_id", "day")
    placed = days.select("*", ((F.col("first_at") == F.min("first_at").over(day)) | (F.col("first_at") == F.max("first_at").over(day))).alias("edge"))
    columns = ["company_id", "first_at", "last_at", "rows", "amount"]
    return placed.where("not edge").select(*columns).union(_joined(placed.where("edge"), ["company_id"], gap).select(*columns))


def write_bursts(parts: DataFrame, gap: timedelta, path: str) -> DataFrame:
    """Write the whole bursts to a new table and return its rows."""
    bursts = join_bursts(parts.select("company_id", "first_at", "last_at", "rows", "amount"), gap).withColumn("amount", money("amount"))
    bursts.write.mode("errorifexists").parquet(path)
    return parts.sparkSession.read.schema(bursts.schema).parquet(path)


def _joined(parts: DataFrame, keys: list[str], gap: timedelta) -> DataFrame:
    """Parts of one key that follow each other within the gap, put together."""
    along = Window.partitionBy(*keys).orderBy("first_at", "last_at")
    before = F.max("last_at").over(along.rowsBetween(Window.unboundedPreceding, -1))
    silence = _micros("first_at") - F.unix_micros(before)
    numbered = parts.withColumn("new", F.when(silence < gap // timedelta(microseconds=1), 0).otherwise(1)).withColumn(
        "burst", F.sum("new").over(along.rowsBetween(Window.unboundedPreceding, 0))
    )
    return numbered.groupBy(*keys, "burst").agg(
        F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"), F.sum("rows").alias("rows"), F.sum("amount").alias("amount")
    ).drop("burst")


def _micros(column: str) -> Column:
    return F.unix_micros(F.col(column))
