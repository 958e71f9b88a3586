"""Shortening the movement history without changing any later statement."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.columns import money

COLUMNS = ["account_id", "entry_date", "amount", "loaded_at"]


def archive_old_movements(movements: DataFrame, archive_date: date, path: str) -> DataFrame:
    """Write the movements up to a date to ``<path>/archive`` and all others, with an opening amount
    for each account in place of the old ones, to ``<path>/movements``. Returns the latter.

    Balances at any cutoff from the date on stay the same; this is checked for every account before
    the function returns, and an error is raised if one differs. A shortened table can be
    shortened again.
    """
    is_old = F.coalesce(F.col("entry_date") <= F.lit(archive_date), F.lit(False))
    movements.where(is_old).select(*COLUMNS).write.mode("errorifexists").parquet(f"{path}/archive")
    spark = movements.sparkSession
    old = spark.read.schema(movements.select(*COLUMNS).schema).parquet(f"{path}/archive")
    opening = old.groupBy("account_id").agg(F.sum("amount").alias("amount"), F.max("loaded_at").alias("loaded_at")).select(
        F.lit("opening").alias("kind"), "account_id", F.lit(archive_date).alias("entry_date"), money("amount").alias("amount"), "loaded_at"
    )
    short = movements.where(~is_old).select(F.lit("kept").alias("kind"), *COLUMNS).union(opening)
    short.write.mode("errorifexists").parquet(f"{path}/movements")
    stored = spark.read.schema(short.schema).parquet(f"{path}/movements")

    both = movements.select("account_id", "amount").union(stored.select("account_id", -F.col("amount")))
    if not both.groupBy("account_id").agg(F.sum("amount").alias("difference")).where("difference <> 0").isEmpty():
        raise RuntimeError("the shortened movements change an account's balance")
    return stored
