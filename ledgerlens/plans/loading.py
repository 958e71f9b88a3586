"""Load jobs: read raw tables with their declared schemas and write clean tables.

Each writer makes a single pass over its input and writes to a folder it is
given (normally a fresh folder under the shared ``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.operators.chart import chart_of_accounts
from ledgerlens.operators.quality import CLEAN, MOVEMENT_COLUMNS, checked_movements
from ledgerlens.operators.requests import validate_statement_requests
from ledgerlens.operators.series import daily_net_changes
from ledgerlens.plans.incremental import month_key
from ledgerlens.sources.schemas import DAILY_MOVEMENTS
from ledgerlens.sources.tables import Ledger


def write_checked_movements(movements: DataFrame, accounts: DataFrame, out_dir: str) -> dict[str, int]:
    """Write every row to ``<out>/checked``, in one folder per reason for failing,
    with one more for the usable rows, from one scan of the feed.

    The counts read, kept and rejected are taken from what was written. They are
    returned and stored in ``<out>/counts``.
    """
    checked = checked_movements(movements, accounts)
    checked.write.mode("overwrite").partitionBy("reason").parquet(f"{out_dir}/checked")
    spark = movements.sparkSession
    counts = _checked_table(spark, out_dir).agg(
        F.count(F.lit(1)).alias("read"),
        F.count_if(F.col("reason") == CLEAN).alias("kept"),
        F.count_if(F.col("reason") != CLEAN).alias("rejected"),
    )
    counts.write.mode("overwrite").parquet(f"{out_dir}/counts")
    return load_counts(spark, out_dir).first().asDict()


def load_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row: how many rows the load read, kept and rejected."""
    return spark.read.parquet(f"{out_dir}/counts")


def _checked_table(spark: SparkSession, out_dir: str) -> DataFrame:
    # The declared schema also reads a folder without files, which an empty feed leaves.
    schema = T.StructType([*DAILY_MOVEMENTS.fields, T.StructField("reason", T.StringType())])
    return spark.read.schema(schema).parquet(f"{out_dir}/checked")


def clean_movements_table(spark: SparkSession, out_dir: str) -> DataFrame:
    return _checked_table(spark, out_dir).where(F.col("reason") == CLEAN).select(*MOVEMENT_COLUMNS)


def quarantine_table(spark: SparkSession, out_dir: str) -> DataFrame:
    return _checked_table(spark, out_dir).where(F.col("reason") != CLEAN).select(*MOVEMENT_COLUMNS, "reason")


def write_chart_of_accounts(ledger: Ledger, out_dir: str) -> DataFrame:
    """Write the joined chart of accounts and return it as read back."""
    chart_of_accounts(ledger.accounts, ledger.types, ledger.classes).write.mode("overwrite").parquet(f"{out_dir}/chart")
    return ledger.accounts.sparkSession.read.parquet(f"{out_dir}/chart")


def write_daily_net_changes(movements: DataFrame, out_dir: str) -> DataFrame:
    """Write the compacted (account, entry date) table, partitioned by entry month."""
    compact = daily_net_changes(movements).withColumn("entry_month", month_key("entry_date"))
    # Small months are written by one task each, large ones by several.
    compact.hint("rebalance", F.col("entry_month")).write.mode("overwrite").partitionBy("entry_month").parquet(
        f"{out_dir}/daily_net_changes"
    )
    return movements.sparkSession.read.schema(compact.schema).parquet(f"{out_dir}/daily_net_changes").drop("entry_month")


def write_validated_requests(requests: DataFrame, out_dir: str) -> DataFrame:
    """Parse the request log; write rejected requests with their raw text to a
    quarantine and the valid ones to the parameter table. Returns all rows."""
    parsed = validate_statement_requests(requests)
    parsed.write.mode("overwrite").partitionBy("status").parquet(f"{out_dir}/requests")
    return requests.sparkSession.read.schema(parsed.schema).parquet(f"{out_dir}/requests")


def rejected_requests(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/requests").where(F.col("status") == "rejected").select(
        "request_id", "date_to", "requested_at", "requested_by"
    )
