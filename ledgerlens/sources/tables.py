"""Reading the ledger tables.

Every table is read from ``<data_dir>/<name>.parquet`` with its declared
schema, so Catalyst can prune columns and push filters into the scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.sources.schemas import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one ledger table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


@dataclass(frozen=True)
class Ledger:
    """The four inputs of every report: facts plus the three-level chart."""

    movements: DataFrame
    accounts: DataFrame
    types: DataFrame
    classes: DataFrame


def read_ledger(spark: SparkSession, data_dir: str) -> Ledger:
    return Ledger(
        movements=read_table(spark, data_dir, "daily_movements"),
        accounts=read_table(spark, data_dir, "ledger_accounts"),
        types=read_table(spark, data_dir, "account_types"),
        classes=read_table(spark, data_dir, "account_classes"),
    )


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "statement_requests")
