"""The chart of accounts: accounts with their type and class attached.

The type and class tables are fixed-size dimensions (a few dozen rows that do
not grow with the ledger), so they are broadcast; the account table grows with
the ledger and is never broadcast explicitly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHART_COLUMNS = (
    "account_id",
    "account_code",
    "description",
    "company_id",
    "type_id",
    "type_name",
    "class_id",
    "class_name",
)


def chart_of_accounts(accounts: DataFrame, types: DataFrame, classes: DataFrame) -> DataFrame:
    """One row per account whose type and whose type's class both exist.

    Text is copied unchanged. Dimension keys are unique, so no account is
    repeated.
    """
    t = F.broadcast(types.select("type_id", "type_name", "class_id"))
    c = F.broadcast(classes.select("class_id", "class_name"))
    return accounts.join(t, "type_id", "inner").join(c, "class_id", "inner").select(*CHART_COLUMNS)


def chart_integrity_issues(accounts: DataFrame, types: DataFrame, classes: DataFrame) -> DataFrame:
    """One row per chart defect that makes accounts vanish from or blur reports."""
    known_classes = F.broadcast(classes.select("class_id").withColumn("_class_ok", F.lit(True)))
    typed = types.select("type_id", "type_name", "class_id").join(known_classes, "class_id", "left")
    type_flags = F.broadcast(
        typed.select("type_id", F.lit(True).alias("_type_ok"), F.coalesce("_class_ok", F.lit(False)).alias("_type_class_ok"))
    )
    acc = accounts.join(type_flags, "type_id", "left")
    account_issues = acc.select(
        F.lit("account").alias("item_kind"),
        F.col("account_id").alias("item_id"),
        F.explode(
            F.array_compact(
                F.array(
                    F.when(F.col("_type_ok").isNull(), F.lit("unknown_type")),
                    F.when(F.col("_type_ok") & ~F.col("_type_class_ok"), F.lit("orphan_class")),
                    F.when(F.col("account_code").isNull(), F.lit("null_code")),
                    F.when(F.col("description").isNull(), F.lit("null_description")),
                    F.when(F.col("company_id").isNull(), F.lit("null_company")),
                )
            )
        ).alias("issue"),
    )
    type_issues = typed.select(
        F.lit("type").alias("item_kind"),
        F.col("type_id").cast("bigint").alias("item_id"),
        F.explode(
            F.array_compact(
                F.array(
                    F.when(F.col("_class_ok").isNull(), F.lit("type_unknown_class")),
                    F.when(F.col("type_name").isNull(), F.lit("type_null_name")),
                )
            )
        ).alias("issue"),
    )
    return account_issues.unionByName(type_issues)
