"""Consolidation groups: accounts of different companies that stand for the same thing.

Accounts are linked through a shared code (exact) or a shared normalised name
(trimmed of white space, case-folded, non-empty). Every account is linked to the
smallest account of each of its keys, which takes one grouped minimum however many
accounts share a key. Groups are the connected components of these links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.components import connected_components


def account_link_keys(accounts: DataFrame) -> DataFrame:
    """``account_id, key``: one row per code and per normalised name of an account."""
    code = accounts.where(F.col("account_code").isNotNull()).select(
        "account_id", F.concat(F.lit("c:"), F.col("account_code")).alias("key")
    )
    # Upper case first, so that letters which only differ there (ß and SS) fold together.
    norm = F.lower(F.upper(F.regexp_replace("description", r"(?U)^\s+|\s+$", "")))
    name = accounts.where(F.col("description").isNotNull()).select("account_id", norm.alias("_n")).where(
        F.col("_n") != ""
    ).select("account_id", F.concat(F.lit("n:"), F.col("_n")).alias("key"))
    return code.unionByName(name).distinct()


def consolidation_account_groups(accounts: DataFrame) -> DataFrame:
    """``account_id, group_id, group_size`` for every account; group_id is the
    smallest account id of its connected component."""
    keys = account_link_keys(accounts)
    smallest = keys.groupBy("key").agg(F.min("account_id").alias("first_id"))
    links = keys.join(smallest, "key").where("account_id <> first_id").select("account_id", "first_id")
    groups = connected_components(links, "account_id", "first_id")
    labels = accounts.select("account_id").join(groups, F.col("account_id") == F.col("node"), "left")
    labels = labels.select("account_id", F.coalesce("component", "account_id").alias("group_id"))
    sizes = labels.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "group_id").select("account_id", "group_id", "group_size")
