"""Row identity for operators that send findings back to the rows they came from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.sources.storage import materialize


def identified(rows: DataFrame, id_col: str, content_col: str) -> DataFrame:
    """``row_id, row``: a unique long for each row, in the order of ``id_col``, and the row.

    Unique integer ids are used as they are. If any id is null or repeated, the rows
    are numbered anew, nulls first and equal ids by their content, and written once,
    so that a repeated task sees the same numbers. All columns travel inside ``row``,
    where their names can't clash with an operator's own.
    """
    packed = rows.select(F.col(id_col).alias("row_id"), F.struct(*[rows[f"`{c}`"] for c in rows.columns]).alias("row"))
    if dict(packed.dtypes)["row_id"] == "bigint":
        twice = packed.groupBy("row_id").count().where("count > 1 or row_id is null")
        if twice.isEmpty():
            # Inner joins filter nulls. With the filter stated here, outer joins read the same
            # rows, and Spark shuffles them once for both.
            return packed.where("row_id is not null")
    order = [F.col("row_id").asc_nulls_first(), F.xxhash64(F.col(f"row.`{content_col}`"))]
    ordered = packed.repartitionByRange(*order).sortWithinPartitions(*order)
    numbered = ordered.withColumn("row_id", F.monotonically_increasing_id())
    return materialize(numbered, "numbered_rows").where("row_id is not null")


def unpacked(rows: DataFrame, *results: str) -> DataFrame:
    """The original columns and the results; a result replaces a column of its name."""
    taken = {r.lower() for r in results}
    names = [f.name for f in rows.schema["row"].dataType.fields if f.name.lower() not in taken]
    return rows.select(*[F.col(f"row.`{c}`").alias(c) for c in names], *results)
