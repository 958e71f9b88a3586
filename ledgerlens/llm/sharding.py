"""Even shards of documents, from sampled splitters.

Documents are ordered by a hash of their text, which keeps equal texts together. A sample in
which a document's chance grows with its size gives the quantiles that cut this order into
many small ranges. All documents are then counted by range, ranges that turn out overfull
(one text that fills much of the corpus) are subdivided, and consecutive ranges are dealt to
the shards by their exact sizes. The only tables that are not spread out are the sample and
the list of ranges, whose sizes are fixed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.sources.storage import materialize

#: Ranges before subdivision, a power of two, and rows of the sample for each.
RANGES, SAMPLED = 2048, 12


def shard_by_size(docs: DataFrame, n_shards: int, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """``id_col, size, text_crc32, shard, slot`` for every row; shards have near equal sizes.

    ``size`` is the text's length in UTF-8 bytes plus 1 (null: 1), so that a shard of short
    texts doesn't grow without bound. ``text_crc32`` is that of the UTF-8 text (null: 0).
    ``slot`` counts a shard's rows from 0 without gaps. Equal texts share a shard unless they
    fill more than a range, or lie where it is subdivided; null and empty texts may be spread
    as well. Rows with null or repeated ids are placed like all others.
    """
    text = F.col(text_col)
    sized = materialize(
        docs.select(
            F.col(id_col).alias("id"),
            (F.coalesce(F.octet_length(text), F.lit(0)) + F.lit(1)).cast("long").alias("size"),
            F.coalesce(F.crc32(text.cast("binary")), F.lit(0)).alias("text_crc32"),
            F.xxhash64(text).alias("key"),
        ),
        "document_sizes",
    )
    n_rows, total = sized.agg(F.count("*"), F.sum("size")).first()
    if not n_rows:
        return sized.selectExpr(f"id as `{id_col}`", "size", "text_crc32", "0 as shard", "0L as slot")

    splitters = F.lit(_splitters(sized, total))
    steps = F.lit([RANGES >> i for i in range(1, RANGES.bit_length())])
    # Binary search: the number of splitters below the key.
    below = F.aggregate(steps, F.lit(0), lambda at, step: F.when(splitters[at + step - 1] < F.col("key"), at + step).otherwise(at))
    ranged = sized.withColumn("range", below)
    parts = F.greatest(F.ceil(F.sum("size") * RANGES / total), F.ceil(F.count("*") * RANGES / F.lit(n_rows)))
    overfull = ranged.groupBy("range").agg(parts.alias("parts")).where("parts > 2")
    cells = materialize(
        ranged.join(F.broadcast(overfull), "range", "left")
        .withColumn("part", F.when(F.col("parts").isNull(), 0).otherwise(F.pmod(F.xxhash64("id", "size"), "parts")))
        .drop("parts"),
        "document_ranges",
    )
    counts = cells.groupBy("range", "part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    so_far = Window.orderBy("range", "part")
    middle = F.sum("bytes").over(so_far) - F.col("bytes") / 2
    dealt = counts.withColumn("shard", F.least(F.floor(middle * n_shards / total), F.lit(n_shards - 1)).cast("int"))
    before = Window.partitionBy("shard").orderBy("range", "part")
    dealt = dealt.withColumn("first_slot", F.sum("rows").over(before) - F.col("rows")).drop("bytes", "rows")
    in_cell = Window.partitionBy("range", "part").orderBy("key", "id")
    return (
        cells.withColumn("place", F.row_number().over(in_cell) - 1)
        .join(F.broadcast(dealt), ["range", "part"])
        .select(F.col("id").alias(id_col), "size", "text_crc32", "shard", (F.col("first_slot") + F.col("place")).alias("slot"))
    )


def _splitters(sized: DataFrame, total: int) -> list[int]:
    """Keys that cut the total size into ``RANGES`` nearly equal ranges."""
    share = total / (RANGES * SAMPLED)  # bytes that one sampled row stands for
    chance = F.pmod(F.xxhash64("id", "key", F.lit("sample")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    sample = sized.where(chance < F.col("size") / share).select("key", F.greatest("size", F.lit(share)).alias("weight"))
    so_far = F.sum("weight").over(Window.orderBy("key").rowsBetween(Window.unboundedPreceding, 0))
    whole = F.sum("weight").over(Window.partitionBy())
    quantile = F.least(F.floor(so_far * RANGES / whole), F.lit(RANGES - 1))
    ends = dict(sample.select("key", quantile.alias("quantile")).groupBy("quantile").agg(F.max("key")).collect())
    out, last = [], -(1 << 63)
    for q in range(RANGES - 1):
        last = ends.get(q, last)
        out.append(last)
    return out
