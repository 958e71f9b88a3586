"""What each quality filter removes, in every order in which the filters could be applied.

A document is summed up by the set of filters it fails. In a given order, it is removed by the
first filter of that set. Orders are ranked lexicographically, so all orders that begin alike
are neighbours: those in which a set is removed at a given step form a few intervals of ranks.
Each interval adds its documents where it begins and takes them back where it ends, and one
running sum over the ranks gives the counts of all orders. The work after counting the sets
depends on the number of filters and parts only, never on that of documents.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.sources.storage import materialize

WORD_BREAK = r"[\x20\x09-\x0D]+"
_COUNTS = ("documents", "good", "toxic")


def quality_failures(text: Column) -> dict[str, Column]:
    """Filters ``A`` to ``D``, each true where a text fails it.

    ``A``: under 100 words. ``B``: under 80 different words in 100. ``C``: over 10 capital
    letters (A-Z) in 100 characters. ``D``: one of the signs ``#$%&*|``. Words are runs of
    characters other than ASCII white space.
    """
    words = F.array_remove(F.split(text, WORD_BREAK), "")
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    return {
        "A": F.size(words) < 100,
        "B": F.size(F.array_distinct(words)) * 100 < F.size(words) * 80,
        "C": capitals.cast("long") * 100 > F.length(text).cast("long") * 10,
        "D": text.rlike("[#$%&*|]"),
    }


def audit_filters(
    docs: DataFrame, labels: DataFrame, text_col: str = "text", part_col: str = "lang", id_col: str = "doc_id"
) -> DataFrame:
    """One row for each part, order of the filters ``A`` to ``E``, and step of that order.

    The filters are those of :func:`quality_failures` and ``E``, which fails every document
    whose text a document with a smaller id has, too. ``labels`` says which documents are good
    (``quality`` 1) and toxic (``toxic`` 1).

    Columns: ``part, filter_order, step``, then counts of documents: ``kept`` after the step,
    ``removed`` in it, ``redundant`` (failing its filter, but removed earlier),
    ``unique_fails`` (failing no other filter), ``good_lost`` and ``toxic_lost`` (removed here),
    and ``shapley``, what the step's filter removes over all orders together.

    A null text counts as empty and a null part as the part ``''``. Rows with one id are
    ordered by part; those with a null id come first. A document with several labels is good or
    toxic if one of them says so. Without documents there are no rows.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    tests = quality_failures(F.col("text"))
    failed = sum((F.when(test, 1 << i).otherwise(0) for i, test in enumerate(tests.values())), F.lit(0))
    read = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"), text.alias("text"))
    known = labels.groupBy(F.col(id_col).alias("id")).agg(*[F.max(F.when(F.col(c) == 1, 1).otherwise(0)).alias(n) for c, n in (("quality", "good"), ("toxic", "toxic"))])
    # Written, since two counts read it: a text is gone over once and travels as its digest.
    judged = materialize(
        read.select("id", "part", F.sha2(F.col("text").cast("binary"), 256).alias("digest"), failed.alias("failed"))
        .join(known, "id", "left").fillna(0, ["good", "toxic"]),
        "judged_documents",
    )
    # All documents count as copies at first; then the first one of each text is taken back.
    copy = F.col("failed") + (1 << len(tests))
    rows = judged.select("part", copy.alias("failed"), F.lit(1).alias("documents"), "good", "toxic")
    first = judged.groupBy("digest").agg(F.min(F.struct("id", "part", "failed", "good", "toxic")).alias("first")).select("first.*")
    back = first.select("part", copy.alias("failed"), F.lit(-1).alias("documents"), (-F.col("good")).alias("good"), (-F.col("toxic")).alias("toxic"))
    own = first.select("part", "failed", F.lit(1).alias("documents"), "good", "toxic")
    sets = rows.union(back).union(own).groupBy("part", "failed").agg(*[F.sum(c).alias(c) for c in _COUNTS])
    return filter_interactions(materialize(sets, "failed_sets"), "".join(tests) + "E")


def filter_interactions(sets: DataFrame, filters: str) -> DataFrame:
    """The counts of :func:`audit_filters` from ``part, failed, documents, good, toxic``.

    ``failed`` is a set of filters as a number: bit ``i`` stands for the letter ``i`` of
    ``filters``, up to seven of them. There is one row for each part and set.
    """
    spark, n = sets.sparkSession, len(filters)
    n_orders = factorial(n)
    steps = spark.createDataFrame(removal_steps(n), "failed int, step int, rank int, sign int")
    # The letters in order, at each rank and step: as many rows as orders times steps.
    orders = spark.createDataFrame(
        [(rank, step + 1, order[step], "".join(order)) for rank, order in enumerate(permutations(filters)) for step in range(n)],
        "rank int, step int, filter string, filter_order string",
    )
    changes = sets.join(F.broadcast(steps), "failed").select("part", "step", "rank", *[(F.col(c) * F.col("sign")).alias(c) for c in _COUNTS])
    parts = sets.select("part").distinct()
    everywhere = parts.join(F.broadcast(orders)).select("part", "step", "rank", *[F.lit(0).cast("long").alias(c) for c in _COUNTS])
    at_ranks = changes.union(everywhere).where(F.col("rank") < n_orders).groupBy("part", "step", "rank").agg(*[F.sum(c).alias(c) for c in _COUNTS])
    along = Window.partitionBy("part", "step").orderBy("rank").rowsBetween(Window.unboundedPreceding, 0)
    removed = at_ranks.select("part", "step", "rank", *[F.sum(c).over(along).alias(c) for c in _COUNTS])

    fails = F.expr(f"shiftright(failed, instr('{filters}', filter) - 1) & 1 = 1")
    letters = spark.createDataFrame([(letter,) for letter in filters], "filter string")
    by_filter = sets.join(F.broadcast(letters)).groupBy("part", "filter").agg(
        F.sum("documents").alias("all"),
        F.sum(F.when(fails, F.col("documents")).otherwise(0)).alias("failing"),
        F.sum(F.when(fails & (F.bit_count("failed") == 1), F.col("documents")).otherwise(0)).alias("unique_fails"),
    )
    so_far = Window.partitionBy("part", "rank").orderBy("step").rowsBetween(Window.unboundedPreceding, 0)
    return (
        removed.join(F.broadcast(orders), ["rank", "step"]).join(by_filter, ["part", "filter"])
        .select(
            "part", "filter_order", "step",
            (F.col("all") - F.sum("documents").over(so_far)).alias("kept"),
            F.col("documents").alias("removed"),
            (F.col("failing") - F.col("documents")).alias("redundant"),
            "unique_fails",
            F.col("good").alias("good_lost"),
            F.col("toxic").alias("toxic_lost"),
            F.sum("documents").over(Window.partitionBy("part", "filter")).alias("shapley"),
        )
    )


def removal_steps(n: int) -> list[tuple[int, int, int, int]]:
    """``failed, step, rank, sign``: where the intervals of orders that remove a set begin (1) and end (-1).

    A set is removed at a step if the order's filters before it lie outside the set and its own
    lies inside. All orders with these first filters are neighbours in the ranking.
    """
    found = []
    for step in range(1, n + 1):
        width = factorial(n - step)  # orders that share their first filters
        for i, start in enumerate(permutations(range(n), step)):  # in lexicographic order
            before = sum(1 << f for f in start[:-1])
            for failed in range(1 << n):
                if failed >> start[-1] & 1 and not failed & before:
                    found += [(failed, step, i * width, 1), (failed, step, (i + 1) * width, -1)]
    return found
