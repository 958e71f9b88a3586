"""Removal of word passages that already occurred earlier in the corpus.

Seed and extend, without ever pairing up the members of a group:

1. Every window of ``least_words`` words picks a seed, its lowest-hashed run of
   ``seed_words`` words. Equal windows pick equal seeds, so only seeds that occur
   twice can lie in a repeat; all others are dropped by one join on the seed.
2. A repeated seed is extended both ways over all windows that picked it. Where that
   whole stretch occurs before, every window in it is a repeat. Copies are thus
   settled by one minimum for each stretch, however many there are.
3. What is left are the edges of repeats, where one seed has different surroundings.
   The first occurrence of each such stretch is extended window by window.
4. Overlapping repeated windows of a document join into maximal repeats, which are
   cut out of its text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.llm.rows import identified, unpacked
from ledgerlens.llm.sequences import SYMBOL_BASE, RollingHash, Seeds, covered, ranges, slices, word_hashes, words
from ledgerlens.sources.storage import materialize


def remove_earlier_passages(
    docs: DataFrame, text_col: str = "text", id_col: str = "doc_id", least_words: int = 20, seed_words: int = 5
) -> DataFrame:
    """``docs`` with ``kept_text``, ``n_words``, ``n_removed`` and ``repeats``.

    A word goes if it lies in a run of ``least_words`` words that also starts earlier:
    in a document with a smaller id, or before in the same one. Words are runs of
    characters other than ASCII white space and are compared as they are. The kept
    words are joined by single spaces; ``repeats`` lists the removed word ranges
    (``start``, ``end``). Runs are judged on the input, not on what is left.

    A null or empty text has no words and gives an empty ``kept_text``. Texts shorter
    than a run are kept whole. Rows with null or repeated ids are ordered by id, nulls
    first, then by a hash of the text. Columns named like a result are replaced.
    """
    rows = identified(docs, id_col, text_col)
    texts = rows.select("row_id", F.col(f"row.`{text_col}`").alias("text"))
    seeds = texts.mapInArrow(_seeds(least_words, seed_words), "seed long, stretch long, row_id long, start int, windows int")
    # Written, as Spark can spread a frequent seed over tasks only if both sides are plain tables.
    repeated = materialize(seeds.groupBy("seed").count().where("count > 1").select("seed"), "repeated_seeds")
    hits = materialize(seeds.join(repeated, "seed"), "seed_hits")

    place = F.struct("row_id", "start")
    stretches = materialize(hits.groupBy("seed", "stretch").agg(
        F.min(place).alias("first"), F.count("*").alias("copies"), F.first("windows").alias("windows")
    ), "stretches")
    later = (
        hits.join(stretches.where("copies > 1").select("seed", "stretch", "first"), ["seed", "stretch"])
        .where(place > F.col("first"))
        .select("row_id", "start", (F.col("start") + F.col("windows")).alias("end"))
    )
    varied = stretches.groupBy("seed").count().where("count > 1").select("seed")
    edges = (
        stretches.join(varied, "seed").select("first.*", "windows", "seed")
        .groupBy("row_id").agg(F.collect_list(F.struct("start", "windows", "seed")).alias("edges"))
    )
    # Not written: all readers of the shuffled rows are in one plan, which shuffles them once.
    extended = rows.join(edges, "row_id").mapInArrow(_extended(text_col, least_words), "seed long, run long, row_id long, start int")
    earliest = extended.groupBy("seed", "run").agg(F.min(place).alias("first"), F.count("*").alias("copies")).where("copies > 1")
    at_edges = (
        extended.join(earliest, ["seed", "run"]).where(place > F.col("first")).select("row_id", "start", (F.col("start") + 1).alias("end"))
    )
    found = later.union(at_edges).groupBy("row_id").agg(F.collect_list(F.struct("start", "end")).alias("found"))
    schema = T.StructType([rows.schema["row"], *T._parse_datatype_string(RESULT).fields])
    cut = rows.join(found, "row_id", "left").mapInArrow(_cut(text_col, least_words), schema)
    return unpacked(cut, "kept_text", "n_words", "n_removed", "repeats")


RESULT = "kept_text string, n_words long, n_removed long, repeats array<struct<start:int,end:int>>"
Batches = Iterator[pa.RecordBatch]


def _seeds(width: int, gram: int) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        for batch, data, offsets in slices(batches):
            starts, ends, bounds = words(data, offsets)
            s = Seeds(word_hashes(data, starts, ends), bounds, width, gram)
            row_id = batch.column("row_id").to_numpy()[s.row]
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in (s.seed, s.stretch, row_id, s.start.astype(np.int32), s.windows.astype(np.int32))],
                ["seed", "stretch", "row_id", "start", "windows"],
            )

    return run


def _extended(text: str, width: int) -> Callable[[Batches], Batches]:
    """The hash of every window that picked one of the row's listed seeds."""

    def run(batches: Batches) -> Batches:
        for batch, data, offsets in slices(batches, text):
            starts, ends, bounds = words(data, offsets)
            row, (start, windows, seed) = ranges(batch.column("edges"), "start", "windows", "seed")
            each = np.repeat(np.arange(len(row)), windows)
            step = np.arange(len(each)) - np.repeat(np.cumsum(windows) - windows, windows)
            at = bounds[row[each]] + start[each] + step
            runs = RollingHash(word_hashes(data, starts, ends), SYMBOL_BASE).of(at, at + width).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in (seed[each], runs, batch.column("row_id").to_numpy()[row[each]], (start[each] + step).astype(np.int32))],
                ["seed", "run", "row_id", "start"],
            )

    return run


def _cut(text: str, width: int) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        for batch, data, offsets in slices(batches, text):
            starts, ends, bounds = words(data, offsets)
            row, (start, end) = ranges(batch.column("found"), "start", "end")
            gone = covered(bounds[row] + start, bounds[row] + end + width - 1, len(starts))
            kept, removed, repeats = [], [], []
            for a, b, lo, hi in zip(bounds[:-1], bounds[1:], offsets[:-1], offsets[1:]):
                out = gone[a:b]
                all_words = data[lo:hi].tobytes().split()
                if not out.any():
                    kept.append(b" ".join(all_words))
                    removed.append(0)
                    repeats.append([])
                    continue
                turns = np.flatnonzero(np.diff(out, prepend=False, append=False)).reshape(-1, 2).tolist()
                cuts = [0, *(x for turn in turns for x in turn), b - a]
                kept.append(b" ".join(w for i, j in zip(cuts[::2], cuts[1::2]) for w in all_words[i:j]))
                removed.append(int(out.sum()))
                repeats.append([{"start": i, "end": j} for i, j in turns])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("row"),
                    pa.array(kept, pa.binary()).cast(pa.string()),
                    pa.array(np.diff(bounds)),
                    pa.array(removed, pa.int64()),
                    pa.array(repeats, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                ],
                ["row", "kept_text", "n_words", "n_removed", "repeats"],
            )

    return run
