"""Removal of every long byte string that occurs more than once in the corpus.

The order of all suffixes would show each repeat as a prefix shared by neighbours, but a
suffix per byte is far too much to move. Three steps keep what is sorted small and exact:

1. Suffixes are taken at seeds only: each window of ``least_bytes`` bytes picks its
   lowest-hashed run of ``seed_bytes`` bytes, so equal windows pick equal places. A suffix
   whose seed occurs once can't repeat and never leaves its task.
2. Neighbouring windows with one seed form a stretch. Stretches that occur elsewhere as a
   whole are repeats throughout, which one minimum and maximum for each shows.
3. The edges of repeats remain: seeds with varied surroundings. Their suffixes are sorted
   in each task, exchanged as front-coded runs and merged by loser trees that skip known
   prefixes. The shared prefix lengths tell how far right each repeat can reach; the
   windows within that reach are then compared with their left sides.

Suffixes are ordered by their seed's hash and then by their bytes, which keeps those with
a long common prefix together. A seed with very many different surroundings is spread over
several merges. Each of these settles the strings that it holds twice and sends one of each
string on, with its count, to be compared across merges. Neighbouring strings go as one row
under the core that they share: where no other merge has this core, none has its strings.
"""

from __future__ import annotations

import struct
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.llm.rows import identified, unpacked
from ledgerlens.llm.sequences import SYMBOL_BASE, RollingHash, Seeds, covered, mixed, ranges, slices
from ledgerlens.llm.suffix_runs import front_coded, merged
from ledgerlens.sources.storage import materialize

#: Edge suffixes that one merge takes; a seed with more is spread over several.
MERGE_SIZE = 2000
#: Neighbouring strings that share a core.
CORE_WINDOWS = 16
RESULT = "kept binary, n_bytes long, n_removed long, n_spans long"
_REST = "<qqii?"
_STRINGS = "array<struct<row_id: long, start: long, string: long, copies: long>>"
Batches = Iterator[pa.RecordBatch]


def remove_repeated_strings(
    docs: DataFrame, text_col: str = "text", id_col: str = "doc_id", least_bytes: int = 400, seed_bytes: int = 200,
    keep_first: bool = False, whole_characters: bool = False,
) -> DataFrame:
    """``docs`` with ``kept``, ``n_bytes``, ``n_removed`` and ``n_spans``.

    Texts are UTF-8 bytes. A byte goes if it lies in a string of ``least_bytes`` bytes that
    also starts anywhere else, in another document or the same one; overlaps count. All
    copies go, the first one too, unless ``keep_first``: then a string only counts if it also
    starts earlier, in a document with a smaller id or before in the same one. ``kept`` holds
    the other bytes; ``n_spans`` counts the maximal removed runs. A cut may divide a character,
    whose other bytes stay, unless ``whole_characters``: then they go as well.

    A null or empty text gives an empty ``kept``, and texts shorter than ``least_bytes`` are
    kept whole. Rows with null or repeated ids are documents of their own. Columns named
    like a result are replaced.
    """
    rows = identified(docs, id_col, text_col)
    texts = rows.select("row_id", F.col(f"row.`{text_col}`").alias("text"))
    seeds = texts.mapInArrow(_seeds(least_bytes, seed_bytes), "seed long, stretch long, row_id long, start long, windows int, shift int")
    # Written, as Spark can spread a frequent seed over tasks only if both sides are plain tables.
    repeated = materialize(seeds.groupBy("seed").count().where("count > 1").select("seed"), "repeated_seeds")
    hits = materialize(seeds.join(repeated, "seed"), "suffix_hits")

    place = F.struct("row_id", "start")
    stretches = materialize(hits.groupBy("seed", "stretch").agg(
        F.min(place).alias("first"), F.count("*").alias("copies"), *[F.first(c).alias(c) for c in ("windows", "shift")]
    ), "stretches")
    copies = hits.join(stretches.where("copies > 1").select("seed", "stretch", "first"), ["seed", "stretch"])
    copied = (copies.where(place > F.col("first")) if keep_first else copies).select(
        "row_id", "start", (F.col("start") + F.col("windows")).alias("end")
    )
    varied = stretches.groupBy("seed").agg(F.count("*").alias("kinds")).where("kinds > 1")
    n_edges = varied.agg(F.coalesce(F.sum("kinds"), F.lit(0))).first()[0]
    merges = max(1, n_edges // MERGE_SIZE)
    edges = (
        stretches.join(varied, "seed")
        .select("seed", "first.*", "windows", "shift", F.ceil(F.col("kinds") / MERGE_SIZE).alias("slots"))
        .withColumn("spread", F.col("slots") > 1)
        .withColumn("merge", F.pmod(F.pmod("seed", F.lit(merges)) + F.pmod(F.xxhash64("row_id", "start"), "slots"), F.lit(merges)))
        .groupBy("row_id")
        .agg(F.collect_list(F.struct("seed", "start", "windows", "shift", "spread", "merge")).alias("edges"))
    )
    # The merged edges have three readers below. All are in one plan, which shuffles the texts once.
    runs = rows.join(edges, "row_id").mapInArrow(_sorted_runs(text_col, least_bytes), "merge long, run binary")
    compared = runs.groupBy("merge").applyInArrow(_merge(least_bytes, keep_first), f"row_id long, start long, end long, core long, strings {_STRINGS}")
    asked = compared.where("core is not null").select("core", "strings")
    several = F.exists("strings", lambda s: s.copies > 1)
    shared = asked.groupBy("core").agg(F.count("*").alias("merges"), F.max(several).alias("several")).where("merges > 1 or several")
    same = Window.partitionBy("string")
    answered = (
        asked.join(shared, "core", "left_semi").selectExpr("inline(strings)")
        .select("row_id", "start", (F.col("start") + 1).alias("end"), F.sum("copies").over(same).alias("copies"), F.min(place).over(same).alias("first"))
        .where("copies > 1")
    )
    if keep_first:
        answered = answered.where(place > F.col("first"))
    found = (
        copied.union(compared.where("core is null").drop("core", "strings"))
        .union(answered.drop("copies", "first"))
        .groupBy("row_id").agg(F.collect_list(F.struct("start", "end")).alias("found"))
    )
    schema = T.StructType([rows.schema["row"], *T._parse_datatype_string(RESULT).fields])
    cut = rows.join(found, "row_id", "left").mapInArrow(_cut(text_col, least_bytes, whole_characters), schema)
    return unpacked(cut, "kept", "n_bytes", "n_removed", "n_spans")


def _seeds(width: int, gram: int) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        for batch, data, offsets in slices(batches):
            s = Seeds(data, offsets, width, gram)
            yield pa.RecordBatch.from_pydict({
                "seed": s.seed, "stretch": s.stretch, "row_id": batch.column("row_id").to_numpy()[s.row],
                "start": s.start, "windows": s.windows.astype(np.int32), "shift": s.shift.astype(np.int32),
            })

    return run


def _sorted_runs(text: str, width: int) -> Callable[[Batches], Batches]:
    """One front-coded run of suffixes for each merge and batch.

    An entry's key is the seed's hash and the text from the seed to the stretch's end. With
    it go the stretch's place and the text between the stretch's start and the seed.
    """

    def run(batches: Batches) -> Batches:
        for batch in batches:
            runs: dict[int, list[tuple[bytes, bytes]]] = {}
            for part, data, offsets in slices([batch], text):
                row, items = ranges(part.column("edges"), "seed", "start", "windows", "shift", "spread", "merge")
                ids = part.column("row_id").to_numpy()[row].tolist()
                whole = data.tobytes()
                for row_id, base, seed, start, windows, shift, spread, merge in zip(ids, offsets[row].tolist(), *(x.tolist() for x in items)):
                    at = base + start
                    key = seed.to_bytes(8, "big", signed=True) + whole[at + shift : at + windows + width - 1]
                    runs.setdefault(merge, []).append((key, struct.pack(_REST, row_id, start, windows, shift, bool(spread)) + whole[at : at + shift]))
            yield pa.RecordBatch.from_pydict({
                "merge": pa.array(runs, pa.int64()),
                "run": pa.array([front_coded(sorted(r)) for r in runs.values()], pa.binary()),
            })

    return run


def _merge(width: int, keep_first: bool) -> Callable[[pa.Table], pa.Table]:
    """Merge the runs and compare the windows that the shared prefixes leave possible."""

    def run(table: pa.Table) -> pa.Table:
        shared, keys, rests = zip(*merged(table.column("run").to_pylist()))
        head = np.array([struct.unpack_from(_REST, r) for r in rests], np.int64)
        row_id, start, windows, shift, spread = head.T
        texts = [r[struct.calcsize(_REST) :] + k[8:] for k, r in zip(keys, rests)]
        reach = np.maximum(shared, [*shared[1:], 0]) - 8
        # A window starts up to ``shift`` before the seed and must end within the seed's reach.
        possible = np.where(spread > 0, windows, np.clip(shift + reach - width + 1, 0, windows))
        each = np.repeat(np.arange(len(head)), possible)
        step = np.arange(len(each)) - np.repeat(np.cumsum(possible) - possible, possible)
        base = np.cumsum([0, *map(len, texts)])[:-1]
        at = base[each] + step
        hashes = RollingHash(np.frombuffer(b"".join(texts), np.uint8), SYMBOL_BASE)
        seed = np.array([int.from_bytes(k[:8], "big") for k in keys], np.uint64)
        strings = mixed(hashes.of(at, at + width) ^ mixed(seed)[each]).view(np.int64)
        # By place if the first window of each string is to stay.
        order = np.lexsort((start[each] + step, row_id[each])) if keep_first else np.arange(len(each))
        _, first, kinds, count = np.unique(strings[order], return_index=True, return_inverse=True, return_counts=True)
        first, kind = order[first], np.empty_like(kinds)
        kind[order] = kinds
        # Other merges may hold the strings of a spread seed too. One window asks them for all its copies here.
        asks = np.zeros(len(each), bool)
        asks[first] = spread[each[first]] > 0
        repeated = (count[kind] > 1) & ~asks
        if keep_first:
            repeated[first] = False
        found = np.flatnonzero(repeated)
        turn = np.ones(len(found), bool)
        turn[1:] = (np.diff(found) > 1) | (np.diff(each[found]) > 0)
        last = found[np.append(turn[1:], True)[: len(found)]]
        found, asks = found[turn], np.flatnonzero(asks)
        # Equal strings have their seed at the same offset. The core is what all strings of a range of offsets hold.
        span = min(CORE_WINDOWS, width)
        before = (shift[each[asks]] - step[asks]) // span * span
        core = base[each[asks]] + shift[each[asks]] - before
        cores = mixed(hashes.of(core, core + width - span + 1) ^ mixed(seed[each[asks]] + before.astype(np.uint64))).view(np.int64)
        asks, cores = asks[order := np.argsort(cores, kind="stable")], cores[order]
        starts = np.flatnonzero(np.append(True, np.diff(cores) != 0)[: len(cores)])
        items = pa.StructArray.from_arrays(
            [pa.array(x) for x in (row_id[each[asks]], start[each[asks]] + step[asks], strings[asks], count[kind[asks]])],
            ["row_id", "start", "string", "copies"],
        )
        sent = pa.table({"core": cores[starts], "strings": pa.ListArray.from_arrays(np.append(starts, len(asks)).astype(np.int32), items)})
        settled = pa.table({"row_id": row_id[each[found]], "start": start[each[found]] + step[found], "end": start[each[found]] + step[last] + 1})
        return pa.concat_tables([settled, sent], promote_options="default").select(["row_id", "start", "end", "core", "strings"])

    return run


def _cut(text: str, width: int, whole_characters: bool) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        for batch, data, offsets in slices(batches, text):
            row, (start, end) = ranges(batch.column("found"), "start", "end")
            gone = covered(offsets[row] + start, offsets[row] + end + width - 1, len(data))
            if whole_characters and gone.any():
                leads = np.flatnonzero(data & 0xC0 != 0x80)
                gone = np.repeat(np.logical_or.reduceat(gone, leads), np.diff(np.append(leads, len(data))))
            removed = np.concatenate([[0], np.cumsum(gone)])[offsets]
            begins = gone & ~np.concatenate([[False], gone[:-1]])
            begins[offsets[:-1][offsets[:-1] < len(data)]] = gone[offsets[:-1][offsets[:-1] < len(data)]]
            spans = np.concatenate([[0], np.cumsum(begins)])[offsets]
            kept = pa.LargeBinaryArray.from_buffers(
                pa.large_binary(), len(batch), [None, pa.py_buffer((offsets - removed).astype(np.int64)), pa.py_buffer(data[~gone])]
            )
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), kept.cast(pa.binary()), *(pa.array(np.diff(x)) for x in (offsets, removed, spans))],
                ["row", "kept", "n_bytes", "n_removed", "n_spans"],
            )

    return run
