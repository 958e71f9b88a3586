"""Benchmark items that leaked into training documents.

A short item inside a long document is a question of containment: which share of the item's
word shingles does the document hold? Items are partitioned by their number of shingles, and
each is represented by a MinHash sketch, its lowest-hashed shingles. The size class sets the
sketch's length: long enough that a document which holds the required share of the item can't
miss the whole sketch. Documents of any length are read once and looked up against the
sketches; items that hit are verified by counting all of their shingles in the document.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.llm.rows import unpacked
from ledgerlens.llm.sequences import SYMBOL_BASE, RollingHash, slices, text_bytes, word_hashes, words

#: Text of the items that are looked up in one pass and sent to every executor.
BLOCK_BYTES = 8_000_000
Batches = Iterator[pa.RecordBatch]


def find_benchmark_items(
    docs: DataFrame,
    items: DataFrame,
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    shingle_words: int = 5,
    least_share: float = 0.8,
) -> DataFrame:
    """``docs`` with ``leaks``: the items found in each document and the share of them it holds.

    Words are compared in lower case (A-Z) and without ASCII punctuation. An item is found if
    the document holds at least ``least_share`` of its different runs of ``shingle_words``
    words; an item with fewer words is one run, searched as it is. Null, empty and wordless items are never
    found, and such documents hold none. Equal items are all listed. ``leaks`` replaces a
    column of that name.
    """
    size = items.agg(F.coalesce(F.sum(F.octet_length(item_text_col)), F.lit(0))).first()[0]
    n_blocks = size // BLOCK_BYTES + 1
    numbered = items.select(F.col(item_id_col).alias("item"), F.col(item_text_col).alias("text")).where("text is not null")
    leaks = T.ArrayType(T.StructType([T.StructField("item_id", items.schema[item_id_col].dataType), T.StructField("share", T.DoubleType())]))
    rows = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"), F.array().cast(leaks).alias("leaks"))
    schema = rows.schema
    for k in range(n_blocks):
        block = numbered.where(F.pmod(F.xxhash64("item", "text"), F.lit(n_blocks)) == k).toArrow()
        index = docs.sparkSession.sparkContext.broadcast(ItemIndex.by_length(block, shingle_words, least_share))
        rows = rows.mapInArrow(_lookup(index, text_col), schema)
    return unpacked(rows, "leaks")


def _plain() -> np.ndarray:
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    punctuation = [b for b in range(33, 127) if not chr(b).isalnum()]
    table[punctuation] = 32
    return table


PLAIN = _plain()


def _plain_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = text_bytes(column)
    return PLAIN[data], offsets


def shingles(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all runs of ``size`` words of each text, and the offsets of the texts among them."""
    data = PLAIN[data]
    starts, ends, bounds = words(data, offsets)
    hashes = RollingHash(word_hashes(data, starts, ends), SYMBOL_BASE)
    n_words = np.diff(bounds)
    counts = np.where(n_words > 0, np.maximum(1, n_words - size + 1), 0)
    out = np.concatenate([[0], np.cumsum(counts)])
    at = np.arange(out[-1]) + np.repeat(bounds[:-1] - out[:-1], counts)
    return hashes.of(at, np.minimum(at + size, np.repeat(bounds[1:], counts))), out


class ItemIndex:
    """Sketches of items, sorted for lookup, and the items' runs of ``size`` words."""

    @classmethod
    def by_length(cls, items: pa.Table, size: int, least_share: float) -> list[ItemIndex]:
        """An index for runs of ``size`` words, and one for each length of the items that are shorter."""
        _, _, bounds = words(*_plain_bytes(items.column("text").combine_chunks()))
        lengths = np.minimum(np.diff(bounds), size)
        return [cls(items.filter(pa.array(lengths == n)), int(n), least_share) for n in np.unique(lengths[lengths > 0])]

    def __init__(self, items: pa.Table, size: int, least_share: float):
        text = items.column("text").combine_chunks()
        hashes, bounds = shingles(*text_bytes(text), size)
        self.size, self.least_share = size, least_share
        self.sets = [np.unique(hashes[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
        self.ids = items.column("item").to_pylist()
        sketches = []
        for i, own in enumerate(self.sets):
            largest = 1 << max(0, len(own) - 1).bit_length()  # of the item's size class
            sketches.append((own[: largest - math.ceil(least_share * largest - 1e-9) + 1], i))
        lengths = [len(s) for s, _ in sketches]
        keys = np.concatenate([s for s, _ in sketches]) if sketches else np.zeros(0, np.uint64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.owners = keys[order], np.repeat(np.arange(len(lengths)), lengths)[order]

    def found(self, hashes: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int, float]]:
        """Text, item and share for every item of which a text holds enough."""
        if not len(self.keys) or not len(hashes):
            return
        first = np.searchsorted(self.keys, hashes)
        hit = np.flatnonzero(self.keys[np.minimum(first, len(self.keys) - 1)] == hashes)
        row = np.searchsorted(bounds, hit, side="right") - 1
        for text in np.unique(row):
            keys = np.unique(hashes[hit[row == text]])
            low, high = (np.searchsorted(self.keys, keys, side=s) for s in ("left", "right"))
            held = np.unique(hashes[bounds[text] : bounds[text + 1]])
            for item in np.unique(np.concatenate([self.owners[a:b] for a, b in zip(low, high)])):
                share = float(np.isin(self.sets[item], held, assume_unique=True).mean())
                if share >= self.least_share:
                    yield int(text), int(item), share


def _lookup(indexes, text: str) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        for batch, data, offsets in slices(batches, text):
            leaks = batch.column("leaks").to_pylist()
            for index in indexes.value:
                for row, item, share in index.found(*shingles(data, offsets, index.size)):
                    leaks[row].append({"item_id": index.ids[item], "share": share})
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(leaks, batch.column("leaks").type)], ["row", "leaks"])

    return run
