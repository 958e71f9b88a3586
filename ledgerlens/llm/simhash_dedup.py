"""Near-duplicate texts by SimHash fingerprints that differ in a few bits.

Equal fingerprints are reduced to one first, so copies cost nothing further. To find close
ones, the 64 bits are cut into two more blocks than bits may differ; any two close
fingerprints then agree on two whole blocks, and only those that do are compared.

The comparison is bit-sliced: the differing bits of many pairs are stored as planes, one for
each of the 64 places, so that a machine word holds one bit of 64 pairs. Carry-save counters
add the planes up for all pairs at once, and a block of pairs is abandoned as soon as every
pair in it exceeds the radius. Pairs are compared inside tasks and never sent anywhere; a
bucket returns no more links than connect its members.

Buckets too large for that are linked through the values that lie between two fingerprints,
which takes work in proportion to their size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.sequences import slices
from ledgerlens.operators.components import connected_components
from ledgerlens.sources.storage import materialize

SEED = 42
#: Fingerprints that are compared pair by pair in one bucket.
BUCKET_SIZE = 2048
Batches = Iterator[pa.RecordBatch]


def near_duplicate_groups(
    docs: DataFrame, text_col: str = "text", id_col: str = "doc_id", shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """``id_col, simhash, component_id`` for every row.

    Words are runs of characters other than ASCII white space, with A-Z lower-cased. Each
    run of ``shingle_words`` words, joined by spaces and counted as often as it occurs, is
    hashed with XXH64; a bit of ``simhash`` is set if it is set in over half of the hashes.
    A shorter text is one shingle. Texts that are null, empty or blank have simhash 0 and
    are linked like all others.

    Rows whose fingerprints differ in at most ``max_distance`` bits are linked;
    ``component_id`` is the smallest id that can be reached over links. Rows without an id
    keep their group's component but don't name it.
    """
    prints = materialize(
        docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
        .mapInArrow(_fingerprints(shingle_words), f"id {dict(docs.dtypes)[id_col]}, simhash long"),
        "simhashes",
    )
    distinct = prints.groupBy("simhash").agg(F.min("id").alias("least_id"))
    groups = connected_components(fingerprint_links(distinct.select("simhash"), max_distance), "a", "b")
    labelled = distinct.join(groups, distinct.simhash == groups.node, "left").select(
        "simhash", "least_id", F.coalesce("component", "simhash").alias("component")
    )
    names = labelled.groupBy("component").agg(F.min("least_id").alias("component_id"))
    named = labelled.join(names, "component").select("simhash", "component_id")
    return prints.join(named, "simhash").select(F.col("id").alias(id_col), "simhash", "component_id")


def fingerprint_links(prints: DataFrame, max_distance: int, bucket_size: int = BUCKET_SIZE) -> DataFrame:
    """``a, b``: links that connect all distinct ``simhash`` values as close pairs would."""
    n_blocks = max_distance + 2
    edges = [round(64 * i / n_blocks) for i in range(n_blocks + 1)]
    masks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:])]
    pairs = [_signed(x | y) for x, y in combinations(masks, 2)]
    bucketed = prints.select("simhash", F.posexplode(F.array(*[F.col("simhash").bitwiseAND(F.lit(m)) for m in pairs])).alias("table", "bucket"))
    sizes = bucketed.groupBy("table", "bucket").count()
    compared = (
        bucketed.join(sizes.where(f"count between 2 and {bucket_size}"), ["table", "bucket"])
        .groupBy("table", "bucket").agg(F.collect_list("simhash").alias("members"))
        .mapInArrow(_links(max_distance), "a long, b long")
    )
    crowded = bucketed.join(sizes.where(f"count > {bucket_size}"), ["table", "bucket"]).select("simhash").distinct()
    return compared.union(_links_by_midpoints(crowded, max_distance)).distinct()


def _links_by_midpoints(prints: DataFrame, max_distance: int) -> DataFrame:
    """Links through values between two fingerprints, without comparing any pairs.

    Close fingerprints have a midpoint, half the radius from one (rounded up) and half from
    the other (rounded down). All that are near a midpoint are linked to the least of those
    within the smaller half.
    """
    near, far = max_distance // 2, (max_distance + 1) // 2

    def flips(most: int) -> list:
        return [F.lit(_signed(sum(1 << b for b in bits))) for n in range(most + 1) for bits in combinations(range(64), n)]

    def around(most: int) -> DataFrame:
        return prints.select("simhash", F.explode(F.array(*flips(most))).alias("flip")).select("simhash", F.col("simhash").bitwiseXOR(F.col("flip")).alias("midpoint"))

    least = around(near).groupBy("midpoint").agg(F.min("simhash").alias("least"))
    return around(far).join(least, "midpoint").where("simhash <> least").select(F.col("simhash").alias("a"), F.col("least").alias("b"))


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def simhash(text: bytes, size: int) -> tuple[list[int], int]:
    """The hashes of a text's shingles, and their number."""
    words = text.lower().split()  # bytes: only ASCII letters and white space
    if not words:
        return [], 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    n = max(1, len(words) - size + 1)
    starts = [0, *(ends[: n - 1] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    return [digest(joined[a:b], SEED) for a, b in zip(starts, ends[-n:].tolist())], n


def _fingerprints(size: int) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        for batch, data, offsets in slices(batches):
            text = data.tobytes()
            hashes, counts = [], []
            for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
                own, n = simhash(text[a:b], size)
                hashes += own
                counts.append(n)
            counts = np.array(counts)
            prints = np.zeros(len(batch), np.uint64)
            if hashes:
                bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8), axis=1)
                some = counts > 0
                first = (np.cumsum(counts) - counts)[some]
                ones = np.add.reduceat(bits, first, axis=0, dtype=np.int64)
                prints[some] = np.packbits(2 * ones > counts[some, None], axis=1).view(">u8").ravel()
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(prints.view(np.int64))], ["id", "simhash"])

    return run


def within_distance(a: np.ndarray, b: np.ndarray, radius: int, block: int = 1 << 15) -> np.ndarray:
    """Whether each pair of 64-bit values differs in at most ``radius`` bits."""
    out = np.zeros(len(a), bool)
    for at in range(0, len(a), block):
        differ = (a[at : at + block] ^ b[at : at + block]).view(np.uint8).reshape(-1, 8)
        planes = np.packbits(np.unpackbits(differ, axis=1).T, axis=1)
        # counters[i] has bit i of every pair's count; once the count exceeds the radius, over stays set.
        counters = [np.zeros(planes.shape[1], np.uint8) for _ in range((radius + 1).bit_length())]
        over = np.zeros(planes.shape[1], np.uint8)
        for plane in planes:
            carry = plane
            for i, counter in enumerate(counters):
                counters[i], carry = counter ^ carry, counter & carry
            reached = np.full_like(over, 255)
            for i, counter in enumerate(counters):
                reached &= counter if (radius + 1) >> i & 1 else ~counter
            over |= reached | carry
            if over.all() and (over == 255).all():
                break
        out[at : at + block] = np.unpackbits(~over, count=len(differ)).astype(bool)
    return out


def spanning_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links to the least member of each component, in place of all pairs ``a, b``."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = ends[: len(a)], ends[len(a) :]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[x], root[y])
        new = root.copy()
        for side in (x, y):
            np.minimum.at(new, root[side], low)
            np.minimum.at(new, side, low)
        new = new[new]
        if (new == root).all():
            break
        root = new
    linked = root != np.arange(len(nodes))
    return nodes[linked], nodes[root[linked]]


def _links(radius: int) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        for batch in batches:
            column = batch.column("members")
            members = column.flatten().to_numpy().view(np.uint64)
            bucket = column.value_parent_indices().to_numpy()
            left, right = [], []
            for step in range(1, len(members)):  # each member and the one so many places on
                same = np.flatnonzero(bucket[step:] == bucket[:-step])
                if not len(same):
                    break
                a, b = members[same], members[same + step]
                close = within_distance(a, b, radius)
                left.append(a[close])
                right.append(b[close])
            if left:
                a, b = spanning_links(np.concatenate(left), np.concatenate(right))
                yield pa.RecordBatch.from_pydict({"a": a.view(np.int64), "b": b.view(np.int64)})

    return run
