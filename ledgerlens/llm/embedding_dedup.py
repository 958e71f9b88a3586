"""Near-duplicate vectors through an inverted multi-index.

Vectors are cut into halves, and each half has a codebook of its own, fitted on a bounded
sample. The two nearest codewords name a vector's cell in the product grid, which is far finer
than one codebook of that size could be. To find a vector's partners, cells are visited from
the nearest on: the two lists of codewords are walked together, always taking the pair with the
smallest sum of distances (the multi-sequence order), until the cells visited hold the target
share of all partners. How far that is, is measured with a bounded number of vectors against all
others, since a sample of a large table holds few pairs. Candidates are then verified by their
cosine in double precision.

Pairs never leave the task that compares them. Each visit returns the number of partners found,
and a block returns no more links than connect its members.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.simhash_dedup import spanning_links
from ledgerlens.operators.components import connected_components
from ledgerlens.sources.storage import materialize

#: Vectors that codebooks and visiting order are fitted on, at most.
SAMPLE = 20_000
#: Vectors whose partners are all looked up to measure how many cells to visit, at most.
QUERIES = 4000
#: Vectors to a cell on average, which sets the number of codewords for each half, and most codewords.
CELL, MOST_CODEWORDS = 50, 4096
#: Vectors of the codebooks' sample for each codeword, at least, and most cells that a vector visits.
PER_CODEWORD, MOST_VISITS = 20, 256
#: Members and visitors of a cell that meet in one task.
BLOCK, TURN = 4096, 16384
Batches = Iterator[pa.RecordBatch]


def near_duplicate_vectors(
    vectors: DataFrame,
    vector_col: str = "embedding",
    id_col: str = "vec_id",
    least_cosine: float = 0.95,
    target_recall: float = 0.999,
    codewords: int | None = None,
) -> DataFrame:
    """``id_col, n_links, component_id, kept`` for every row.

    Vectors are linked if their cosine is at least ``least_cosine``. ``n_links`` counts the
    others linked directly, so that a link found from one end counts for both, ``component_id`` is
    the smallest id that links reach, and the row of that id is ``kept``. No link below the
    threshold is ever made; of those above it, at least ``target_recall`` are expected to be found.
    By default the number of ``codewords`` for each half grows with the table, so that each vector
    is compared with about as many others at any size.

    Vectors that are null, empty, zero or hold null or non-finite numbers link with nothing.
    Vectors only link with others of their length. Rows need unique ids; a null id links with
    nothing.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
    usable = rows.where(
        "id is not null and size(vector) > 0 and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('inf')) and exists(vector, x -> x <> 0)"
    )
    # Equal vectors have the same partners, so one of them stands for all.
    distinct = usable.groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    distinct = materialize(distinct, "distinct_vectors")
    lengths = sorted(r[0] for r in distinct.select(F.size("vector")).distinct().collect())
    classes = [_classes(distinct.where(F.size("vector") == n), least_cosine, target_recall, codewords) for n in lengths]
    return _named(rows, reduce(DataFrame.union, classes) if classes else None, id_col)


def _classes(distinct: DataFrame, least_cosine: float, target_recall: float, codewords: int | None) -> DataFrame:
    """``vector, n_links, component`` for vectors of one length."""
    count = distinct.count()
    codewords = codewords or min(MOST_CODEWORDS, math.ceil(math.sqrt(count / CELL)))
    grid = Grid.fitted(_sample(distinct, count, max(SAMPLE, PER_CODEWORD * codewords), 1)[1], codewords)
    grid = grid.visiting(_visits_needed(distinct, count, grid, least_cosine, target_recall))
    shared = distinct.sparkSession.sparkContext.broadcast(grid)

    # Every vector is a member of one cell and visits several. A full cell is cut into blocks of
    # members and turns of visitors, and each turn meets each block in a task of its own.
    element = distinct.schema["vector"].dataType.simpleString()
    placed = materialize(distinct.mapInArrow(_placed(shared), f"id long, copies long, vector {element}, home int, visits array<int>"), "vector_cells")
    visits = placed.select("id", "copies", "vector", F.array("home").alias("cells"), F.explode("visits").alias("home"))
    cells = (
        placed.groupBy("home").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
        .join(visits.groupBy("home").agg(F.ceil(F.count("*") / TURN).alias("turns")), "home")
    )

    def dealt(side: DataFrame, own: str, parts: str, other: str, others: str) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0).cast("long"), F.col(others) - 1))
        return side.join(cells, "home").select("id", "copies", "vector", "cells", "home", F.pmod(F.xxhash64("id"), parts).alias(own), every.alias(other))

    members = dealt(placed.withColumnRenamed("visits", "cells"), "block", "blocks", "turn", "turns").withColumn("member", F.lit(True))
    visitors = dealt(visits, "turn", "turns", "block", "blocks").withColumn("member", F.lit(False))
    found = materialize(
        members.unionByName(visitors).groupBy("home", "block", "turn").applyInArrow(_compared(least_cosine), "id long, links long, other long"),
        "vector_links",
    )
    counts = found.where("other is null").groupBy("id").agg(F.sum("links").alias("links"))
    groups = connected_components(found.where("other is not null"), "id", "other").withColumnRenamed("node", "id")
    return distinct.join(counts, "id", "left").join(groups, "id", "left").select(
        "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component")
    )


def _named(rows: DataFrame, classes: DataFrame | None, id_col: str) -> DataFrame:
    if classes is None:
        found = rows.select("id", F.lit(0).alias("n_links"), F.lit(None).cast("long").alias("component"))
    else:
        found = rows.join(classes, (rows["vector"] == classes["vector"]) & rows["id"].isNotNull(), "left")
    component = F.coalesce("component", "id")
    return found.select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (component == F.col("id")).alias("kept")
    )


def _sample(distinct: DataFrame, count: int, most: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and directions of up to ``most`` vectors, chosen by a hash of their ids."""
    share = 0.9 * most / count
    drawn = distinct.where(F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(1_000_000_000)) < share * 1_000_000_000).select("id", "vector").limit(most).toArrow()
    vectors = _matrix(drawn.column("vector").combine_chunks())
    return drawn.column("id").to_numpy(), _normal(vectors) if len(vectors) else np.zeros((0, 2))


def _visits_needed(distinct: DataFrame, count: int, grid: Grid, least_cosine: float, target: float) -> int:
    """How many cells each vector must visit so that the target share of links is found from either end."""
    if grid.cells == 1:
        return 1
    # Drawn apart from the codebooks' sample, whose vectors lie nearer to the codewords than others.
    ids, queries = _sample(distinct, count, QUERIES, 2)
    if not len(ids):
        return grid.visits
    shared = distinct.sparkSession.sparkContext.broadcast((grid, ids, queries))
    measured = distinct.select("id", "vector").mapInArrow(_partner_ranks(shared, least_cosine), "rank int, pairs long")
    ranks = np.zeros(grid.visits + 1)  # the last place is for partners that no visit reaches
    for row in measured.groupBy("rank").agg(F.sum("pairs").alias("pairs")).collect():
        ranks[row["rank"]] = row["pairs"]
    # Too few pairs to show a miss are filled up with partners just at the threshold, the hardest to find.
    lacking = 1 / max(1 - target, 1e-6) - ranks.sum()
    if lacking > 0:
        aside = np.random.default_rng(9).normal(size=queries.shape)
        aside = _normal(aside - (aside * queries).sum(1, keepdims=True) * queries)
        partners = least_cosine * queries + np.sqrt(max(0, 1 - least_cosine**2)) * aside
        each = np.arange(len(queries))
        made = np.minimum(grid.ranks(queries)(each, grid.homes(partners)), grid.ranks(partners)(each, grid.homes(queries)))
        ranks += lacking * np.bincount(made, minlength=len(ranks)) / len(queries)
    found = np.cumsum(ranks[:-1]) / ranks.sum()
    # At least the nearest few, for kinds of pairs that the queries lack.
    return min(grid.visits, max(4, int(np.searchsorted(found, target)) + 1))


def _partner_ranks(shared, least_cosine: float) -> Callable[[Batches], Batches]:
    """For all partners of the queries, how many cells must be visited before the two meet."""

    def run(batches: Batches) -> Batches:
        grid, ids, queries = shared.value
        ranks, homes = grid.ranks(queries), grid.homes(queries)
        total = np.zeros(grid.visits + 1, np.int64)
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                x = _normal(_matrix(part.column("vector")))
                linked = (x @ queries.T >= least_cosine) & (part.column("id").to_numpy()[:, None] != ids)
                some = linked.any(1)
                if some.any():
                    x = x[some]
                    a, b = np.nonzero(linked[some])
                    total += np.bincount(np.minimum(ranks(b, grid.homes(x)[a]), grid.ranks(x)(a, homes[b])), minlength=len(total))
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held.astype(np.int32)), pa.array(total[held])], ["rank", "pairs"])

    return run


def _matrix(column: pa.ListArray) -> np.ndarray:
    return column.flatten().to_numpy().astype(np.float64).reshape(len(column), -1) if len(column) else np.zeros((0, 1))


def _normal(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(axis=1, keepdims=True)  # else squares of extreme numbers overflow or vanish
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _distances(x: np.ndarray, words: np.ndarray) -> np.ndarray:
    return np.maximum(0, (x**2).sum(1)[:, None] - 2 * x @ words.T + (words**2).sum(1))


def _codebook(x: np.ndarray, size: int, rounds: int = 12) -> np.ndarray:
    words = x[np.random.default_rng(7).permutation(len(x))[:size]]
    for _ in range(rounds):
        near = np.concatenate([_distances(x[at : at + 2000], words).argmin(1) for at in range(0, len(x), 2000)])
        sums = np.zeros_like(words)
        np.add.at(sums, near, x)
        counts = np.bincount(near, minlength=len(words))
        words = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], words)
    return words


class Grid:
    """Two codebooks, and how many cells a vector visits."""

    def __init__(self, left: np.ndarray, right: np.ndarray, visits: int):
        self.left, self.right, self.visits = left, right, visits
        # Of the grid of nearest codewords, only places with (i + 1) * (j + 1) <= n can be among the
        # first n of the order: all pairs of nearer codewords come before.
        i, j = np.meshgrid(np.arange(min(visits, len(left))), np.arange(min(visits, len(right))), indexing="ij")
        front = (i + 1) * (j + 1) <= visits
        self.i, self.j = i[front], j[front]

    @classmethod
    def fitted(cls, sample: np.ndarray, size: int) -> Grid:
        """A grid whose vectors visit as many cells as allowed."""
        half = max(1, sample.shape[1] // 2)
        if len(sample) < 2 or sample.shape[1] < 2:
            return cls(np.zeros((1, half)), np.zeros((1, sample.shape[1] - half)), 1)
        left, right = _codebook(sample[:, :half], size), _codebook(sample[:, half:], size)
        return cls(left, right, min(MOST_VISITS, len(left) * len(right)))

    def visiting(self, visits: int) -> Grid:
        return Grid(self.left, self.right, visits)

    @property
    def cells(self) -> int:
        return len(self.left) * len(self.right)

    def homes(self, x: np.ndarray) -> np.ndarray:
        return self.order(x, 1)[:, 0]

    def ranks(self, x: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
        """A function of vectors' places in ``x`` and of cells: when the vectors visit these (never: ``visits``)."""
        cells = np.concatenate([self.order(x[at : at + 500], self.visits) for at in range(0, len(x), 500)])
        keys = (np.arange(len(x))[:, None] * self.cells + cells).ravel()
        order = np.argsort(keys)
        keys = keys[order]

        def rank(row: np.ndarray, cell: np.ndarray) -> np.ndarray:
            at = np.minimum(np.searchsorted(keys, row * self.cells + cell), len(keys) - 1)
            return np.where(keys[at] == row * self.cells + cell, order[at] % self.visits, self.visits)

        return rank

    def order(self, x: np.ndarray, visits: int) -> np.ndarray:
        """Each vector's first cells in the multi-sequence order, the nearest first."""
        half = self.left.shape[1]
        left, right = _distances(x[:, :half], self.left), _distances(x[:, half:], self.right)
        if visits == 1:
            return (left.argmin(1) * len(self.right) + right.argmin(1))[:, None]
        by_left, by_right = left.argsort(1, kind="stable"), right.argsort(1, kind="stable")
        left, right = np.take_along_axis(left, by_left, 1), np.take_along_axis(right, by_right, 1)
        first = (left[:, self.i] + right[:, self.j]).argsort(1, kind="stable")[:, :visits]
        return np.take_along_axis(by_left, self.i[first], 1) * len(self.right) + np.take_along_axis(by_right, self.j[first], 1)


def _placed(grid) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        for batch in batches:
            for at in range(0, len(batch), 2000):
                part = batch.slice(at, 2000)
                cells = grid.value.order(_normal(_matrix(part.column("vector"))), grid.value.visits).astype(np.int32)
                offsets = np.arange(len(part) + 1, dtype=np.int32) * cells.shape[1]
                visits = pa.ListArray.from_arrays(pa.array(offsets), pa.array(cells.ravel()))
                # The nearest cell comes first and is the vector's home.
                columns = [*(part.column(c) for c in ("id", "copies", "vector")), pa.array(cells[:, 0]), visits]
                yield pa.RecordBatch.from_arrays(columns, ["id", "copies", "vector", "home", "visits"])

    return run


def _compared(least_cosine: float) -> Callable[[pa.Table], pa.Table]:
    """The number of links of each vector that are found here, and links that connect them.

    A visitor counts the members that it is linked with. A member counts the visitor too, unless it
    visits the visitor's home and counts it there. So each link counts once for each end.
    """

    def run(table: pa.Table) -> pa.Table:
        ids, copies = table.column("id").to_numpy(), table.column("copies").to_numpy()
        x = _normal(_matrix(table.column("vector").combine_chunks()))
        member = table.column("member").to_numpy()
        base, base_ids, base_copies = x[member], ids[member], copies[member]
        visitors, visitor_ids, visitor_copies = x[~member], ids[~member], copies[~member]
        cells = table.column("cells").combine_chunks()
        visited = _matrix(cells.filter(pa.array(member))).astype(np.int64)
        homes = _matrix(cells.filter(pa.array(~member))).astype(np.int64)[:, 0] if len(visitors) else np.zeros(0, np.int64)
        near, homes = np.unique(homes, return_inverse=True)  # the cells that visitors come from
        unvisited = np.ones((len(near), len(base)), bool)
        if len(base) and len(near):
            at = np.minimum(np.searchsorted(near, visited), len(near) - 1)
            member_at, visit = np.nonzero(near[at] == visited)
            unvisited[at[member_at, visit], member_at] = False
        back = np.zeros(len(base), np.int64)
        none = np.zeros(0, np.int64)
        counted, links, a, b = [none], [none], [none], [none]
        for at in range(0, len(visitors), 512):
            own = visitor_ids[at : at + 512]
            linked = (visitors[at : at + 512] @ base.T >= least_cosine) & (own[:, None] != base_ids)
            counts = linked @ base_copies
            counted.append(own[counts > 0])
            links.append(counts[counts > 0])
            one_sided = linked & unvisited[homes[at : at + 512]]
            if one_sided.any():
                back += visitor_copies[at : at + 512] @ one_sided
            left, right = np.nonzero(linked)
            ends = spanning_links(own[left], base_ids[right])
            a.append(ends[0])
            b.append(ends[1])
        counted.append(base_ids[back > 0])
        links.append(back[back > 0])
        a, b = spanning_links(np.concatenate(a), np.concatenate(b))
        counted, links = np.concatenate(counted), np.concatenate(links)
        kind = np.arange(len(counted) + len(a)) < len(counted)
        return pa.table({
            "id": np.concatenate([counted, a]),
            "links": np.concatenate([links, np.zeros(len(a), np.int64)]),
            "other": pa.array(np.concatenate([np.zeros(len(counted), np.int64), b]), mask=kind),
        })

    return run
