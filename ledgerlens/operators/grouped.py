"""Steps over sorted groups of rows that built-in functions can't express."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame

_ARROW = {"int": pa.int32(), "bigint": pa.int64(), "double": pa.float64(), "date": pa.date32(), "decimal(22,2)": pa.decimal128(22, 2)}
_ARROW |= {f"array<{name}>": pa.list_(kind) for name, kind in list(_ARROW.items())}


def in_sorted_groups(
    rows: DataFrame, keys: list[str], order: list[str | Column], each: Callable[[tuple, Iterator[tuple]], Iterable[tuple]], result: dict[str, str]
) -> DataFrame:
    """What ``each(key, rows of the key)`` yields, as rows with the columns of ``result``.

    Groups share tasks, and a group's rows stream by in the given order, as tuples in the order of
    the columns. So a task holds only what ``each`` remembers, however long its group is.
    """
    rows = rows.select(*keys, *[c for c in rows.columns if c not in keys])
    kinds = [_ARROW[kind] for kind in result.values()]
    names, n_keys = list(result), len(keys)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        every = (row for batch in batches for row in zip(*map(_values, batch.columns)))
        found = (out for key, own in groupby(every, key=lambda row: row[:n_keys]) for out in each(key, own))
        while part := list(islice(found, 10_000)):
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*part), kinds)], names)

    schema = ", ".join(f"`{name}` {kind}" for name, kind in result.items())
    return rows.repartition(*keys).sortWithinPartitions(*keys, *order).mapInArrow(run, schema)


def _values(column: pa.Array) -> list:
    """The column's Python values. Each date and amount of a batch is made once, however often it occurs."""
    if pa.types.is_integer(column.type) and not column.null_count:
        return column.to_numpy().tolist()
    if pa.types.is_nested(column.type):
        return column.to_pylist()
    coded = column.dictionary_encode()
    values = [*coded.dictionary.to_pylist(), None]
    return [values[i] for i in coded.indices.fill_null(len(values) - 1).to_numpy().tolist()]
