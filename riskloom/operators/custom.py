"""User-supplied Python logic, run where Spark places the data.

Four entry points for logic the built-in expressions cannot state:

* :func:`grouped_features` runs a function on each entity's rows (as a pandas
  DataFrame) and collects the record it returns as one output row.  Rows are
  first counted per distinct value combination, so the function receives a
  compact frame with an ``n_rows`` weight column: a group's size is bounded
  by its distinct rows (credits x months x statuses for a monthly history),
  not by its raw row count, and a hot entity never ships all its raw rows to
  one Python worker.
* :func:`row_features` runs a function on all the actual rows of each entity,
  repeats included, handed over in order and in pieces.
* :func:`merged_features` runs an aggregate that can merge partial results, so the rows
  of a very large entity may be spread over several tasks.
* :func:`map_values` applies a function to every value of a column, missing
  values included, in Arrow batches.

Functions must be self-contained (module-level or closures over plain
values), since they are pickled to the Python workers.
"""

from __future__ import annotations

import pickle
import sys
from bisect import bisect_right
from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from typing import Any, Protocol

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type

from riskloom.operators.balance import dealt

WEIGHT = "n_rows"
#: Partial results that a task holds before it passes them on.
HELD_STATES = 10_000
#: Whole-number columns with missing values stay whole numbers in pandas.
_WHOLE = {pa.int32(): pd.Int32Dtype(), pa.int64(): pd.Int64Dtype()}


class MergingAggregate(Protocol):
    """An aggregate over rows in any order and any division into parts.

    The state should stay small however many rows it has taken up; it is pickled.
    """

    def start(self) -> Any:
        """The state without rows."""

    def update(self, state: Any, rows: pd.DataFrame) -> Any:
        """The state with more rows."""

    def merge(self, state: Any, other: Any) -> Any:
        """The state of the rows of both."""

    def finish(self, state: Any) -> dict:
        """The record of a state."""


def _ship_by_value(func: Callable) -> None:
    """Pickle ``func``'s module and this one by value, so Python workers need not import them."""
    for name in {func.__module__, __name__}:
        module = sys.modules.get(name)
        if module is not None and name not in ("__main__", "builtins"):
            cloudpickle.register_pickle_by_value(module)


def _same(one: pa.Table, other: pa.Table) -> bool:
    """Whether the first rows of two tables are alike."""
    return pa.concat_tables([one.slice(0, 1), other.slice(0, 1)]).group_by(one.column_names).aggregate([]).num_rows == 1


def _runs(rows: pa.Table, keys: Sequence[str]) -> np.ndarray:
    """Where each run of rows with equal keys starts, and where the last one ends."""
    changed = np.zeros(len(rows), dtype=bool)
    changed[:1] = True
    for key in keys:
        codes = rows[key].combine_chunks().dictionary_encode(null_encoding="encode").indices.to_numpy()
        changed[1:] |= codes[1:] != codes[:-1]
    return np.append(np.flatnonzero(changed), len(rows))


def _whole_groups(batches: Iterator[pa.RecordBatch], keys: Sequence[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of whole groups, and where their groups start and end, from batches in which the rows of a group follow each other."""
    held: list[pa.Table] = []
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        if len(rows) == 0:
            continue
        starts = _runs(rows, keys)
        if held and len(starts) == 2 and _same(held[0].select(keys), rows.select(keys)):
            held.append(rows)
            continue
        if len(starts) > 2 or held:
            # The last group may go on in the next batch.
            whole = pa.concat_tables([*held, rows.slice(0, starts[-2])]).combine_chunks()
            yield whole, _runs(whole, keys)
        held = [rows.slice(starts[-2])]
    if held:
        whole = pa.concat_tables(held).combine_chunks()
        yield whole, _runs(whole, keys)


def _group_frames(rows: pa.Table, ends: np.ndarray) -> Iterator[pd.DataFrame]:
    """Each group as a frame of its own, the whole-number columns without missing values in it as whole numbers.

    Groups that lack values in the same columns are converted together, which is much faster than one by one.
    """
    sizes = np.diff(ends)
    missing = [np.logical_or.reduceat(column.is_null().to_numpy(), ends[:-1]) for column in rows.columns]
    kinds, kind = np.unique(np.column_stack(missing), axis=0, return_inverse=True)
    for number in range(len(kinds)):
        alike = kind.ravel() == number
        frame = rows.filter(pa.array(np.repeat(alike, sizes))).to_pandas(use_threads=False)
        last = np.cumsum(sizes[alike]).tolist()
        for start, end in zip([0, *last], last):
            yield frame.iloc[start:end].reset_index(drop=True)


def _for_each_group(df: DataFrame, keys: Sequence[str], func: Callable[[pa.Table, np.ndarray], Iterator[dict]], schema: T.StructType) -> DataFrame:
    """The records that ``func`` makes of tables of whole groups.

    Many small groups come in one table: handing each over on its own would take longer than most functions.
    """
    arrow_schema = to_arrow_schema(schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, ends in _whole_groups(batches, keys):
            records = list(func(rows, ends))
            columns = [pa.array([r.get(f.name) for r in records], f.type, from_pandas=True) for f in arrow_schema]
            yield pa.RecordBatch.from_arrays(columns, schema=arrow_schema)

    return dealt(df, *keys).sortWithinPartitions(*keys).mapInArrow(apply, schema)


def grouped_features(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    func: Callable[[pd.DataFrame], dict],
    schema: T.StructType | str,
    weight: str | None = None,
) -> DataFrame:
    """One output row per key combination with the record ``func`` returns.

    ``func`` receives the group's distinct (keys + columns) rows with their
    multiplicity in ``n_rows`` and returns a dict whose entries match
    ``schema`` (which must include the keys).  If ``df`` is already counted,
    ``weight`` names its count column.  Rows with a NULL key are dropped, as
    a group-by would.
    """
    keys, columns = list(keys), list(columns)
    no_null_key = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    rows = df.where(no_null_key)
    if weight:
        # Counted rows hardly shrink any more: dealing them by key serves the sum and the function.
        rows = dealt(rows, *keys)
    multiplicity = F.sum(weight) if weight else F.count(F.lit(1))
    compact = rows.groupBy(*keys, *columns).agg(multiplicity.cast("long").alias(WEIGHT))
    _ship_by_value(func)
    out_schema = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def each(rows: pa.Table, ends: np.ndarray) -> Iterator[dict]:
        for frame in _group_frames(rows, ends):
            yield func(frame)

    return _for_each_group(compact, keys, each, out_schema)


def row_features(
    counted: DataFrame,
    key: str,
    order: Sequence[tuple[str, str]],
    func: Callable[[Iterator[pd.DataFrame]], dict],
    schema: str,
    chunk: int = 100_000,
) -> DataFrame:
    """One output row per key with the record ``func`` makes of all the key's rows.

    ``counted`` holds distinct rows with their number in ``n_rows``.  They are
    repeated only on their way into ``func``, which gets the actual rows in
    ``order`` as frames of at most ``chunk`` rows: memory is bounded by the
    distinct rows of a key, however often they repeat.  (A function that wants
    a single frame can ``pd.concat`` them.)  Whole-number columns with missing
    values stay whole numbers.  ``schema`` declares the record without the key.
    """
    _ship_by_value(func)
    key_type = counted.schema[key].dataType.simpleString()
    out_schema = T.StructType.fromDDL(f"`{key}` {key_type}, {schema}")

    def each(rows: pa.Table, ends: np.ndarray) -> Iterator[dict]:
        names = rows[key].take(pa.array(ends[:-1])).to_pylist()
        number = np.repeat(np.arange(len(names)), np.diff(ends))
        rows = rows.append_column("_group", pa.array(number)).sort_by([("_group", "ascending"), *order])
        last = np.cumsum(rows[WEIGHT].to_numpy())
        rows = rows.drop_columns([WEIGHT, "_group"])
        bounds = np.append(0, last[ends[1:] - 1]).tolist()

        def repeated(start: int, end: int) -> pd.DataFrame:
            places = np.searchsorted(last, np.arange(start, end), side="right")
            return rows.take(pa.array(places)).to_pandas(types_mapper=_WHOLE.get, use_threads=False)

        # Groups are repeated together up to ``chunk`` rows, larger ones piece by piece.
        ready, first = None, 0
        for i, (start, end) in enumerate(zip(bounds[:-1], bounds[1:])):
            if end - start > chunk:
                frames = (repeated(at, min(at + chunk, end)) for at in range(start, end, chunk))
            else:
                if ready is None or end > first + len(ready):
                    ready, first = repeated(start, bounds[bisect_right(bounds, start + chunk) - 1]), start
                frames = iter([ready.iloc[start - first : end - first].reset_index(drop=True)])
            yield {key: names[i], **func(frames)}

    return _for_each_group(counted, [key], each, out_schema)


def merged_features(df: DataFrame, key: str, aggregate: MergingAggregate, schema: str) -> DataFrame:
    """One output row per key with the record that ``aggregate`` makes of the key's rows.

    A key's rows are brought together, so that most keys need few updates; partitions that
    get too large are divided over several tasks, and the states of one key are merged.  Rows without key are left out.  ``schema`` declares the
    record without the key.
    """
    _ship_by_value(type(aggregate))
    key_type = df.schema[key].dataType.simpleString()
    state_schema = T.StructType.fromDDL(f"`{key}` {key_type}, state binary")
    out_schema = T.StructType.fromDDL(f"`{key}` {key_type}, {schema}")
    arrow_states = to_arrow_schema(state_schema)

    def take_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        states = {}

        def packed() -> pa.RecordBatch:
            rows = [{key: value, "state": pickle.dumps(state)} for value, state in states.items()]
            states.clear()
            return pa.RecordBatch.from_pylist(rows, schema=arrow_states)

        for batch in batches:
            table = pa.Table.from_batches([batch]).sort_by(key)
            ends, frame = _runs(table, [key]), table.to_pandas(types_mapper=_WHOLE.get)
            for value, start, end in zip(table[key].take(pa.array(ends[:-1])).to_pylist(), ends[:-1], ends[1:]):
                states[value] = aggregate.update(states[value] if value in states else aggregate.start(), frame.iloc[start:end])
            if len(states) >= HELD_STATES:
                yield packed()
        if states:
            yield packed()

    def bring_together(parts: pa.Table, ends: np.ndarray) -> Iterator[dict]:
        for start, end in zip(ends[:-1].tolist(), ends[1:].tolist()):
            state = reduce(aggregate.merge, (pickle.loads(part.as_py()) for part in parts["state"].slice(start, end - start)))
            yield {key: parts[key][start].as_py(), **aggregate.finish(state)}

    together = df.where(F.col(key).isNotNull()).hint("rebalance", key).sortWithinPartitions(key)
    states = together.mapInArrow(take_up, state_schema)
    return _for_each_group(states, [key], bring_together, out_schema)


def map_values(column: Column | str, func: Callable, return_type: T.DataType | str) -> Column:
    """Apply ``func`` to every value of ``column`` (``None`` for missing), in Arrow batches.

    Values arrive as plain Python objects, so whole numbers stay whole beside missing ones.
    """
    _ship_by_value(func)
    arrow_type = to_arrow_type(T.DataType.fromDDL(return_type) if isinstance(return_type, str) else return_type)

    @F.arrow_udf(return_type)
    def mapped(values: pa.Array) -> pa.Array:
        return pa.array([func(value) for value in values.to_pylist()], arrow_type)

    return mapped(F.col(column) if isinstance(column, str) else column)
