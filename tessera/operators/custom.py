"""User-written logic over tables: scalar functions, record functions, group functions and chains.

These are the only operators that run Python on the workers, always batched through Arrow:
``map_column`` is a pandas UDF, ``map_records`` runs in ``mapInPandas`` and ``reduce_groups`` in
``applyInPandas`` after an optional map-side combiner. The user's functions must be importable on
the workers or picklable by value.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _null_safe(fn: Callable[[Any], Any]) -> Callable[[Any], Any]:
    def call(x):
        if x is None or (isinstance(x, float) and pd.isna(x)):
            return None
        try:
            return fn(x)
        except Exception:
            return None
    return call


def map_column(df: DataFrame, col: str, fn: Callable[[Any], Any], return_type: T.DataType | str,
               out: str | None = None) -> DataFrame:
    """Apply a scalar function with a declared result type; null input or any failure gives null."""
    safe = _null_safe(fn)

    @F.pandas_udf(return_type)
    def apply(s: pd.Series) -> pd.Series:
        return s.map(safe).astype(object).where(s.notna(), None)

    return df.withColumn(out or col, apply(F.col(col)))


class RecordFunction:
    """A user record function with optional per-task setup and teardown.

    ``setup()`` runs once per task and returns a state object; ``process(row, state)`` yields zero or
    more output tuples for one input row (a dict); ``teardown(state)`` runs when the task ends."""

    def setup(self) -> Any:
        return None

    def process(self, row: dict, state: Any) -> Iterable[tuple]:
        raise NotImplementedError

    def teardown(self, state: Any) -> None:
        return None


def map_records(df: DataFrame, fn: RecordFunction, schema: T.StructType | str) -> DataFrame:
    """Run a record function over every row, zero or more rows out per row, in Arrow batches."""
    out_schema = schema if isinstance(schema, T.StructType) else T._parse_datatype_string(schema)
    names = [f.name for f in out_schema.fields]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        state = fn.setup()
        try:
            for batch in batches:
                rows = []
                for rec in batch.to_dict("records"):
                    rows.extend(fn.process(rec, state))
                yield pd.DataFrame.from_records(rows, columns=names) if rows else pd.DataFrame(
                    {n: pd.Series(dtype=object) for n in names})
        finally:
            fn.teardown(state)

    return df.mapInPandas(run, out_schema)


def reduce_groups(df: DataFrame, keys: list[str], reduce: Callable[[tuple, pd.DataFrame], pd.DataFrame],
                  schema: T.StructType | str,
                  combine: Callable[[tuple, pd.DataFrame], pd.DataFrame] | None = None) -> DataFrame:
    """Group by ``keys`` and run ``reduce(key, values)`` per group on the workers.

    ``combine(key, values)``, when given, runs on each partition before the shuffle and must return
    rows of the input's own schema (a partial result). It shrinks a heavy key to one row per
    partition, so no task has to hold a hot group's raw rows; the result must not depend on it."""
    grouped_input = df
    if combine is not None:
        in_schema = df.schema

        names = [f.name for f in in_schema.fields]

        def combine_frame(pdf: pd.DataFrame) -> pd.DataFrame:
            out = []
            for key, group in pdf.groupby(keys, dropna=False, sort=False):
                key = key if isinstance(key, tuple) else (key,)
                out.append(combine(key, group.reset_index(drop=True)))
            return pd.concat(out, ignore_index=True)[names]

        def combine_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            # Combine each Arrow batch, then combine the partials again, so memory holds partials only.
            partials: list[pd.DataFrame] = []
            held = 0
            for batch in batches:
                if batch.empty:
                    continue
                part = combine_frame(batch)
                partials.append(part)
                held += len(part)
                if held > 100_000:
                    partials = [combine_frame(pd.concat(partials, ignore_index=True))]
                    held = len(partials[0])
            if partials:
                yield combine_frame(pd.concat(partials, ignore_index=True))

        grouped_input = df.mapInPandas(combine_partition, in_schema)
    return grouped_input.groupBy(*keys).applyInPandas(reduce, schema)


def chain(df: DataFrame, before: list[Callable[[DataFrame], DataFrame]],
          aggregate: Callable[[DataFrame], DataFrame],
          after: list[Callable[[DataFrame], DataFrame]]) -> DataFrame:
    """Map steps, one grouping step, more map steps, all in one lazy plan: the map steps fuse into
    the stages around the single shuffle of the grouping step and no files are written between them."""
    out = df
    for step in before:
        out = out.transform(step)
    out = out.transform(aggregate)
    for step in after:
        out = out.transform(step)
    return out
