"""User-supplied combiners: keyed reduce and keyed ordered fold.

* :func:`keyed_reduce` combines each key's values with an associative and
  commutative function written on Spark columns. Keys with very many rows are
  reduced in parts first, so a key with a third of all rows is spread over
  many tasks. Combiners that are built-in aggregates
  (``sum``, ``min``, ``max``...) should simply use ``groupBy().agg()``.
* :func:`keyed_fold` folds each key's values in a given order into an
  accumulator of another type with a Python function. A fold is sequential by
  nature, so each key is processed by one task; the rows arrive there sorted and
  as a stream of Arrow batches, so memory stays bounded even for a hot key, and
  there is no per-group start-up cost.
"""

from __future__ import annotations

import itertools
import sys
from collections.abc import Callable, Iterator
from functools import reduce

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _reduce_array(arr: Column, merge: Callable[[Column, Column], Column]) -> Column:
    return F.aggregate(F.slice(arr, 2, F.greatest(F.size(arr) - 1, F.lit(0))), arr[0], merge)


def keyed_reduce(df: DataFrame, keys: list[str], value: Column,
                 merge: Callable[[Column, Column], Column], salt_by: list[str],
                 group_rows: int = 100_000) -> DataFrame:
    """Reduce ``value`` (usually a struct) per key with ``merge(a, b)``.

    ``merge`` must be associative and commutative and return the type of its
    inputs. Rows are shuffled once, by key. Only keys with more than ``group_rows`` rows are first cut into about as many
    parts as each part has rows, by the hash of ``salt_by``, columns that tell rows apart (such as the log
    position), and their parts' results are reduced in a second step. Returns ``keys`` plus ``value``.
    """
    def reduced(rows: DataFrame, *group: str) -> DataFrame:
        return rows.groupBy(*group).agg(F.collect_list("value").alias("_vs")).select(*group, _reduce_array(F.col("_vs"), merge).alias("value"))

    hot = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > group_rows)
    if hot.isEmpty():
        return reduced(df.select(*keys, value.alias("value")), *keys)
    hot = hot.select(*[F.col(k).alias(f"_hot_{k}") for k in keys], F.ceil(F.sqrt("_rows")).alias("_parts"))
    same = reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"_hot_{k}")) for k in keys])
    salt = F.pmod(F.xxhash64(*salt_by), F.coalesce("_parts", F.lit(1)))
    salted = df.select(*keys, *[c for c in salt_by if c not in keys], value.alias("value")).join(hot, same, "left").select(*keys, "value", salt.alias("_salt"))
    return reduced(reduced(salted, *keys, "_salt"), *keys)


def _key_chunks(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[tuple[tuple, pd.DataFrame]]:
    """Cut a stream of key-sorted batches into (key, rows) chunks, in order."""
    for batch in batches:
        if batch.empty:
            continue
        ident = batch[keys]
        change = (ident != ident.shift()).any(axis=1).to_numpy()
        starts = change.nonzero()[0].tolist() + [len(batch)]
        columns = [batch[k].to_numpy() for k in keys]
        for a, b in zip(starts[:-1], starts[1:]):
            yield tuple(c[a] for c in columns), batch.iloc[a:b]


def keyed_fold(df: DataFrame, keys: list[str], order_cols: list[str], fold, schema: str,
               out_batch_rows: int = 10000) -> DataFrame:
    """Fold each key's rows, in ``order_cols`` order, with ``fold(key, batches)``.

    ``fold`` receives the key tuple and an iterator of pandas DataFrames holding
    the key's rows in order, and yields output rows matching ``schema``: pandas
    DataFrames, or plain dicts for single rows (cheaper for one accumulator per
    key).

    Rows are hash-partitioned by key and sorted within each partition by key and
    order; each task then walks its sorted partition as a stream of Arrow
    batches and hands every key's consecutive rows to ``fold``. A key is folded
    by a single task, as a sequential fold must be, but never held in memory whole.
    Results are gathered into batches of about ``out_batch_rows`` rows.
    """
    ship_by_value(fold)
    ship_by_value(_key_chunks)
    key_list = list(keys)
    out_columns = [f.split()[0] for f in schema.split(",")]

    def fold_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        frames: list[pd.DataFrame] = []
        records: list[dict] = []
        rows = 0

        def flush() -> pd.DataFrame:
            parts = frames + ([pd.DataFrame.from_records(records, columns=out_columns)] if records else [])
            return pd.concat(parts, ignore_index=True) if len(parts) > 1 else parts[0]

        chunks = _key_chunks(batches, key_list)
        for key, group in itertools.groupby(chunks, key=lambda kc: kc[0]):
            for out in fold(key, (chunk for _, chunk in group)):
                if isinstance(out, dict):
                    records.append(out)
                    rows += 1
                else:
                    frames.append(out)
                    rows += len(out)
            if rows >= out_batch_rows:
                yield flush()
                frames, records, rows = [], [], 0
        if rows:
            yield flush()

    staged = df.repartition(*[F.col(k) for k in keys]).sortWithinPartitions(*keys, *order_cols)
    return staged.mapInPandas(fold_partition, schema)


def ship_by_value(fn) -> None:
    """Send ``fn``'s code to the Python workers with the task, so workers need not
    have this package installed to run it."""
    module = sys.modules.get(getattr(fn, "__module__", ""))
    if module is not None and module.__name__ != "__main__":
        cloudpickle.register_pickle_by_value(module)
