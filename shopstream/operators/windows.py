"""Tumbling windows on record time.

Windows are epoch-aligned and half-open ``[start, start + size)``; empty windows
produce no row. Counting and summing are ordinary aggregates, so Spark combines
partially on the map side and a hot group never reaches one task whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.functions.columns import utc_text


def tumbling(df: DataFrame, size: str, keys: list[str], aggs: list[Column],
             time_col: str = "rowtime", with_text: bool = True) -> DataFrame:
    """Aggregate per (window, keys): ``window_start`` (and its UTC text) plus ``aggs``."""
    grouped = df.groupBy(F.window(F.col(time_col), size).alias("_w"), *keys).agg(*aggs)
    cols = [F.col("_w.start").alias("window_start")]
    if with_text:
        cols.append(utc_text(F.col("_w.start")).alias("window_start_text"))
    return grouped.select(*cols, *keys, *[c for c in grouped.columns if c not in ("_w", *keys)])
