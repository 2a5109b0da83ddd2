"""Reading a keyed log as a table: the latest record per key.

The latest record is chosen with ``max_by`` over a struct of the log order. That
is an aggregate, so every task first reduces its own rows to one per key
(map-side partial aggregation) and a hot key never lands whole in one task, which
a ``row_number`` window would do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.schemas import LOG_ORDER


def latest_per_key(df: DataFrame, key: str | list[str], order: list[str] | None = None,
                   columns: list[str] | None = None) -> DataFrame:
    """One row per key: the values of the key's last record in ``order``.

    ``order`` defaults to the log order ``(rowtime, msg_partition, msg_offset)``.
    Null payload fields of the last record stay null; an older value is never used.
    """
    keys = [key] if isinstance(key, str) else list(key)
    order = order or LOG_ORDER
    columns = columns or [c for c in df.columns if c not in keys]
    ordering = F.struct(*[F.col(c) for c in order])
    payload = F.struct(*[F.col(c) for c in columns])
    latest = df.groupBy(*keys).agg(F.max_by(payload, ordering).alias("_latest"))
    return latest.select(*keys, *[F.col("_latest")[c].alias(c) for c in columns])

