"""Column-level helpers. All are built-in Spark expressions, so they stay inside
whole-stage code generation; none runs Python per row."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text written into the ``messagesource`` field by the capture process.
CDC_SOURCE_TEXT = "CDC from the shop database"


def col_(c: str | Column) -> Column:
    """A column from a name, or the column itself."""
    return F.col(c) if isinstance(c, str) else c


def full_name(first: str | Column = "first_name", last: str | Column = "last_name") -> Column:
    """``first + ' ' + last``; null when either part is null (``concat`` semantics)."""
    return F.concat(col_(first), F.lit(" "), col_(last))


def utc_text(ts: str | Column, pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Format a timestamp as UTC wall-clock text, whatever the session time zone."""
    return F.date_format(F.to_utc_timestamp(col_(ts), F.current_timezone()), pattern)


def utc_instant(text: str) -> Column:
    """A timestamp literal read as UTC wall-clock time (``'2026-03-05 00:00:00'``),
    whatever the session time zone."""
    return F.to_timestamp(F.lit(text.replace("T", " ").rstrip("Z") + " +00:00"), "yyyy-MM-dd HH:mm:ss XXX")


def epoch_millis(ts: str | Column) -> Column:
    """Epoch milliseconds of a timestamp."""
    return F.unix_millis(col_(ts))


def join_strings(arr: str | Column, sep: str = ", ") -> Column:
    """Join a string array; a missing array stays null, an empty one gives ''."""
    return F.array_join(col_(arr), sep)


def price_to_cents(amount: str | Column) -> Column:
    """Price in cents as 32-bit float arithmetic computes it.

    The amount is read as a 32-bit float, multiplied by 100 in 32-bit float and
    rounded half up: 19.99 gives 1999, 1.005 gives 101, 0.285 gives 29.
    """
    scaled = col_(amount).cast("float") * F.lit(100.0).cast("float")
    return F.floor(scaled.cast("double") + F.lit(0.5)).cast("bigint")


def fallback_price(title: str | Column) -> Column:
    """Price used when an item has none: 50 times the code of the title's first character."""
    return (F.lit(50) * F.ascii(col_(title))).cast("bigint")


def json_key_field(key: str | Column, field: str, dtype: str = "string") -> Column:
    """A field of a record key written as JSON text, such as ``{"id": 12}``."""
    return F.get_json_object(col_(key), f"$.{field}").cast(dtype)


def cart_total(prices: str | Column) -> Column:
    """Sum of an array of prices as bigint; 0 for an empty array."""
    return F.aggregate(col_(prices), F.lit(0).cast("bigint"), lambda acc, x: acc + x.cast("bigint"))


def to_json_keep_nulls(*cols: Column | str) -> Column:
    """A JSON object of the given columns, nulls written as JSON null."""
    return F.to_json(F.struct(*[col_(c) for c in cols]), {"ignoreNullFields": "false"})
