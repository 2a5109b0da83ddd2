"""Column-level helpers shared by the shop's jobs."""

from shopstream.functions.columns import (
    CDC_SOURCE_TEXT, cart_total, epoch_millis, fallback_price, full_name, join_strings,
    json_key_field, price_to_cents,
    to_json_keep_nulls, utc_instant, utc_text,
)

__all__ = [
    "CDC_SOURCE_TEXT", "cart_total", "epoch_millis", "fallback_price", "full_name",
    "join_strings", "json_key_field", "price_to_cents", "to_json_keep_nulls", "utc_instant", "utc_text",
]
