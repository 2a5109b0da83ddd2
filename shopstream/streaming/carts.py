"""Visitors' carts kept live, with events applied in the order of their times and not of their arrival.

Events wait in state until the watermark says that no earlier one is to come. Then they are applied in log order: a
cart event adds its book, a checkout turns a cart that isn't empty into a purchase.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from shopstream.operators.reduce import ship_by_value

EVENT = "time long, partition int, position long, event string, book_id string, price long, msg_key string"
CHECKOUT = "order_key string, order_partition int, order_offset long, customer_email string, order_time long, book_ids array<string>, total_amount long"


class Carts(StatefulProcessor):
    """One visitor's open cart and the events that wait. Times are in microseconds."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.waiting = handle.getListState("waiting", EVENT)
        self.cart = handle.getListState("cart", "book_id string, price long")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        new = [tuple(row)[1:] for row in rows]
        yield from self._apply(key, [*self.waiting.get(), *new], timerValues.getCurrentWatermarkInMs())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        yield from self._apply(key, list(self.waiting.get()), timerValues.getCurrentWatermarkInMs())

    def _apply(self, key, events: list[tuple], complete_ms: int) -> Iterator[Row]:
        """Apply the events up to the watermark, those that came too late for it at once, and let the others wait."""
        later = [event for event in events if event[0] > complete_ms * 1000]
        if later:
            self.waiting.put(later)
            self.handle.registerTimer(-(-min(later)[0] // 1000))
        else:
            self.waiting.clear()
        if len(later) == len(events):
            return
        cart = list(self.cart.get())
        for time, partition, position, event, book_id, price, msg_key in sorted((event for event in events if event[0] <= complete_ms * 1000), key=lambda event: event[:3]):
            if event == "cart":
                cart.append((book_id, price))
            elif cart:
                yield Row(order_key=msg_key, order_partition=partition, order_offset=position, customer_email=key[0], order_time=time,
                          book_ids=[book for book, _ in cart], total_amount=sum(price for _, price in cart))
                cart = []
        if cart:
            self.cart.put(cart)
        else:
            self.cart.clear()

    def close(self) -> None:
        pass


def checkout_stream(events: DataFrame, lateness: str) -> DataFrame:
    """Purchases from a stream of cart and order events, each once the events before it are complete.

    Events of up to ``lateness`` are put in order; later ones are applied when they come. Rows without an e-mail only
    move the watermark.
    """
    ship_by_value(Carts)
    timed = events.withWatermark("rowtime", lateness).select(
        "customer_email", F.unix_micros("rowtime").alias("time"), F.col("msg_partition").alias("partition"), F.col("msg_offset").alias("position"),
        "event", "book_id", F.col("price").cast("long").alias("price"), "msg_key")
    found = timed.groupBy("customer_email").transformWithState(Carts(), CHECKOUT, "Append", "EventTime")
    return found.select(*[F.timestamp_micros("order_time").alias(c) if c == "order_time" else c for c in found.columns], F.lit(None).cast("string").alias("packet"))
