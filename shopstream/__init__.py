"""shopstream: online-bookshop event analytics on Spark.

The package turns the landed topics of an online bookshop (change feeds of the
catalogue and customer tables, page interactions, purchases, payments and parcel
statuses) into current-state tables, enriched streams, windowed metrics, running
totals and search documents. Every job is a function from DataFrames to
DataFrames, so the same code serves batch replays and Structured Streaming.

Subpackages:

* ``sources``   -- reading topic tables, JSON exports, Avro, JDBC; writing topics,
                   tables and search documents.
* ``functions`` -- column-level helpers (names, prices, time text, JSON keys).
* ``operators`` -- reusable relational operators: latest row per key, change
                   capture transforms, as-of and interval joins, tumbling windows,
                   keyed prefix sums, keyed reduce and fold.
* ``plans``     -- the named shop jobs, each a function of (spark, data folder).
* ``streaming`` -- the continuous forms of those jobs.
"""

__all__ = ["session", "schemas"]
