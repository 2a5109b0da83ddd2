"""Declared schemas of the shop's landed topics and derived records.

Every topic table carries the log envelope ``msg_topic, msg_partition,
msg_offset, msg_key, rowtime`` next to its payload columns. Money is in cents and
``*_ms`` fields are epoch milliseconds.
"""

from pyspark.sql.types import (
    ArrayType, BooleanType, IntegerType, LongType, StringType, StructField,
    StructType, TimestampType,
)

ENVELOPE = ["msg_topic", "msg_partition", "msg_offset", "msg_key", "rowtime"]
POSITION = ["msg_partition", "msg_offset"]
LOG_ORDER = ["rowtime", "msg_partition", "msg_offset"]


def _fields(*pairs):
    return [StructField(name, dtype, True) for name, dtype in pairs]


BOOK_IMAGE = StructType(_fields(
    ("book_id", StringType()), ("title", StringType()), ("authors", StringType()),
    ("categories", StringType()), ("price", IntegerType()),
))

CDC_SOURCE = StructType(_fields(
    ("version", StringType()), ("name", StringType()), ("server_id", LongType()),
    ("ts_sec", LongType()), ("file", StringType()), ("pos", LongType()),
    ("row", IntegerType()), ("snapshot", BooleanType()), ("db", StringType()),
    ("table", StringType()),
))

CATALOGUE_CDC = StructType(_fields(
    ("msg_key", StringType()), ("msg_topic", StringType()), ("msg_partition", IntegerType()),
    ("msg_offset", LongType()), ("rowtime", TimestampType()), ("op", StringType()),
    ("ts_ms", LongType()), ("before", BOOK_IMAGE), ("after", BOOK_IMAGE),
    ("source", CDC_SOURCE),
))

CUSTOMER_COLUMNS = ["first_name", "last_name", "email", "street", "number", "zip",
                    "city", "country", "gender"]

CUSTOMER_CDC = StructType(_fields(
    ("msg_key", StringType()), ("msg_topic", StringType()), ("msg_partition", IntegerType()),
    ("msg_offset", LongType()), ("rowtime", TimestampType()), ("id", LongType()),
    *[(c, StringType()) for c in CUSTOMER_COLUMNS],
    ("messagetopic", StringType()), ("messagesource", StringType()),
))

CUSTOMER_IMAGE = StructType(_fields(*[(c, StringType()) for c in CUSTOMER_COLUMNS]))

JSON_EXPORTS = StructType(_fields(
    ("export_id", LongType()), ("kind", StringType()), ("file_name", StringType()),
    ("exported_at", TimestampType()), ("body", StringType()),
))

INTERACTIONS = StructType(_fields(
    ("msg_key", StringType()), ("msg_topic", StringType()), ("msg_partition", IntegerType()),
    ("msg_offset", LongType()), ("rowtime", TimestampType()), ("customer_email", StringType()),
    ("book_id", StringType()), ("title", StringType()), ("authors", StringType()),
    ("categories", StringType()), ("price", IntegerType()), ("event", StringType()),
))

PURCHASES = StructType(_fields(
    ("purchase_id", StringType()), ("msg_topic", StringType()), ("msg_partition", IntegerType()),
    ("msg_offset", LongType()), ("msg_key", StringType()), ("rowtime", TimestampType()),
    ("customer_id", LongType()), ("book_ids", ArrayType(StringType())),
    ("packet", StringType()), ("total_amount", IntegerType()),
))

PAYMENTS = StructType(_fields(
    ("transaction_id", StringType()), ("msg_topic", StringType()),
    ("msg_partition", IntegerType()), ("msg_offset", LongType()), ("msg_key", StringType()),
    ("rowtime", TimestampType()), ("reference_number", StringType()),
    ("timestamp_ms", LongType()), ("amount", IntegerType()),
))

SHIPMENTS = StructType(_fields(
    ("packet", StringType()), ("msg_topic", StringType()), ("msg_partition", IntegerType()),
    ("msg_offset", LongType()), ("msg_key", StringType()), ("rowtime", TimestampType()),
    ("timestamp_ms", LongType()), ("status", StringType()),
))

PACKET_ASSIGNMENTS = StructType(_fields(
    ("purchase_id", StringType()), ("msg_topic", StringType()), ("msg_partition", IntegerType()),
    ("msg_offset", LongType()), ("msg_key", StringType()), ("rowtime", TimestampType()),
    ("packet", StringType()), ("timestamp_ms", LongType()),
))

TOPIC_SCHEMAS = {
    "catalogue_cdc": CATALOGUE_CDC,
    "customer_cdc": CUSTOMER_CDC,
    "json_exports": JSON_EXPORTS,
    "interactions": INTERACTIONS,
    "purchases": PURCHASES,
    "payments": PAYMENTS,
    "shipments": SHIPMENTS,
    "packet_assignments": PACKET_ASSIGNMENTS,
}

SHOP_BOOK = BOOK_IMAGE
SHOP_CUSTOMERS = StructType(_fields(("id", LongType()), *[(c, StringType()) for c in CUSTOMER_COLUMNS]))
