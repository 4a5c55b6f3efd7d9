"""Column layouts of the landed lines, the silver table and sale events."""

from __future__ import annotations

from pyspark.sql.types import (
    DecimalType,
    LongType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

# Landed register lines: ids are integers, every other value is raw text.
RAW_LINE_COLUMNS = [
    "transaction_id", "purchase_date", "customer_id", "country", "branch", "product",
    "category", "units", "unit_price", "channel", "payment_method", "source_file",
]

RAW_LINE_SCHEMA = StructType(
    [StructField(c, LongType() if c in ("transaction_id", "customer_id") else StringType())
     for c in RAW_LINE_COLUMNS]
)

# Text dimensions that lose outer spaces; the subset that is also title-cased.
TRIMMED_COLUMNS = ["country", "branch", "product", "category", "channel", "payment_method"]
TITLE_CASED_COLUMNS = ["country", "category"]

# Typed lines (after coercion), in table order.
TYPED_LINE_COLUMNS = RAW_LINE_COLUMNS

# Silver: one clean line per transaction id, in table order.
SILVER_COLUMNS = [
    "transaction_id", "purchase_date", "customer_id", "country", "branch", "product",
    "category", "units", "unit_price", "line_total", "channel", "payment_method",
    "year", "quarter", "month", "source_file",
]

# Valid lines before deduplication, in table order.
VALID_LINE_COLUMNS = [
    "transaction_id", "purchase_date", "customer_id", "country", "branch", "product",
    "category", "units", "unit_price", "line_total", "channel", "payment_method", "source_file",
]

# Fields of one sale event message, in wire order.
EVENT_FIELDS = [
    "transaction_id", "timestamp", "customer_id", "country", "branch", "product",
    "category", "units", "unit_price", "line_total", "channel", "payment_method",
]
EVENT_STRING_FIELDS = ["timestamp", "country", "branch", "product", "category", "channel", "payment_method"]
EVENT_MONEY_FIELDS = ["unit_price", "line_total"]

EVENT_SCHEMA = StructType([
    StructField("transaction_id", LongType()),
    StructField("timestamp", StringType()),
    StructField("customer_id", LongType()),
    StructField("country", StringType()),
    StructField("branch", StringType()),
    StructField("product", StringType()),
    StructField("category", StringType()),
    StructField("units", IntegerType()),
    StructField("unit_price", DecimalType(18, 2)),
    StructField("line_total", DecimalType(18, 2)),
    StructField("channel", StringType()),
    StructField("payment_method", StringType()),
])

# Decoded events: message coordinates, event fields, broker and event time.
DECODED_COLUMNS = ["msg_partition", "msg_offset"] + EVENT_FIELDS + ["ingest_ts", "event_ts"]
