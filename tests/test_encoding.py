"""Encoding sale events: exact format, and decode(encode(x)) == x."""

from __future__ import annotations

import datetime as dt
import json
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from tests.rows import assert_same_rows, spark_rows
from tillroll.operators import events as ev
from tillroll.plans import messages as msg


def test_roundtrip_returns_the_same_events(spark, sf001):
    decoded = msg.decode_messages(spark, sf001).filter(F.col("event_ts").isNotNull())
    expected = decoded.select("msg_partition", "msg_offset", "transaction_id", "customer_id", "country", "branch",
                              "product", "category", "units", "unit_price", "line_total", "channel",
                              "payment_method", "event_ts")
    assert_same_rows(spark_rows(msg.message_roundtrip(spark, sf001)), spark_rows(expected))


def test_roundtrip_on_odd_rows(spark, odd):
    decoded = msg.decode_messages(spark, odd).filter(F.col("event_ts").isNotNull())
    back = msg.message_roundtrip(spark, odd)
    assert back.count() == decoded.count()
    assert back.exceptAll(decoded.select(*back.columns)).count() == 0


def test_encoded_text_format(spark):
    # Made-up event with accents, a quote, a control character and a NULL field.
    row = [(0, 5, 7, "ignored", 1, ' Panamá"\t', "PA-1", "Café", None, -2, Decimal("3.10"), Decimal("-6.20"),
            "Caja", "Contado", dt.datetime(2024, 1, 1), dt.datetime(2024, 11, 4, 10, 15, 2, 5))]
    schema = ("msg_partition int, msg_offset bigint, transaction_id bigint, timestamp string, customer_id bigint, "
              "country string, branch string, product string, category string, units int, "
              "unit_price decimal(18,2), line_total decimal(18,2), channel string, payment_method string, "
              "ingest_ts timestamp, event_ts timestamp")
    value = ev.encode_events(spark.createDataFrame(row, schema)).first()["value"]
    assert value == ('{"transaction_id":7,"timestamp":"2024-11-04T10:15:02.000005Z","customer_id":1,'
                     '"country":" Panamá\\"\\t","branch":"PA-1","product":"Café","category":null,"units":-2,'
                     '"unit_price":3.10,"line_total":-6.20,"channel":"Caja","payment_method":"Contado"}')
    assert list(json.loads(value)) == ["transaction_id", "timestamp", "customer_id", "country", "branch", "product",
                                       "category", "units", "unit_price", "line_total", "channel", "payment_method"]


def test_publish_equals_encoded_multiset(spark, sf0001):
    sink = tempfile.mkdtemp(prefix="tillroll-sink-")
    published = msg.publish_sale_events(spark, sf0001, sink=sink + "/topic")
    encoded = msg.encode_sale_events(spark, sf0001).select("value")
    assert published.exceptAll(encoded).count() == 0 and encoded.exceptAll(published).count() == 0
    keys = spark.read.parquet(sink + "/topic").filter(F.col("key").isNotNull()).count()
    assert keys == 0
