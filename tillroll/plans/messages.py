"""Reports over the sale-message log (``pos_messages``), run as batch queries.

The same operators run inside the streaming jobs (:mod:`tillroll.streaming`).
``*_SQL`` constants state the results in DuckDB SQL over views named
``pos_messages`` and ``branch_directory``; ``DECODED_CTE`` restates decoding.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.context import fresh_dir
from tillroll.operators import directory, events as ev
from tillroll.operators.sessions import customer_sessions as sessions_of
from tillroll.operators.timeseries import minute_revenue_anomalies
from tillroll.operators.reporting import compare_days
from tillroll.plans.sales import SILVER_CTE, silver
from tillroll.sources.messages import read_published, write_messages
from tillroll.sources.tables import read_input, read_table, write_table
from tillroll.streaming.archive import first_delivery_frame


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "pos_messages")


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.decode_messages(_messages(spark, data_dir))


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message decoded into typed event columns; bad input gives NULLs."""
    return _events(spark, data_dir)


def encode_sale_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events with an event time encoded back into compact JSON message text."""
    return ev.encode_events(_events(spark, data_dir))


def message_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events encoded and decoded again; equal to the input events."""
    return ev.roundtrip(_events(spark, data_dir))


def publish_sale_events(spark: SparkSession, data_dir: str, sink: str | None = None,
                        fmt: str = "parquet", **options: str) -> DataFrame:
    """Publish each event once as an unkeyed JSON message and read the sink back."""
    target = sink or fresh_dir(spark, "published_events")
    write_messages(ev.encode_events(_events(spark, data_dir)), target, fmt, **options)
    return read_published(spark, target, fmt)


def stream_vs_landed_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales and revenue per day and branch as streamed and as landed in files, on the days with streamed sales."""
    events = ev.decode_messages(first_delivery_frame(_messages(spark, data_dir)))
    return compare_days(events, silver(spark, data_dir))


def window_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overall KPIs per 30 s event-time window sliding every 10 s."""
    return ev.window_kpis(_events(spark, data_dir)).orderBy("window_start")


def window_sales_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions and revenue per sliding window and country as sent."""
    return ev.window_sales_by(_events(spark, data_dir), "country")


def window_sales_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions and revenue per sliding window and category as sent."""
    return ev.window_sales_by(_events(spark, data_dir), "category")


def top_category_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best-selling category of each sliding window."""
    return ev.top_per_window(window_sales_by_category(spark, data_dir), "category").orderBy("window_start")


def message_quarantine(spark: SparkSession, data_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Unusable messages with their reason, written to a quarantine table."""
    path = quarantine_path or fresh_dir(spark, "quarantine_messages")
    write_table(ev.quarantine(_messages(spark, data_dir)), path)
    return read_table(spark, path)


def late_event_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per lateness band against the 20 s watermark."""
    return ev.late_event_audit(_events(spark, data_dir))


def duplicate_message_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payloads delivered more than once, with copies and first and last broker time."""
    return ev.duplicate_message_audit(_messages(spark, data_dir))


def line_total_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events whose sent line total differs from units x unit price."""
    return ev.line_total_mismatch(_events(spark, data_dir))


def branch_minute_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, transactions and units per branch in one-minute tumbling windows."""
    return ev.tumbling_sales_by(_events(spark, data_dir), "branch", "1 minute", with_units=True)


def hourly_sales_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions, revenue and distinct customers per channel in one-hour windows."""
    return ev.tumbling_sales_by(_events(spark, data_dir), "channel", "1 hour", with_customers=True)


def customer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shopping sessions per customer: events less than five minutes apart."""
    return sessions_of(_events(spark, data_dir))


def window_revenue_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes whose revenue is more than three standard deviations off the previous hour."""
    return minute_revenue_anomalies(_events(spark, data_dir))


def partition_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition: messages, offset range, gaps and broker time span."""
    return ev.partition_progress(_messages(spark, data_dir))


def window_approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events and approximate distinct customers per sliding window."""
    return ev.window_approx_customers(_events(spark, data_dir)).orderBy("window_start")


def stream_branch_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events with unknown branches or countries that disagree with the directory."""
    return directory.stream_branch_check(ev.decode_messages(_messages(spark, data_dir), objects_only=True),
                                         read_input(spark, data_dir, "branch_directory"))


# ---------------------------------------------------------------------------
# DuckDB statements of the same results.
# ---------------------------------------------------------------------------

_EVENT_TIME_RE = r"'^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.(\d{1,6}))?(Z|[+-]\d{2}:\d{2})?$'"


def _int_field(name: str, sql_type: str) -> str:
    return (f"CASE WHEN json_type(js, '$.{name}') IN ('UBIGINT', 'BIGINT') "
            f"THEN TRY_CAST(json_extract(js, '$.{name}') AS {sql_type}) END AS {name}")


def _money_field(name: str) -> str:
    return (f"CASE WHEN json_type(js, '$.{name}') IN ('UBIGINT', 'BIGINT', 'DOUBLE') "
            f"THEN TRY_CAST(CAST(json_extract(js, '$.{name}') AS VARCHAR) AS DECIMAL(18,2)) END AS {name}")


def _text_field(name: str) -> str:
    return f"CASE WHEN json_type(js, '$.{name}') = 'VARCHAR' THEN json_extract_string(js, '$.{name}') END AS \"{name}\""


_EVENT_TS = rf"""CASE WHEN regexp_matches("timestamp", {_EVENT_TIME_RE}) THEN
  try_strptime(regexp_extract("timestamp", {_EVENT_TIME_RE}, 1) || 'T' || regexp_extract("timestamp", {_EVENT_TIME_RE}, 2)
     || '.' || rpad(regexp_extract("timestamp", {_EVENT_TIME_RE}, 4), 6, '0')
     || CASE WHEN regexp_extract("timestamp", {_EVENT_TIME_RE}, 5) IN ('', 'Z') THEN '+00:00'
             ELSE regexp_extract("timestamp", {_EVENT_TIME_RE}, 5) END,
     '%Y-%m-%dT%H:%M:%S.%f%z') END"""

DECODED_CTE = f"""
raw AS (
  SELECT msg_partition, msg_offset, broker_ts, payload, try(decode(payload)) AS t FROM pos_messages
),
parsed AS (
  SELECT *, CASE WHEN json_valid(t) AND json_type(CAST(t AS JSON)) = 'OBJECT' THEN CAST(t AS JSON) END AS js
  FROM raw
),
fields AS (
  SELECT msg_partition, msg_offset, payload, broker_ts,
    {_int_field("transaction_id", "BIGINT")}, {_text_field("timestamp")}, {_int_field("customer_id", "BIGINT")},
    {_text_field("country")}, {_text_field("branch")}, {_text_field("product")}, {_text_field("category")},
    {_int_field("units", "INTEGER")}, {_money_field("unit_price")}, {_money_field("line_total")},
    {_text_field("channel")}, {_text_field("payment_method")}, js IS NOT NULL AS is_object
  FROM parsed
),
decoded AS (
  SELECT msg_partition, msg_offset, transaction_id, "timestamp", customer_id, country, branch, product,
         category, units, unit_price, line_total, channel, payment_method, broker_ts AS ingest_ts,
         {_EVENT_TS} AS event_ts, payload, is_object
  FROM fields
)"""

DECODE_MESSAGES_SQL = "WITH " + DECODED_CTE + """
SELECT msg_partition, msg_offset, transaction_id, "timestamp", customer_id, country, branch, product,
       category, units, unit_price, line_total, channel, payment_method, ingest_ts, event_ts
FROM decoded"""

STREAM_VS_LANDED_SALES_SQL = "WITH " + SILVER_CTE + "," + DECODED_CTE + """,
delivered AS (
  SELECT CAST(event_ts AT TIME ZONE 'UTC' AS DATE) AS sale_date, branch, line_total FROM decoded
  WHERE payload IS NOT NULL AND octet_length(payload) > 0
  QUALIFY row_number() OVER (PARTITION BY payload ORDER BY ingest_ts, msg_partition, msg_offset) = 1
),
streamed AS (SELECT sale_date, branch, count(*) AS n, coalesce(sum(line_total), 0) AS revenue
             FROM delivered WHERE sale_date IS NOT NULL GROUP BY ALL),
landed AS (SELECT purchase_date AS sale_date, branch, count(*) AS n, coalesce(sum(line_total), 0) AS revenue
           FROM silver WHERE purchase_date IN (SELECT sale_date FROM streamed) GROUP BY ALL)
SELECT coalesce(s.sale_date, l.sale_date) AS sale_date, coalesce(s.branch, l.branch) AS branch,
       coalesce(s.n, 0) AS streamed_sales, CAST(coalesce(s.revenue, 0) AS DOUBLE) AS streamed_revenue,
       coalesce(l.n, 0) AS landed_sales, CAST(coalesce(l.revenue, 0) AS DOUBLE) AS landed_revenue,
       CAST(coalesce(s.revenue, 0) - coalesce(l.revenue, 0) AS DOUBLE) AS revenue_gap
FROM streamed s FULL JOIN landed l ON s.sale_date = l.sale_date AND s.branch IS NOT DISTINCT FROM l.branch"""

_SLIDING_CTE = """,
windowed AS (
  SELECT d.*, make_timestamp((epoch_us(event_ts) // 10000000 - k) * 10000000) AS window_start
  FROM decoded d, range(3) r(k)
  WHERE event_ts IS NOT NULL
)"""

WINDOW_KPIS_SQL = "WITH " + DECODED_CTE + _SLIDING_CTE + """
SELECT window_start, window_start + INTERVAL 30 SECOND AS window_end,
       count(transaction_id) AS transactions, CAST(sum(line_total) AS DOUBLE) AS revenue,
       CASE WHEN count(line_total) = 0 THEN NULL ELSE
         CAST(sign(sum(line_total)) * ((2 * abs(CAST(sum(line_total) * 100 AS HUGEINT)) + count(line_total))
              // (2 * count(line_total))) AS DOUBLE) / 100 END AS avg_ticket,
       CAST(sum(units) AS BIGINT) AS units_sold
FROM windowed GROUP BY window_start ORDER BY window_start"""

WINDOW_SALES_BY_COUNTRY_SQL = "WITH " + DECODED_CTE + _SLIDING_CTE + """
SELECT window_start, country, count(transaction_id) AS transactions, CAST(sum(line_total) AS DOUBLE) AS revenue
FROM windowed GROUP BY window_start, country"""

WINDOW_SALES_BY_CATEGORY_SQL = "WITH " + DECODED_CTE + _SLIDING_CTE + """
SELECT window_start, category, count(transaction_id) AS transactions, CAST(sum(line_total) AS DOUBLE) AS revenue
FROM windowed GROUP BY window_start, category"""

TOP_CATEGORY_PER_WINDOW_SQL = "WITH " + DECODED_CTE + _SLIDING_CTE + """,
g AS (SELECT window_start, category, count(transaction_id) AS transactions, sum(line_total) AS revenue
      FROM windowed GROUP BY window_start, category)
SELECT window_start, category, CAST(revenue AS DOUBLE) AS revenue, transactions FROM g
QUALIFY row_number() OVER (PARTITION BY window_start ORDER BY revenue DESC NULLS LAST, category ASC NULLS LAST) = 1
ORDER BY window_start"""

MESSAGE_QUARANTINE_SQL = "WITH " + DECODED_CTE + """
SELECT msg_partition, msg_offset, ingest_ts AS broker_ts,
       CASE WHEN payload IS NULL THEN 'null' WHEN octet_length(payload) = 0 THEN 'empty'
            WHEN NOT is_object THEN 'not_json' ELSE 'no_event_time' END AS reason,
       try(decode(payload)) AS payload_text
FROM decoded
WHERE payload IS NULL OR octet_length(payload) = 0 OR NOT is_object OR event_ts IS NULL"""

LATE_EVENT_AUDIT_SQL = "WITH " + DECODED_CTE + """,
l AS (SELECT event_ts, (epoch_us(ingest_ts) - epoch_us(event_ts)) / 1000000.0 AS lateness FROM decoded),
b AS (SELECT CASE WHEN event_ts IS NULL THEN 'no_event_time' WHEN lateness < 0 THEN 'ahead'
                  WHEN lateness <= 20 THEN 'on_time' WHEN lateness <= 600 THEN 'late' ELSE 'very_late' END AS band,
             lateness FROM l)
SELECT band, count(*) AS messages, CAST(max(lateness) AS DOUBLE) AS max_lateness_s FROM b GROUP BY band"""

DUPLICATE_MESSAGE_AUDIT_SQL = """
SELECT arg_min(msg_partition, (broker_ts, msg_partition, msg_offset)) AS first_partition,
       arg_min(msg_offset, (broker_ts, msg_partition, msg_offset)) AS first_offset,
       count(*) AS copies, min(broker_ts) AS first_broker_ts, max(broker_ts) AS last_broker_ts
FROM pos_messages WHERE payload IS NOT NULL AND octet_length(payload) > 0
GROUP BY payload HAVING count(*) >= 2"""

LINE_TOTAL_MISMATCH_SQL = "WITH " + DECODED_CTE + """,
e AS (SELECT *, CAST(round(CAST(units AS DECIMAL(10,0)) * unit_price, 2) AS DECIMAL(18,2)) AS expected_total FROM decoded)
SELECT msg_partition, msg_offset, transaction_id, units, unit_price, line_total, expected_total,
       CAST(line_total - expected_total AS DECIMAL(18,2)) AS difference
FROM e WHERE units IS NOT NULL AND unit_price IS NOT NULL AND line_total IS NOT NULL AND line_total <> expected_total"""

BRANCH_MINUTE_REVENUE_SQL = "WITH " + DECODED_CTE + """
SELECT make_timestamp((epoch_us(event_ts) // 60000000) * 60000000) AS window_start, branch,
       count(transaction_id) AS transactions, CAST(sum(line_total) AS DOUBLE) AS revenue,
       CAST(sum(units) AS BIGINT) AS units_sold
FROM decoded WHERE event_ts IS NOT NULL GROUP BY 1, 2"""

HOURLY_SALES_BY_CHANNEL_SQL = "WITH " + DECODED_CTE + """
SELECT make_timestamp((epoch_us(event_ts) // 3600000000) * 3600000000) AS window_start, channel,
       count(transaction_id) AS transactions, CAST(sum(line_total) AS DOUBLE) AS revenue,
       count(DISTINCT customer_id) AS customers
FROM decoded WHERE event_ts IS NOT NULL GROUP BY 1, 2"""

CUSTOMER_SESSIONS_SQL = "WITH " + DECODED_CTE + """,
e AS (SELECT customer_id, epoch_us(event_ts) AS us, line_total FROM decoded
      WHERE customer_id IS NOT NULL AND event_ts IS NOT NULL),
f AS (SELECT *, CASE WHEN lag(us) OVER (PARTITION BY customer_id ORDER BY us) IS NULL
                       OR us - lag(us) OVER (PARTITION BY customer_id ORDER BY us) >= 300000000 THEN 1 ELSE 0 END AS s
      FROM e),
g AS (SELECT *, sum(s) OVER (PARTITION BY customer_id ORDER BY us ROWS UNBOUNDED PRECEDING) AS sid FROM f)
SELECT customer_id, make_timestamp(min(us)) AS session_start, make_timestamp(max(us) + 300000000) AS session_end,
       count(*) AS events, CAST(sum(line_total) AS DOUBLE) AS revenue
FROM g GROUP BY customer_id, sid"""

WINDOW_REVENUE_ANOMALIES_SQL = "WITH " + DECODED_CTE + """,
m AS (SELECT epoch_us(event_ts) // 60000000 AS m, coalesce(sum(line_total), 0) AS rev
      FROM decoded WHERE event_ts IS NOT NULL GROUP BY 1),
spine AS (SELECT range AS m FROM range((SELECT min(m) FROM m), (SELECT max(m) FROM m) + 1)),
series AS (SELECT spine.m, coalesce(m.rev, 0) AS rev FROM spine LEFT JOIN m USING (m)),
w AS (SELECT m, rev,
             count(*) OVER (ORDER BY m ROWS BETWEEN 60 PRECEDING AND 1 PRECEDING) AS n,
             avg(CAST(rev AS DOUBLE)) OVER (ORDER BY m ROWS BETWEEN 60 PRECEDING AND 1 PRECEDING) AS mean,
             stddev_pop(CAST(rev AS DOUBLE)) OVER (ORDER BY m ROWS BETWEEN 60 PRECEDING AND 1 PRECEDING) AS std
      FROM series)
SELECT make_timestamp(m * 60000000) AS minute_start, CAST(rev AS DOUBLE) AS revenue, mean AS baseline_mean,
       std AS baseline_std, (CAST(rev AS DOUBLE) - mean) / std AS z
FROM w WHERE n = 60 AND std > 0 AND abs(CAST(rev AS DOUBLE) - mean) > 3 * std ORDER BY m"""

PARTITION_PROGRESS_SQL = """
SELECT msg_partition, count(*) AS messages, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       max(msg_offset) - min(msg_offset) + 1 - count(*) AS missing_offsets,
       min(broker_ts) AS first_broker_ts, max(broker_ts) AS last_broker_ts
FROM pos_messages GROUP BY msg_partition ORDER BY msg_partition"""

STREAM_BRANCH_CHECK_SQL = "WITH " + DECODED_CTE + """,
e AS (SELECT d.branch, d.country, b.country AS directory_country FROM decoded d
      LEFT JOIN branch_directory b ON d.branch = b.branch WHERE d.is_object)
SELECT branch, country, directory_country, count(*) AS events FROM e
WHERE NOT coalesce(nfc_normalize(country) = nfc_normalize(directory_country), false)
GROUP BY branch, country, directory_country"""
