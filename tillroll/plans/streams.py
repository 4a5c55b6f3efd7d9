"""Streaming jobs run over a data folder, each to the end of the available
messages (``availableNow``) so that they return a final result.

Production runs call :mod:`tillroll.streaming` with a Kafka source and a
processing-time trigger instead.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.context import fresh_dir
from tillroll.plans.messages import DECODED_CTE, WINDOW_KPIS_SQL, WINDOW_SALES_BY_CATEGORY_SQL, WINDOW_SALES_BY_COUNTRY_SQL
from tillroll.plans.jobs import publish_marts
from tillroll.plans.sales import TEXT_EXPRS
from tillroll.streaming import archive, kpis, medallion

AVAILABLE_NOW = {"availableNow": True}


def _source(data_dir: str) -> str:
    return f"{data_dir.rstrip('/')}/pos_messages.parquet"


def live_kpis(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Three named complete-mode KPI queries over the decoded message stream;
    returns the final overall window KPIs (the other two are published beside it)."""
    root = root or fresh_dir(spark, "live_kpis")
    tables = kpis.run_live_kpis(spark, _source(data_dir), f"{root}/tables", f"{root}/checkpoints",
                                "complete", AVAILABLE_NOW)
    return tables["window_kpis"].orderBy("window_start")


def live_kpi_board(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The three KPI tables shown on the console at each trigger; returns the final country and
    category tables, each row with its place by revenue in its window."""
    root = root or fresh_dir(spark, "live_kpi_board")
    tables = kpis.run_live_kpis(spark, _source(data_dir), f"{root}/tables", f"{root}/checkpoints",
                                "complete", AVAILABLE_NOW, console=True)
    country, category = (
        tables[f"window_sales_by_{kpi}"].select(F.lit(kpi).alias("kpi"), "window_start", "place", F.col(kpi).alias("name"),
                                                "transactions", "revenue") for kpi in ("country", "category"))
    return country.unionByName(category).orderBy("kpi", "window_start", "place")


def event_archive(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Archive every decoded message by event date, run twice to show a restart adds nothing."""
    root = root or fresh_dir(spark, "event_archive")
    for _ in range(2):
        q = archive.start_event_archive(spark, _source(data_dir), f"{root}/archive", f"{root}/checkpoint",
                                        AVAILABLE_NOW)
        archive.run_until_caught_up(spark, q)
    return archive.read_archive(spark, f"{root}/archive")


def dedup_redelivered_events(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Each distinct message once (its earliest delivery), decoded."""
    root = root or fresh_dir(spark, "dedup_events")
    q = archive.start_dedup_stream(spark, _source(data_dir), f"{root}/table", f"{root}/checkpoint", AVAILABLE_NOW)
    archive.run_until_caught_up(spark, q)
    return archive.read_deduplicated(spark, f"{root}/table")


def stream_to_marts(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Carry all messages through bronze, silver and the six marts; returns silver as read back.

    Given the ``root`` of an earlier run, only new messages are read.
    """
    root = root or fresh_dir(spark, "stream_to_marts")
    archive.run_until_caught_up(spark, medallion.start_bronze(spark, _source(data_dir), root, AVAILABLE_NOW))
    spark.streams.resetTerminated()
    publish = functools.partial(publish_marts, gold_root=f"{root}/gold", export_root=f"{root}/export")
    archive.run_until_caught_up(spark, medallion.start_silver(spark, root, publish, AVAILABLE_NOW))
    return medallion.read_streamed_silver(spark, root)


# ---------------------------------------------------------------------------
# DuckDB statements of the final results.
# ---------------------------------------------------------------------------

LIVE_KPIS_SQL = WINDOW_KPIS_SQL

LIVE_KPI_BOARD_SQL = f"""
SELECT kpi, window_start, CAST(row_number() OVER (
         PARTITION BY kpi, window_start ORDER BY revenue DESC NULLS LAST, name NULLS LAST) AS INTEGER) AS place,
       name, transactions, revenue
FROM (SELECT 'country' AS kpi, window_start, country AS name, transactions, revenue FROM ({WINDOW_SALES_BY_COUNTRY_SQL})
      UNION ALL
      SELECT 'category', window_start, category, transactions, revenue FROM ({WINDOW_SALES_BY_CATEGORY_SQL}))
ORDER BY kpi, window_start, place"""

EVENT_ARCHIVE_SQL = "WITH " + DECODED_CTE + """
SELECT msg_partition, msg_offset, transaction_id, customer_id, country, branch, product, category, units,
       unit_price, line_total, channel, payment_method, ingest_ts, event_ts,
       CAST(event_ts AT TIME ZONE 'UTC' AS DATE) AS event_date
FROM decoded"""

DEDUP_REDELIVERED_EVENTS_SQL = "WITH " + DECODED_CTE + """
SELECT msg_partition, msg_offset, transaction_id, customer_id, country, branch, product, category, units,
       unit_price, line_total, channel, payment_method, ingest_ts, event_ts
FROM decoded WHERE payload IS NOT NULL AND octet_length(payload) > 0
QUALIFY row_number() OVER (PARTITION BY payload ORDER BY ingest_ts, msg_partition, msg_offset) = 1"""

STREAM_TO_MARTS_SQL = f"""
WITH delivered AS ({DEDUP_REDELIVERED_EVENTS_SQL}),
dated AS (SELECT *, CAST(event_ts AT TIME ZONE 'UTC' AS DATE) AS purchase_date FROM delivered)
SELECT msg_partition, msg_offset, transaction_id, purchase_date, customer_id,
       {", ".join(f"{TEXT_EXPRS[c]} AS {c}" for c in ("country", "branch", "product", "category"))},
       units, unit_price, TRY_CAST(CAST(units AS DECIMAL(10,0)) * unit_price AS DECIMAL(18,2)) AS line_total,
       {", ".join(f"{TEXT_EXPRS[c]} AS {c}" for c in ("channel", "payment_method"))},
       CAST(year(purchase_date) AS INTEGER) AS year, CAST(quarter(purchase_date) AS INTEGER) AS quarter,
       CAST(month(purchase_date) AS INTEGER) AS month
FROM dated WHERE purchase_date IS NOT NULL AND units > 0 AND unit_price > 0"""
