"""Live sliding-window KPIs from the message log, as tables and on the console.

One decoded stream feeds three named queries (overall, by country, by
category).  Each query keeps its own checkpoint, so a restart resumes from
its saved offsets and state: nothing is skipped or counted twice.

Complete output (the default) re-emits every window and never drops late
events, so its state grows with the time covered; append and update
output let the 20 s watermark drop late events and evict closed windows.
"""

from __future__ import annotations

import threading
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.operators import events as ev
from tillroll.sources.messages import read_message_stream
from tillroll.streaming.sinks import read_stream_table, start_table_stream, state_partitions, wait_for_queries

KPI_KEYS = {
    "window_kpis": ["window_start"],
    "window_sales_by_country": ["window_start", "country"],
    "window_sales_by_category": ["window_start", "category"],
}

# Rows of each table that the console shows at a trigger; the tables themselves are whole.
SHOWN_ROWS = {"window_kpis": 5, "window_sales_by_country": 10, "window_sales_by_category": 10}
STATE_PARTITIONS = 16  # the state has rows for the time covered, not for each message
CONSOLE = threading.Lock()  # the queries run side by side; their tables are shown one after another


def windows_in_order(name: str) -> Callable[[DataFrame], DataFrame]:
    """Turns the panes of the KPI table ``name`` into its windows; countries and categories get their place by revenue in each."""
    keys = KPI_KEYS[name][1:]
    by_revenue = Window.partitionBy("window_start").orderBy(F.col("revenue").desc_nulls_last(), *(F.col(k).asc_nulls_last() for k in keys))

    def arrange(panes: DataFrame) -> DataFrame:
        windows = ev.panes_to_windows(panes, *keys)
        if not keys:
            return ev.kpi_columns(windows)
        return ev.sales_columns(windows, *keys).withColumn("place", F.row_number().over(by_revenue))

    return arrange


def on_console(name: str) -> Callable[[DataFrame], None]:
    """Shows the first rows of the KPI table ``name`` by window and place, values untruncated."""
    def show(table: DataFrame) -> None:
        with CONSOLE:
            print(f"== {name}")
            table.orderBy("window_start", *(["place"] if "place" in table.columns else [])).show(SHOWN_ROWS[name], truncate=False)

    return show


def kpi_frames(events: DataFrame, watermark: str = ev.WATERMARK) -> dict[str, DataFrame]:
    """The three KPI tables over decoded events, with the event-time watermark, for append and update output."""
    timed = events.withWatermark("event_ts", watermark)
    return {
        "window_kpis": ev.window_kpis(timed),
        "window_sales_by_country": ev.window_sales_by(timed, "country"),
        "window_sales_by_category": ev.window_sales_by(timed, "category"),
    }


def start_live_kpis(
    spark: SparkSession,
    source: str,
    out_root: str,
    checkpoint_root: str,
    mode: str = "complete",
    trigger: dict | None = None,
    names: tuple[str, ...] = tuple(KPI_KEYS),
    source_format: str = "parquet",
    max_files_per_trigger: int | None = None,
    console: bool = False,
    **source_options: str,
) -> list[StreamingQuery]:
    """Start the KPI queries over the message log at ``source``.

    Complete mode keeps sums per pane as its state and makes windows of them at
    each trigger, so an event changes one row, not one for each window it is
    in.  With ``console`` each trigger then shows the first rows of every table.
    """
    messages = read_message_stream(spark, source, source_format, max_files_per_trigger, **source_options)
    events, complete = ev.decode_messages(messages), mode == "complete"
    frames = {n: ev.pane_sums(events, *KPI_KEYS[n][1:]) for n in names} if complete else kpi_frames(events)
    spark.streams.resetTerminated()
    with state_partitions(spark, STATE_PARTITIONS):
        return [start_table_stream(frames[n], n, f"{out_root}/{n}", f"{checkpoint_root}/{n}", mode, trigger,
                                   windows_in_order(n) if complete else None, on_console(n) if console else None)
                for n in names]


def run_live_kpis(spark: SparkSession, source: str, out_root: str, checkpoint_root: str,
                  mode: str = "complete", trigger: dict | None = None, **kwargs) -> dict[str, DataFrame]:
    """Run the KPI queries until any stops; returns each published table."""
    queries = start_live_kpis(spark, source, out_root, checkpoint_root, mode, trigger, **kwargs)
    wait_for_queries(spark, queries, bounded="availableNow" in (trigger or {}))
    names = kwargs.get("names", tuple(KPI_KEYS))
    return {n: read_stream_table(spark, f"{out_root}/{n}", mode, KPI_KEYS[n]) for n in names}
