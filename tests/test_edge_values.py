"""Values that once stopped a job or changed a result, made up for these tests."""

from tillroll.functions.money import line_total
from tillroll.functions.parsing import parse_event_time, parse_price_text, parse_units_text
from tillroll.operators.events import decode_messages, quarantine, window_approx_customers
from tillroll.operators.quality import column_profile
from tillroll.schemas import RAW_LINE_SCHEMA
from tillroll.sources.messages import MESSAGE_SCHEMA, read_message_stream
from tillroll.streaming.sinks import wait_for_queries


def test_line_totals_round_once_and_never_fail(spark):
    rows = spark.createDataFrame([("1", "1.00499999999999"), ("1", "100000000000000000"), ("5\n", "1"), ("2", "14.05")],
                                 "units string, price string")
    total = line_total(parse_units_text(rows.units), parse_price_text(rows.price)).cast("string")
    assert [r[0] for r in rows.select(total).collect()] == ["1.00", None, None, "28.10"]


def test_stream_reads_one_file_and_a_folder_alike(spark, sf0001, tmp_path):
    messages = spark.read.schema(MESSAGE_SCHEMA).parquet(f"{sf0001}/pos_messages.parquet")
    folder = str(tmp_path / "log.parquet")
    messages.repartition(3).write.parquet(folder)
    counts = []
    for i, source in enumerate((f"{sf0001}/pos_messages.parquet", folder)):
        out = str(tmp_path / f"out{i}")
        (read_message_stream(spark, source).writeStream.format("parquet").option("checkpointLocation", f"{out}-state")
         .trigger(availableNow=True).start(out).awaitTermination())
        counts.append(spark.read.parquet(out).count())
    assert counts == [messages.count()] * 2


def test_waiting_ends_when_one_live_query_stops(spark):
    ticks = spark.readStream.format("rate").load()
    spark.streams.resetTerminated()
    queries = [ticks.writeStream.format("noop").queryName(f"ticks{i}").start() for i in range(3)]
    queries[1].stop()
    wait_for_queries(spark, queries)
    assert not any(q.isActive for q in queries)


SALE = '"timestamp":"2025-01-01T10:00:00Z","units":2'
PAYLOADS = {  # text: (fits the KPIs, units, unit_price)
    f'{{{SALE},"unit_price":14.05}}': (True, 2, "14.05"),
    f' {{{SALE},"unit_price":"14.05"}} ': (True, 2, None),
    f'{{{SALE},"unit\\u005fprice":"14.05"}}': (True, 2, None),
    f'{{{SALE},"units":3,"other":[1,{{"a":"}}"}}]}}': (True, 3, None),
    f'{{{SALE.removesuffix(',"units":2')},"units":"2","unit_price":1.005}}': (True, None, "1.01"),
    f'{{{SALE}}} and more': (False, None, None),
    f'{{{SALE}}} {{{SALE}}}': (False, None, None),
    f'{{{SALE}}},{{{SALE}}}': (False, None, None),
    f'{{{SALE}}}] [': (False, None, None),
    f'{{{SALE}}},{{"text_hash":1}}] [': (False, None, None),
    f'{{{SALE}'.replace('"', "'") + "}": (False, None, None),
    f'{{{SALE}': (False, None, None),
    f'[{{{SALE}}}]': (False, None, None),
    '"text"': (False, None, None),
    "null": (False, None, None),
    "": (False, None, None),
}


def test_each_message_feeds_the_kpis_or_is_set_aside(spark):
    rows = [(0, i, None, bytearray(text.encode())) for i, text in enumerate(PAYLOADS)]
    log = spark.createDataFrame([*rows, (0, len(rows), None, None)], MESSAGE_SCHEMA)
    decoded = {r.msg_offset: r for r in decode_messages(log).collect()}
    aside = {r.msg_offset: r.reason for r in quarantine(log).collect()}
    for i, (text, (fits, units, price)) in enumerate(PAYLOADS.items()):
        row = decoded[i]
        found = (row.event_ts is not None, row.units, row.unit_price and str(row.unit_price))
        assert (text, *found) == (text, fits, units, price)
        assert aside.get(i) == (None if fits else "not_json" if text else "empty"), text
    assert decoded[len(rows)].event_ts is None and aside[len(rows)] == "null"


def test_event_times_follow_the_pattern(spark):
    texts = {"2024-11-04T10:15:02Z": 0, "2024-11-04 10:15:02": 0, "2024-11-04T10:15:02.5+01:00": -3600, "2024-11-04T10:15:02.123456": 0,
             "2024-11-04T10:15:02z": None, "+12024-11-04T10:15:02Z": None, "12024-11-04T10:15:02Z": None, "2024-11-04T10:15:02Z ": None,
             "2024-13-04T10:15:02Z": None, "2024-11-04T10:15:02.1234567Z": None, "2024-11-04T10:15Z": None, "": None, None: None}
    frame = spark.createDataFrame([(t,) for t in texts], "t string")
    times = [r[0] for r in frame.select(parse_event_time(frame.t).cast("long")).collect()]
    assert times == [None if shift is None else 1730715302 + shift for shift in texts.values()]


def test_profile_of_no_lines_has_every_column(spark):
    rows = column_profile(spark.createDataFrame([], RAW_LINE_SCHEMA)).collect()
    assert [tuple(r) for r in rows] == [(c, 0, 0, 0, 0, None) for c in RAW_LINE_SCHEMA.fieldNames()]


def test_approximate_customers_per_window(spark, sf001):
    events = decode_messages(spark.read.parquet(f"{sf001}/pos_messages.parquet")).where("event_ts IS NOT NULL").persist()
    exact = {r[0]: (r[1], r[2]) for r in events.selectExpr("window(event_ts, '30 seconds', '10 seconds').start AS w", "customer_id")
             .groupBy("w").agg({"*": "count", "customer_id": "count"}).collect()}
    distinct = {r[0]: r[1] for r in events.selectExpr("window(event_ts, '30 seconds', '10 seconds').start AS w", "customer_id")
                .distinct().where("customer_id IS NOT NULL").groupBy("w").count().collect()}
    rows = window_approx_customers(events).collect()
    events.unpersist()
    errors = [abs(r.approx_customers - distinct.get(r.window_start, 0)) / max(1, distinct.get(r.window_start, 0)) for r in rows]
    assert len(rows) == len(exact) and all(r.exact_events in exact[r.window_start] for r in rows)
    assert max(errors) <= 0.15 and sorted(errors)[int(len(errors) * 0.95)] <= 0.05
