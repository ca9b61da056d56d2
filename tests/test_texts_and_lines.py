"""Amounts against decimal arithmetic, and feed lines that hold more than one JSON value."""

from __future__ import annotations
from tickdeck.operators.lateness import first_on_time_deliveries
from tickdeck.sources.feed import filter_channel


def test_a_line_holds_exactly_one_object(spark):
    frame = '{"channel": "ticker", "data": []}'
    lines = [frame, f" {frame} ", frame + "xyz", frame + frame, frame + ",null", frame + ",1", frame[:-1], "", None]
    kept = filter_channel(spark.createDataFrame([(v,) for v in lines], "value string")).collect()
    assert sorted(r["value"] for r in kept) == sorted(lines[:2])


def test_rows_without_symbol_move_the_watermark(spark):
    rows = spark.sql("""SELECT seq, symbol, 1.0D AS last, timestamp'2025-06-02 00:00:00' + make_interval(0, 0, 0, 0, 0, minute) AS timestamp,
        timestamp'2025-06-02 01:00:00' AS received_at, batch_id
        FROM VALUES (1L, CAST(NULL AS STRING), 10, 1L), (2L, 'A/B', 5, 2L), (3L, 'A/B', 9, 2L) AS t(seq, symbol, minute, batch_id)""")
    assert [r["seq"] for r in first_on_time_deliveries(rows).collect()] == [3]
