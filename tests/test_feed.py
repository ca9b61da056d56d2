"""The feed decoder against a plain-Python decoder of the same rules."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
import re

import pandas as pd
import pytest

from tickdeck.operators.history import FeedHistory
from tickdeck.plans import feed
from tickdeck.session import new_work_dir

ISO = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?$")
DOUBLES = ["bid", "bid_qty", "ask", "ask_qty", "last", "volume", "vwap", "low", "high", "change", "change_pct"]
FIELDS = ["symbol", *DOUBLES, "timestamp"]


def strict_json(text):
    def pairs(items):
        keys = [k for k, _ in items]
        if len(set(keys)) != len(keys):
            raise ValueError("duplicate key")
        return dict(items)

    def constant(name):
        raise ValueError(name)

    return json.loads(text, object_pairs_hook=pairs, parse_constant=constant)


def decode(element):
    if not isinstance(element, dict):
        return {**{f: None for f in FIELDS}, "corrupt": True}
    out, corrupt = {}, False
    s = element.get("symbol")
    out["symbol"] = s if isinstance(s, str) else None
    corrupt |= s is not None and out["symbol"] is None
    for f in DOUBLES:
        v, r = element.get(f), None
        if isinstance(v, bool):
            r = None
        elif isinstance(v, (int, float)):
            try:
                r = float(v)
            except OverflowError:
                r = math.inf if v > 0 else -math.inf
        elif isinstance(v, str) and v in ("NaN", "Infinity", "-Infinity"):
            r = float(v)
        out[f] = r
        corrupt |= v is not None and r is None
    v, r = element.get("timestamp"), None
    if isinstance(v, str) and ISO.match(v):
        try:
            t = dt.datetime.fromisoformat(v.replace("Z", "+00:00"))
            t = t if t.tzinfo else t.replace(tzinfo=dt.timezone.utc)
            r = t.astimezone(dt.timezone.utc).replace(tzinfo=None)
        except ValueError:
            r = None
    out["timestamp"] = r
    corrupt |= v is not None and r is None
    out["corrupt"] = corrupt
    return out


def python_elements(lines):
    rows, kept = [], []
    for line_id, value in zip(lines.line_id, lines.value):
        try:
            frame = strict_json(value)
        except Exception:
            continue
        if not isinstance(frame, dict) or not isinstance(frame.get("channel"), str) or frame["channel"] != "ticker":
            continue
        kept.append(line_id)
        data = frame.get("data")
        if isinstance(data, list):
            rows += [{"line_id": line_id, "pos": i, **decode(e)} for i, e in enumerate(data)]
    return kept, pd.DataFrame(rows)


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_decoder_matches_plain_python(spark, data_dir, scale):
    tables = os.path.join(data_dir, scale)
    lines = spark.read.parquet(f"{tables}/ticker_frames.parquet").select("line_id", "value").toPandas()
    kept, expected = python_elements(lines)
    assert sorted(r["line_id"] for r in feed.ticker_channel_filter(spark, tables).select("line_id").collect()) == sorted(kept)
    got = feed.tick_parse(spark, tables).toPandas().sort_values(["line_id", "pos"]).reset_index(drop=True)
    expected = expected.sort_values(["line_id", "pos"]).reset_index(drop=True)
    assert len(got) == len(expected)
    got["timestamp"] = got["timestamp"].astype("datetime64[us]")
    expected["timestamp"] = expected["timestamp"].astype("datetime64[us]")
    for c in ["line_id", "pos", *FIELDS, "corrupt"]:
        a, b = got[c], expected[c]
        if c in DOUBLES:
            same = [(x == y) or (pd.isna(x) and pd.isna(y)) for x, y in zip(a, b)]
        else:
            same = list((a == b) | (a.isna() & b.isna()))
        assert all(same), c
    first = feed.frame_first_tick(spark, tables).toPandas()
    by_line = {r.line_id: json.loads(r.tick) for r in first.itertuples()}
    for line_id, value in zip(lines.line_id, lines.value):
        if line_id in by_line:
            assert strict_json(value)["data"][0] == by_line[line_id]
    frames = [(line_id, strict_json(value).get("data")) for line_id, value in zip(lines.line_id, lines.value) if line_id in set(kept)]
    every = [(line_id, pos, e) for line_id, data in frames if isinstance(data, list) for pos, e in enumerate(data)]
    found = [(r["line_id"], r["pos"], json.loads(r["tick"])) for r in feed.frame_all_ticks(spark, tables).collect()]
    assert sorted(found, key=lambda r: r[:2]) == sorted(every, key=lambda r: r[:2])


def test_feed_indicators_equal_plain_python(spark, tmp_path):
    # Made-up ticks (line, symbol, second, price): two in one second, a repeated line, one without a price.
    ticks = [(0, "A", 0, 10.0), (1, "A", 20, 13.0), (2, "A", 20, 11.0), (2, "A", 20, 11.0), (3, "A", 70, None),
             (4, "A", 75, 12.0), (5, "A", 76, 11.5), (6, "B", 75, 5.0)]
    start = dt.datetime(2025, 6, 2, 10)
    lines = [(k, start, "c", json.dumps({"channel": "ticker", "data": [
        {"symbol": s, "last": price, "timestamp": (start + dt.timedelta(seconds=at)).isoformat() + "Z"}]})) for k, s, at, price in ticks]
    spark.createDataFrame(lines, "line_id long, received_at timestamp, conn_id string, value string").write.parquet(
        str(tmp_path / "ticker_frames.parquet"))
    got = feed.feed_indicators(spark, str(tmp_path)).collect()
    assert sorted(r["line_id"] for r in got) == [t[0] for t in ticks]

    moves, before = [], {}
    for _, symbol, at, price in ticks:
        last = before.get(symbol)
        moves.append((symbol, at, 0.0 if price is None or last is None else price - last))
        before[symbol] = price

    def mean(rows, symbol, at, seconds):
        own = [v for s, t, v in rows if s == symbol and at - seconds <= t <= at and v is not None]
        return sum(own) / len(own) if own else None

    prices = [t[1:] for t in ticks]
    for row in got:
        _, symbol, at, _ = next(t for t in ticks if t[0] == row["line_id"])
        for name, seconds in (("ma30s", 30), ("ma1m", 60), ("ma3m", 120)):
            assert row[name] == pytest.approx(mean(prices, symbol, at, seconds)), (row, name)
        gain = mean([(s, t, max(v, 0)) for s, t, v in moves], symbol, at, 60)
        loss = mean([(s, t, max(-v, 0)) for s, t, v in moves], symbol, at, 60)
        assert row["rsi1m"] == pytest.approx(100 - 100 / (1 + gain / loss) if loss else 100)


def test_lines_with_more_than_one_object_are_no_frames(spark, tmp_path):
    # Made-up lines: a whole frame with white space around it, then frames that other text follows.
    tick = '{"symbol": "A", "last": 1, "timestamp": "2025-06-02T10:00:00%s"}'
    frame = '{"channel": "ticker", "data": [' + tick % "Z" + "]}"
    values = [f" \t{frame}\n", frame + "]", frame + "] more", frame + ",1", frame + frame, frame[:-1], "", "[" + frame + "]",
              '{"channel": "ticker", "data": [' + tick % "\\n" + "]}"]
    lines = [(k, dt.datetime(2025, 6, 2), "c", v) for k, v in enumerate(values)]
    spark.createDataFrame(lines, "line_id long, received_at timestamp, conn_id string, value string").write.parquet(
        str(tmp_path / "ticker_frames.parquet"))
    assert {r["line_id"] for r in feed.ticker_channel_filter(spark, str(tmp_path)).collect()} == {0, 8}
    ticks = {r["line_id"]: r for r in feed.tick_ingest(spark, str(tmp_path)).collect()}
    assert not ticks[0]["corrupt"] and ticks[8]["corrupt"] and ticks[8]["timestamp"] is None
    assert {r["line_id"]: r["outcome"] for r in feed.feed_history_load(spark, str(tmp_path)).collect()} == {
        0: "LIVE", 8: "NO KEY", **dict.fromkeys(range(1, 8), "UNREADABLE")}


def test_loading_lines_again_adds_nothing(spark, data_dir):
    lines = spark.read.parquet(os.path.join(data_dir, "odd", "ticker_frames.parquet"))
    history = FeedHistory(spark, new_work_dir(spark, "test_history"))
    history.load(lines.where("line_id % 3 = 0"))
    for _ in range(2):
        history.load(lines)
        assert history.outcomes().select("line_id").exceptAll(lines.select("line_id")).isEmpty()
        assert history.outcomes().count() == lines.count()
    rejected = history.rejected().select("line_id", "value")
    assert rejected.exceptAll(lines.select("line_id", "value")).isEmpty() and not rejected.isEmpty()
    assert history.ticks().where("event_date <> to_date(timestamp)").isEmpty()


def test_finite_price_coercion_rules(spark):
    # Made-up feed lines exercising every coercion rule.
    values = ['1.5', '"2.5"', '" 3 "', '"1e2"', '"NaN"', '"Infinity"', 'null', 'true', '{}', '[]', '""', '"abc"',
              '1e999', '0', '-4', '"-.5"']
    lines = [(i, dt.datetime(2025, 6, 2), "c", '{"channel":"ticker","data":[{"last":%s}]}' % v)
             for i, v in enumerate(values)]
    lines.append((99, dt.datetime(2025, 6, 2), "c", '{"channel":"ticker","data":[5]}'))
    df = spark.createDataFrame(lines, "line_id long, received_at timestamp, conn_id string, value string")
    from tickdeck.sources.feed import filter_channel, last_price_value, unwrap_frames
    got = dict(unwrap_frames(filter_channel(df), first_only=False)
               .select("line_id", last_price_value().alias("v")).collect())
    assert [got[i] for i in range(len(values))] == [1.5, 2.5, 3.0, 100.0, None, None, None, None, None, None,
                                                      None, None, None, 0.0, -4.0, -0.5]
    assert got[99] is None
