"""Hand-worked cases: frame edges, same-second ticks, NULL prices, gaps, labels.

All rows are built here; symbols, prices and times are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import math

import pytest

from tickdeck.functions.labels import rsi_zone, signal, trend
from tickdeck.functions.numeric import clamp_rsi
from tickdeck.operators.bars import bar_averages, bar_emas
from tickdeck.operators.clean import clean_ticks
from tickdeck.operators.indicators import tick_indicators
from tickdeck.operators.polling import explode_samples, poll_reactions, sampled_ticks
from tickdeck.plans.dashboard import extent, keep_recent, scale

T0 = dt.datetime(2025, 6, 2, 0, 0, 0)
TICK_SCHEMA = ("seq long, symbol string, bid double, bid_qty double, ask double, ask_qty double, last double, "
               "volume double, vwap double, low double, high double, change double, change_pct double, "
               "timestamp timestamp, received_at timestamp, batch_id long")


def tick(seq, symbol, offset, last, received_delay=0.1, batch=0):
    ts = None if offset is None else T0 + dt.timedelta(seconds=offset)
    received = T0 + dt.timedelta(seconds=(offset or 0) + received_delay)
    return (seq, symbol, None, None, None, None, last, None, None, None, None, None, None, ts, received, batch)


# Indicator series of one symbol: seq, offset (s), last, then the expected
# delta_last, ma30s, ma1m, ma3m, avg_gain_1m, avg_loss_1m, rsi1m.
SERIES = [
    (1, 0.0, 100.0, None, 100, 100, 100, 0, 0, 100),
    (2, 10.2, 102.0, 2, 101, 101, 101, 0.6667, 0.3333, 66.6667),
    (3, 10.8, 101.0, -1, 101, 101, 101, 0.6667, 0.3333, 66.6667),
    (4, 30.9, 105.0, 4, 102, 102, 102, 1.5, 0.25, 85.7143),
    (5, 31.0, 103.0, -2, 102.75, 102.2, 102.2, 1.2, 0.6, 66.6667),
    (6, 61.0, None, None, 103, 102.75, 102.2, 1.2, 0.6, 66.6667),
    (7, 70.0, 104.0, None, 104, 103, 102.5, 1, 0.5, 66.6667),
    (8, 121.0, 100.0, -4, 100, 102, 102.5, 0, 1.3333, 0),
    (9, 400.0, 106.0, 6, 106, 106, 106, 6, 0, 100),
    (10, 500.0, 99.0, -7, 99, 99, 102.5, 0, 7, 0),
]
COLUMNS = ["delta_last", "ma30s", "ma1m", "ma3m", "avg_gain_1m", "avg_loss_1m", "rsi1m"]


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, abs_tol=1e-4)


@pytest.mark.parametrize("bucket_seconds", [120, 150, 3600])
def test_indicator_series(spark, bucket_seconds):
    rows = [tick(seq, "AAA/USD", off, last) for seq, off, last, *_ in SERIES]
    rows += [
        tick(4, "AAA/USD", 30.9, 105.0, received_delay=9.0, batch=3),  # a redelivery: ignored
        tick(90, None, 12.0, 500.0),                                     # no symbol: dropped
        tick(91, "AAA/USD", None, 500.0),                                # no time: dropped
        tick(92, "aaa/usd", 11.0, 1.0),                                  # another symbol entirely
        tick(93, "AAA/USD ", 11.0, float("nan")),                        # padded symbol, NaN price
    ]
    ticks = spark.createDataFrame(rows, TICK_SCHEMA)
    got = {r["seq"]: r for r in tick_indicators(clean_ticks(ticks), bucket_seconds=bucket_seconds).collect()}
    assert set(got) == {1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 92, 93}
    for seq, _off, _last, *expected in SERIES:
        for col, want in zip(COLUMNS, expected):
            assert _close(got[seq][col], want), (seq, col, got[seq][col], want)
    assert got[92]["rsi1m"] == 100.0 and got[92]["ma30s"] == 1.0
    assert got[93]["last"] is None and got[93]["ma30s"] is None


def test_rsi_zone_and_gauge(spark):
    df = spark.createDataFrame([(v,) for v in [70.0, 30.0, 69.99, 30.01, None, float("nan"), float("inf"),
                                                 -5.0, 120.0, 42.5]], "r double")
    out = df.select(rsi_zone("r").alias("z"), clamp_rsi("r").alias("g")).collect()
    assert [r["z"] for r in out] == ["OVERBOUGHT", "OVERSOLD", "NEUTRAL", "NEUTRAL", "NO DATA", "NO DATA",
                                     "NO DATA", "OVERSOLD", "OVERBOUGHT", "NEUTRAL"]
    assert [r["g"] for r in out] == [70.0, 30.0, 69.99, 30.01, 0.0, 0.0, 0.0, 0.0, 100.0, 42.5]


def test_trend_and_signal(spark):
    rows = [(103.0, 102.0, 101.0, 102.0, 101.0, 34.99), (100.0, 101.0, 102.0, 101.0, 102.0, 65.01),
            (102.0, 102.0, 101.0, 102.0, 101.0, 35.0), (103.0, 102.0, 101.0, 102.0, 101.0, 35.0),
            (100.0, 101.0, 102.0, 101.0, 102.0, 65.0), (None, 1.0, 1.0, 1.0, 1.0, 50.0)]
    df = spark.createDataFrame(rows, "l double, m5 double, m10 double, e5 double, e10 double, r double")
    out = df.select(trend("l", "m5", "m10", "e5", "e10").alias("t"), signal("l", "m5", "e5", "r").alias("s")).collect()
    assert [r["t"]["trend"] for r in out] == ["BULLISH STACK", "BEARISH STACK", "MIXED", "BULLISH STACK",
                                              "BEARISH STACK", "--"]
    assert [r["t"]["up"] for r in out] == [True, False, None, True, False, None]
    assert [r["s"]["signal"] for r in out] == ["BUY BIAS", "SELL BIAS", "HOLD", "HOLD", "HOLD", "--"]
    assert [r["s"]["dir"] for r in out] == ["up", "down", None, None, None, None]


def test_poll_reactions(spark):
    rows = [tick(i + 1, "AAA/USD", 2.0 * i, p) for i, p in enumerate([100.0, None, 100.0, 99.0])]
    samples = poll_reactions(explode_samples(sampled_ticks(clean_ticks(spark.createDataFrame(rows, TICK_SCHEMA)))))
    out = samples.orderBy("poll_time").collect()
    assert [r["delta"] for r in out] == [None, None, 0.0, -1.0]
    assert [r["is_up"] for r in out] == [True, None, True, False]
    assert [r["updates"] for r in out] == [1, 1, 2, 3]
    assert [r["health"] for r in out] == ["LIVE", "INVALID PAYLOAD", "LIVE", "LIVE"]


def test_poll_grid_repeats_and_skips(spark):
    # Ticks at 0.5 s and 5.1 s: the first is read at 2 s and 4 s, the second nowhere
    # (it is the last tick and 5.1 s is not a grid point).
    rows = [tick(1, "AAA/USD", 0.5, 10.0), tick(2, "AAA/USD", 5.1, 11.0), tick(3, "AAA/USD", 1.0, None)]
    out = explode_samples(sampled_ticks(clean_ticks(spark.createDataFrame(rows, TICK_SCHEMA)))).orderBy("poll_time")
    got = [(r["seq"], r["poll_time"]) for r in out.collect()]
    assert got == [(3, T0 + dt.timedelta(seconds=2)), (3, T0 + dt.timedelta(seconds=4))]


def test_bar_means_and_ema(spark):
    bars = spark.createDataFrame([("A", T0 + dt.timedelta(minutes=i), x) for i, x in enumerate([100.0, 103.0, 97.0])],
                                 "symbol string, bar_start timestamp, last double")
    out = bar_emas(bar_averages(bars)).orderBy("bar_start").collect()
    assert [round(r["ma5"], 4) for r in out] == [100.0, 101.5, 100.0]
    assert [round(r["ema5"], 4) for r in out] == [100.0, 101.0, 99.6667]


def test_history_keeps_newest_and_scales(spark):
    rows = [("A", T0 + dt.timedelta(minutes=i), float(i), None, None, None) for i in range(121)]
    rows += [("C", T0 + dt.timedelta(minutes=i), 5.0, 5.0, 5.0, 5.0) for i in range(3)]
    snaps = spark.createDataFrame(rows, "symbol string, timestamp timestamp, last double, ma5 double, "
                                        "ma10 double, ma30 double")
    kept = keep_recent(snaps)
    a = kept.where("symbol = 'A'").orderBy("idx").collect()
    assert len(a) == 120 and a[0]["last"] == 1.0 and a[0]["idx"] == 0 and a[-1]["idx"] == 119
    scaled = {(r["symbol"], r["idx"]): r for r in scale(kept, extent(kept)).collect()}
    assert scaled[("A", 0)]["last_scaled"] == 0.0 and scaled[("A", 119)]["last_scaled"] == 1.0
    assert scaled[("A", 0)]["ma5_scaled"] is None
    assert all(scaled[("C", i)]["last_scaled"] == 0.0 for i in range(3))


def _brute_bars(pdf):
    out = []
    for _, g in pdf.sort_values("bar_start").groupby("symbol"):
        closes = list(g["last"])
        emas = {n: [] for n in (5, 10, 30)}
        for n in emas:
            e = None
            for x in closes:
                e = x if e is None else e + (2.0 / (n + 1.0)) * (x - e)
                emas[n].append(e)
        for i, (ts, x) in enumerate(zip(g["bar_start"], closes)):
            out.append({"symbol": g["symbol"].iloc[0], "bar_start": ts,
                        **{f"ma{n}": sum(closes[max(0, i - n + 1): i + 1]) / len(closes[max(0, i - n + 1): i + 1])
                           for n in (5, 10, 30)},
                        **{f"ema{n}": emas[n][i] for n in (5, 10, 30)},
                        "prev": closes[i - 1] if i else None, "count": i + 1})
    return out


@pytest.mark.parametrize("segment_seconds", [300, 3600, 86_400])
def test_day_segmented_bar_windows_match_whole_history(spark, segment_seconds):
    import random

    from tickdeck.operators.bars import with_previous_and_count

    rng = random.Random(3)
    rows = []
    for symbol, n in (("AAA/USD", 400), ("BBB/EUR", 60), ("CCC/GBP", 1)):
        minute = 0
        for _ in range(n):
            minute += rng.choice([1, 1, 1, 2, 7, 45, 300])  # dense runs and long gaps
            rows.append((symbol, T0 + dt.timedelta(minutes=minute), round(100 + rng.gauss(0, 2), 3)))
    bars = spark.createDataFrame(rows, "symbol string, bar_start timestamp, last double")
    got = bar_emas(bar_averages(bars, segment_seconds=segment_seconds), segment_seconds=segment_seconds)
    got = with_previous_and_count(got, segment_seconds=segment_seconds)
    got = {(r["symbol"], r["bar_start"]): r for r in got.collect()}
    expected = _brute_bars(spark.createDataFrame(rows, "symbol string, bar_start timestamp, last double").toPandas())
    assert len(got) == len(expected)
    for e in expected:
        g = got[(e["symbol"], e["bar_start"].to_pydatetime())]
        for c in ["ma5", "ma10", "ma30", "ema5", "ema10", "ema30"]:
            assert math.isclose(g[c], e[c], rel_tol=1e-12), (c, g[c], e[c])
        assert g["_prev"] == e["prev"] and g["_count"] == e["count"]


def test_named_indicator_steps(spark):
    from tickdeck.operators.clean import filter_symbols
    from tickdeck.operators.indicators import average_gain_loss, moving_averages, rsi, select_indicators

    rows = [tick(seq, "AAA/USD", off, last) for seq, off, last, *_ in SERIES] + [tick(77, "ZZZ/USD", 5.0, 1.0)]
    clean = clean_ticks(filter_symbols(spark.createDataFrame(rows, TICK_SCHEMA), ["AAA/USD"]))
    ma = {r["seq"]: r for r in moving_averages(clean).collect()}
    gl = {r["seq"]: r for r in average_gain_loss(clean).collect()}
    rs = {r["seq"]: r for r in rsi(clean).collect()}
    assert set(ma) == set(range(1, 11))
    for seq, _o, _l, _d, ma30, ma1m, ma3m, g, l, r in SERIES:
        assert _close(ma[seq]["ma30s"], ma30) and _close(ma[seq]["ma3m"], ma3m)
        assert _close(gl[seq]["avg_gain_1m"], g) and _close(gl[seq]["avg_loss_1m"], l)
        assert _close(rs[seq]["rsi1m"], r)
    assert select_indicators(tick_indicators(clean)).columns[-4:] == ["ma30s", "ma1m", "ma3m", "rsi1m"]
