"""Trading costs, trades by signal, stray prices and the health of followed pairs."""

from __future__ import annotations

import datetime as dt
import math
import os
import random
from statistics import median

import pytest

from tests.compare import assert_same, duckdb_result
from tickdeck.operators.clean import clean_ticks
from tickdeck.operators.spikes import price_spikes
from tickdeck.operators.trades import signal_trades
from tickdeck.plans import market
from tickdeck.plans.reference_sql import SERIES_CTE

CASES = [
    ("hourly_spread", market.hourly_spread, market.HOURLY_SPREAD_SQL, ["symbol", "hour"]),
    ("price_spike_repair", market.price_spike_repair, market.PRICE_SPIKE_REPAIR_SQL, ["seq"]),
    ("subscription_health", market.subscription_health, market.SUBSCRIPTION_HEALTH_SQL, ["symbol"]),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql,keys", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_dir, scale, name, job, sql, keys):
    tables = os.path.join(data_dir, scale)
    if not os.path.isdir(tables):
        pytest.skip(f"no {scale} tables")
    expected = duckdb_result(sql, tables)
    assert len(expected) > 0
    assert_same(job(spark, tables), expected, keys)


def usable(price) -> bool:
    return price is not None and math.isfinite(price) and price > 0


def test_trades_equal_a_plain_loop(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    bars = duckdb_result(f"""WITH {SERIES_CTE} SELECT s.*, c.bid, c.ask FROM series s JOIN clean c ON s.seq = c.seq
                             ORDER BY s.symbol, s."timestamp\"""", tables)

    def below(a, b):
        return b - a > 1e-9 * max(abs(a), abs(b))

    expected, open_trade = {}, {}
    for b in bars.itertuples():
        if any(x is None or not math.isfinite(x) for x in (b.last, b.ma5, b.ema5, b.rsi)):
            continue
        if below(b.ma5, b.last) and below(b.ema5, b.last) and below(b.rsi, 35):
            if b.symbol not in open_trade and usable(b.ask):
                open_trade[b.symbol] = (b.symbol, b.timestamp.tz_convert(None))
                expected[open_trade[b.symbol]] = (b.ask, None, None)
        elif below(b.last, b.ma5) and below(b.last, b.ema5) and below(65, b.rsi):
            if b.symbol in open_trade and usable(b.bid):
                key = open_trade.pop(b.symbol)
                expected[key] = (expected[key][0], b.timestamp.tz_convert(None), b.bid)
    got = {(r["symbol"], r["bought_at"]): (r["buy_price"], r["sold_at"], r["sell_price"]) for r in market.signal_trades(spark, tables).collect()}
    assert got == expected and len(got) > 10


def test_trades_skip_unusable_quotes_and_repeated_signals(spark):
    # Made-up signals: the first has no ask, the third comes while the pair is held, the fifth has a bid of 0.
    acts = [("BUY BIAS", 1.0, None), ("BUY BIAS", 1.0, 2.0), ("BUY BIAS", 1.0, 9.0), ("HOLD", 1.0, 1.0),
            ("SELL BIAS", 0.0, 3.0), ("SELL BIAS", 3.0, 4.0), ("SELL BIAS", 5.0, 6.0), ("BUY BIAS", 7.0, 8.0)]
    start = dt.datetime(2025, 6, 2, 23, 57)
    rows = [("A/B", start + dt.timedelta(minutes=k), *act) for k, act in enumerate(acts)]
    got = signal_trades(spark.createDataFrame(rows, "symbol string, timestamp timestamp, signal string, bid double, ask double"))
    assert [tuple(r) for r in got.orderBy("bought_at").collect()] == [
        ("A/B", rows[1][1], 2.0, rows[5][1], 3.0, 50.0), ("A/B", rows[7][1], 8.0, None, None, None)]


def test_spikes_do_not_depend_on_the_blocks(spark, data_dir):
    clean = clean_ticks(spark.read.parquet(os.path.join(data_dir, "sf0.001", "ticks.parquet")))
    whole = {r[0] for r in price_spikes(clean).collect()}
    assert whole and whole == {r[0] for r in price_spikes(clean, block_prices=23).collect()}


def test_spikes_equal_a_plain_loop(spark):
    """Made-up prices: zeros, a jump that stays and a symbol too short to judge. Medians are not taken anew for every neighbour."""
    rng = random.Random(3)
    prices = {"A/B": [0.0 if k in (0, 9, 30, 59) else (100.0 if k < 40 else 200.0) + rng.random() for k in range(60)], "C/D": [1.0] * 9 + [0.0]}
    rows = [(s, 100 * len(s) + 1000 * n + k, dt.datetime(2025, 6, 2) + dt.timedelta(seconds=k), k, p)
            for n, (s, ps) in enumerate(prices.items()) for k, p in enumerate(ps)]
    expected = set()
    for symbol, seq, _, k, price in rows:
        near = prices[symbol][max(k - 10, 0):k + 11]
        off = abs(price - median(near))
        if len(near) > 10 and off > 10 * median(abs(x - median(near)) for x in near) and off > 0.01 * abs(median(near)):
            expected.add(seq)
    found = price_spikes(spark.createDataFrame(rows, "symbol string, seq long, timestamp timestamp, sec long, last double"), block_prices=25)
    assert {r[0] for r in found.collect()} == expected and len(expected) == 4
    assert "array_sort" not in found._jdf.queryExecution().toString()
