"""Indicator laws on randomly generated ticks, against a plain pandas brute force.

The ticks are made up for the tests: a few symbols, same-second ties, NULL
and NaN prices, long gaps and bucket edges.
"""

from __future__ import annotations

import datetime as dt
import math
import random

import pandas as pd
import pytest

from tickdeck.operators.clean import clean_ticks
from tickdeck.operators.indicators import tick_indicators

T0 = dt.datetime(2025, 6, 2, 0, 58, 0)
SCHEMA = ("seq long, symbol string, bid double, bid_qty double, ask double, ask_qty double, last double, "
          "volume double, vwap double, low double, high double, change double, change_pct double, "
          "timestamp timestamp, received_at timestamp, batch_id long")


def made_up(seed: int, n: int = 300, symbols=("AAA/USD", "BBB/EUR")):
    rng = random.Random(seed)
    rows, t = [], 0.0
    for i in range(n):
        t += rng.choice([0.0, 0.0, 0.3, 1.0, 5.0, 40.0, 130.0])
        price = rng.choice([None, float("nan")]) if rng.random() < 0.08 else round(100 + rng.gauss(0, 3), 2)
        ts = T0 + dt.timedelta(seconds=t)
        rows.append((1000 + i, rng.choice(symbols), None, None, None, None, price, None, None, None, None,
                     None, None, ts, ts + dt.timedelta(seconds=0.2), 0))
    return rows


def brute(rows) -> pd.DataFrame:
    df = pd.DataFrame(rows, columns=["seq", "symbol", *"abcd", "last", *"efghij", "timestamp", "received_at",
                                     "batch_id"])
    df["last"] = df["last"].where(df["last"].map(lambda v: v is not None and math.isfinite(v)))
    out = []
    for _, g in df.sort_values(["timestamp", "seq"]).groupby("symbol"):
        g = g.reset_index(drop=True)
        sec = [int(ts.timestamp() // 1) for ts in g["timestamp"]]
        last = list(g["last"])
        delta = [None] + [(last[i] - last[i - 1]) if pd.notna(last[i]) and pd.notna(last[i - 1]) else None
                          for i in range(1, len(g))]
        gain = [d if d is not None and d > 0 else 0.0 for d in delta]
        loss = [-d if d is not None and d < 0 else 0.0 for d in delta]
        for i in range(len(g)):
            row = {"seq": g["seq"][i], "delta_last": delta[i]}
            for name, n in (("ma30s", 30), ("ma1m", 60), ("ma3m", 120)):
                vals = [last[j] for j in range(len(g)) if sec[i] - n <= sec[j] <= sec[i] and pd.notna(last[j])]
                row[name] = sum(vals) / len(vals) if vals else None
            frame = [j for j in range(len(g)) if sec[i] - 60 <= sec[j] <= sec[i]]
            ag = sum(gain[j] for j in frame) / len(frame)
            al = sum(loss[j] for j in frame) / len(frame)
            row["rsi1m"] = 100.0 if al == 0 else 100.0 - 100.0 / (1.0 + ag / al)
            row["_frame_prices"] = [last[j] for j in frame if pd.notna(last[j])]
            out.append(row)
    return pd.DataFrame(out).set_index("seq")


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_indicators_match_brute_force_and_laws(spark, seed):
    rows = made_up(seed)
    got = tick_indicators(clean_ticks(spark.createDataFrame(rows, SCHEMA)), bucket_seconds=150).toPandas()
    got = got.set_index("seq")
    expected = brute(rows)
    assert sorted(got.index) == sorted(expected.index)
    for seq, e in expected.iterrows():
        g = got.loc[seq]
        for c in ["delta_last", "ma30s", "ma1m", "ma3m", "rsi1m"]:
            a, b = g[c], e[c]
            if b is None or (isinstance(b, float) and math.isnan(b)):
                assert a is None or math.isnan(a), (seq, c)
            else:
                assert math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9), (seq, c, a, b)
        assert 0.0 <= g["rsi1m"] <= 100.0
        if not pd.isna(g["delta_last"]):
            assert math.isclose(g["gain"] - g["loss"], g["delta_last"], abs_tol=1e-12)
        assert g["gain"] >= 0 and g["loss"] >= 0 and min(g["gain"], g["loss"]) == 0
        prices = [p for p in e["_frame_prices"]]
        if prices and not pd.isna(g["ma1m"]):
            assert min(prices) - 1e-9 <= g["ma1m"] <= max(prices) + 1e-9


def test_adding_a_symbol_changes_nothing(spark):
    rows = made_up(5, symbols=("AAA/USD",))
    other = [(9000 + i, "ZZZ/USD", *r[2:]) for i, r in enumerate(made_up(6, symbols=("ZZZ/USD",)))]
    alone = tick_indicators(clean_ticks(spark.createDataFrame(rows, SCHEMA))).toPandas().set_index("seq")
    both = tick_indicators(clean_ticks(spark.createDataFrame(rows + other, SCHEMA).repartition(7)))
    both = both.where("symbol = 'AAA/USD'").toPandas().set_index("seq")
    pd.testing.assert_frame_equal(alone.sort_index()[["ma30s", "ma1m", "ma3m", "rsi1m"]],
                                  both.sort_index()[["ma30s", "ma1m", "ma3m", "rsi1m"]])
