"""What the live jobs carry for each symbol, in Spark's keyed state.

A tick is final once the watermark has passed the end of its second, as no tick on
time can then fall into its frames. Every tick brings the watermark that holds after
its own delivery, so most become final at once. The others wait in the state, next to
the sums of the last two minutes of final seconds and the price before them. The
functions on arrays follow the same rules as ``tickdeck.operators``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql.streaming.state import GroupState

from tickdeck.schema import TICK_DOUBLES

MICROS = 1_000_000
FRAMES = {"ma30s": 30, "ma1m": 60, "ma3m": 120}
RSI_SECONDS = 60
BAR_SECONDS = 60
PERIODS = (5, 10, 30)
OUTPUT_ROWS = 50_000  # rows handed back to Spark at once

TICK = {"seq": "long", "at": "long", "last": "double"}
# Fields that no indicator reads, and a number whose bits say which of them are NaN; pandas reads NULL as NaN.
CARRIED = [c for c in TICK_DOUBLES if c != "last"]
WHOLE_TICK = TICK | dict.fromkeys(CARRIED, "double") | {"nans": "long"}
# Per final second: the sum and number of its prices and the sums of its gains and losses.
SECONDS = {"sec": "long", "price": "double", "priced": "double", "gain": "double", "loss": "double"}


def _state(ticks: dict[str, str]) -> str:
    return ", ".join([f"{name} array<{kind}>" for name, kind in [*ticks.items(), *[(f"_{k}", v) for k, v in SECONDS.items()]]]
                     + ["_before double"])


TICK_STATE = _state(WHOLE_TICK)
BAR_STATE = _state(TICK) + ", _open array<double>, _closes array<double>, _bars long, _emas array<double>"


def frame_sums(sec: np.ndarray, values: np.ndarray, seconds: int) -> np.ndarray:
    """For each second, the sum of the values of itself and of those up to ``seconds`` earlier."""
    ends = np.empty(2 * len(sec), np.int64)
    ends[::2] = np.searchsorted(sec, sec - seconds, side="left")
    ends[1::2] = np.arange(1, len(sec) + 1)
    return np.add.reduceat(np.append(values, 0.0), ends)[::2]


def with_indicators(recent: list[np.ndarray], before: float, ticks: pd.DataFrame) -> tuple[pd.DataFrame, list[np.ndarray], float]:
    """Trailing means and RSI of a symbol's ``ticks`` (in order), the new recent seconds and the last price.

    ``recent`` holds the sums of the seconds before, ``before`` the price before. All ticks of a second become
    final together and share their frames, so frames are summed over seconds, however many ticks these hold.
    """
    sec, price = ticks["at"].to_numpy() // MICROS, ticks["last"].to_numpy()
    move, priced = np.nan_to_num(np.diff(price, prepend=before)), ~np.isnan(price)
    starts = np.flatnonzero(np.diff(sec, prepend=sec[0] - 1))
    sums = [np.add.reduceat(v, starts) for v in (np.where(priced, price, 0), priced.astype(float), np.maximum(move, 0), np.maximum(-move, 0))]
    recent = [np.concatenate(pair) for pair in zip(recent, [sec[starts], *sums])]
    second = np.searchsorted(recent[0], sec)
    at, prices, known, gain, loss = recent
    out = {}
    with np.errstate(divide="ignore", invalid="ignore"):
        for name, seconds in FRAMES.items():
            out[name] = (frame_sums(at, prices, seconds) / frame_sums(at, known, seconds))[second]
        up, down = frame_sums(at, gain, RSI_SECONDS), frame_sums(at, loss, RSI_SECONDS)
        out["rsi1m"] = np.where(down == 0, 100.0, 100.0 - 100.0 / (1.0 + up / down))[second]
    keep = at >= at[-1] - max(FRAMES.values())
    return ticks.assign(**out), [r[keep] for r in recent], float(price[-1])


def _arrays(values: tuple, kinds: dict[str, str]) -> list[np.ndarray]:
    return [np.array(v, np.int64 if kind == "long" else float) for v, kind in zip(values, kinds.values())]


def _nothing(ticks: dict[str, str]) -> tuple:
    return (*([],) * (len(ticks) + len(SECONDS)), float("nan"))


def _advance(frames: Iterator[pd.DataFrame], held: tuple, columns: dict[str, str],
             until: int) -> tuple[pd.DataFrame | None, tuple, int | None, int]:
    """Newly final ticks with indicators, the state to keep, when the next tick becomes final, and the watermark.

    Times are in microseconds. ``until`` is the watermark without the new ticks.
    """
    parts = [pd.DataFrame(dict(zip(columns, _arrays(held, columns))))]
    for frame in frames:
        if len(frame):
            until = max(until, int(frame["final_until"].max()))
            parts.append(frame[list(columns)])
    ticks = pd.concat([p for p in parts if len(p)] or parts, ignore_index=True)
    del parts
    recent, before = _arrays(held[len(columns):], SECONDS), held[-1]
    done = ((ticks["at"] // MICROS + 1) * MICROS <= until).to_numpy()
    final = None
    if done.any():
        final, recent, before = with_indicators(recent, before, ticks[done].sort_values(["at", "seq"], ignore_index=True))
        ticks = ticks[~done]
    due = int(ticks["at"].min() // MICROS + 1) * MICROS if len(ticks) else None
    return final, (*[ticks[c].tolist() for c in columns], *[r.tolist() for r in recent], before), due, until


def _wait(state: GroupState, due: list[int | None]) -> None:
    """Come back when the watermark reaches the earliest of these times, without new ticks if need be."""
    times = [t for t in due if t is not None]
    if times:
        state.setTimeoutTimestamp(max(min(times) // 1000, state.getCurrentWatermarkMs() + 1))


def final_ticks(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Every tick of a symbol with its indicators, once it is final."""
    held = state.get if state.exists else _nothing(WHOLE_TICK)
    final, kept, due, _ = _advance(frames, held, WHOLE_TICK, state.getCurrentWatermarkMs() * 1000)
    state.update(kept)
    _wait(state, [due])
    for start in range(0, 0 if final is None else len(final), OUTPUT_ROWS):
        yield final[start:start + OUTPUT_ROWS].assign(symbol=key[0])[["symbol", *WHOLE_TICK, *FRAMES, "rsi1m"]]


def final_bars(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Every minute bar of a symbol with its averages, the close before it and its number, once it is final."""
    held = state.get if state.exists else (*_nothing(TICK), [], [], 0, [])
    final, ticks, due, until = _advance(frames, held[:-4], TICK, state.getCurrentWatermarkMs() * 1000)
    open_bar, closes, count, emas = held[-4:]
    bars = {int(open_bar[0]): tuple(open_bar[1:])} if open_bar else {}  # start: close and RSI of the last tick so far
    if final is not None:
        priced = final[final["last"].notna()]
        bars.update(zip((priced["at"] // MICROS // BAR_SECONDS * BAR_SECONDS).tolist(), zip(priced["last"].tolist(), priced["rsi1m"].tolist())))
    rows, still_open = [], []
    for start in sorted(bars):
        last, rsi = bars[start]
        if (start + BAR_SECONDS) * MICROS > until:
            still_open = [float(start), last, rsi]
            break
        previous = closes[-1] if closes else None
        closes, count = [*closes, last][-max(PERIODS):], count + 1
        emas = [e + 2.0 / (n + 1.0) * (last - e) for n, e in zip(PERIODS, emas)] or [last] * len(PERIODS)
        means = [sum(closes[-n:]) / len(closes[-n:]) for n in PERIODS]
        rows.append((key[0], pd.Timestamp(start, unit="s"), last, *means, *emas, rsi, previous, count))
    state.update((*ticks, still_open, closes, count, emas))
    _wait(state, [due, int(still_open[0] + BAR_SECONDS) * MICROS if still_open else None])
    if rows:
        yield pd.DataFrame(rows, columns=SNAPSHOT)


SNAPSHOT = ["symbol", "timestamp", "last", *[f"ma{n}" for n in PERIODS], *[f"ema{n}" for n in PERIODS], "rsi", "_prev", "_count"]
SNAPSHOT_TYPES = ("symbol string, timestamp timestamp, last double, ma5 double, ma10 double, ma30 double, "
                  "ema5 double, ema10 double, ema30 double, rsi double, _prev double, _count long")
