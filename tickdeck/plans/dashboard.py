"""Dashboard jobs: the per-minute series the dashboard polls, and its readings.

The series (``dashboard_timeseries``) is one row per symbol and minute bar:
closing price, 5/10/30-bar means, 5/10/30-bar EMAs and the closing tick's
RSI. Every reading the dashboard shows (change, direction, update count, EMA
gaps, RSI gauge and zone, trend and signal labels, chart history) is derived
from it with column expressions and per-symbol windows over bars.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickdeck.functions import text
from tickdeck.functions.labels import SIGNAL_MISSING, indicator_gap, rsi_zone, signal, trend
from tickdeck.functions.numeric import clamp_rsi, is_finite, pct_change
from tickdeck.operators.bars import bar_averages, bar_emas, close_bars, with_bar_halo, with_previous_and_count
from tickdeck.operators.clean import clean_ticks
from tickdeck.operators.indicators import tick_indicators as indicators
from tickdeck.operators.latest import latest_by
from tickdeck.plans.reference_sql import HISTORY_CTE, LABELS_CTE, SERIES_CTE
from tickdeck.session import new_work_dir, use_utc
from tickdeck.sources.tables import read_pairs, read_ticks

SERIES_COLUMNS = ["symbol", "seq", "timestamp", "last", "ma5", "ma10", "ma30", "ema5", "ema10", "ema30", "rsi"]
PANEL_COLUMNS = ["symbol", "timestamp", "last", "delta", "delta_pct", "is_up", "updates",
                 "gap5", "gap10", "gap30", "rsi_gauge", "rsi_zone", "trend", "signal"]
HISTORY_POINTS = 120
MISSING_LABEL = SIGNAL_MISSING[0]


def _slim_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_ticks(read_ticks(spark, tables_dir).select("seq", "symbol", "last", "timestamp", "received_at"))


def _stored(bars: DataFrame) -> DataFrame:
    """Write bars once and read them back: several steps use them, and each would run the ticks' windows again."""
    path = new_work_dir(bars.sparkSession, "bars")
    bars.write.parquet(path)
    return bars.sparkSession.read.schema(bars.schema).parquet(path)


def minute_close_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol and UTC minute, the closing tick with a valid price."""
    use_utc(spark)
    return close_bars(_slim_ticks(spark, tables_dir)).select("symbol", "bar_start", "seq", "timestamp", "last")


def bar_moving_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per bar, the mean of the last 5, 10 and 30 closes of its symbol."""
    use_utc(spark)
    bars = _stored(close_bars(_slim_ticks(spark, tables_dir)).select("symbol", "bar_start", "last"))
    return bar_averages(bars).select("symbol", "bar_start", "last", "ma5", "ma10", "ma30")


def bar_ema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per bar, the 5, 10 and 30 bar exponential moving averages of closes."""
    use_utc(spark)
    bars = _stored(close_bars(_slim_ticks(spark, tables_dir)).select("symbol", "bar_start", "last"))
    return bar_emas(bars).select("symbol", "bar_start", "last", "ema5", "ema10", "ema30")


def series(ticks: DataFrame, readings: bool = False, symbols: DataFrame | None = None,
           carry: tuple[str, ...] = ()) -> DataFrame:
    """The dashboard series of raw ticks (columns ``SERIES_COLUMNS``), of all symbols or those in ``symbols``.

    With ``readings`` it also carries ``_prev`` (previous close) and
    ``_count`` (bars so far), computed on the bars before the EMA step so
    ``panel`` does not read the finished series twice. ``carry`` names further
    columns of the closing tick to keep.
    """
    clean = clean_ticks(ticks.select("seq", "symbol", "last", "timestamp", "received_at", *carry))
    rows = indicators(clean if symbols is None else clean.join(symbols, "symbol", "left_semi"))
    bars = _stored(close_bars(rows, carry=("rsi1m", *carry)))
    if readings:
        bars = with_previous_and_count(bars, "symbol", "bar_start", "last")
    bars = bar_emas(bar_averages(bars))
    extra = ["_prev", "_count"] if readings else []
    return bars.select(
        "symbol", "seq", F.col("bar_start").alias("timestamp"), "last",
        "ma5", "ma10", "ma30", "ema5", "ema10", "ema30", F.col("rsi1m").alias("rsi"), *extra, *carry,
    )


def dashboard_timeseries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed the dashboard polls, written as a table and read back."""
    use_utc(spark)
    path = new_work_dir(spark, "dashboard_timeseries")
    series(read_ticks(spark, tables_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select(*SERIES_COLUMNS)


def _series(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return series(read_ticks(spark, tables_dir))


def panel(snapshots: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Dashboard readings per snapshot (``PANEL_COLUMNS``), each symbol in time order.

    The previous close and the update count come from per-(symbol, day)
    windows with per-day carries (``with_previous_and_count``), unless the
    snapshots already carry them (``series(..., readings=True)``).
    """
    if "_prev" in snapshots.columns and "_count" in snapshots.columns:
        rows = snapshots
    else:
        rows = with_previous_and_count(snapshots, "symbol", "timestamp", "last")
    prev = F.col("_prev")
    gaps = {f"gap{n}": indicator_gap("last", f"ema{n}")[0] for n in (5, 10, 30)}
    return rows.select(
        "symbol", "timestamp", "last",
        (F.col("last") - prev).alias("delta"),
        pct_change(F.col("last") - prev, prev).alias("delta_pct"),
        F.coalesce(F.col("last") >= prev, F.lit(True)).alias("is_up"),
        F.col("_count").alias("updates"),
        *[g.alias(name) for name, g in gaps.items()],
        clamp_rsi("rsi").alias("rsi_gauge"),
        rsi_zone("rsi").alias("rsi_zone"),
        trend("last", "ma5", "ma10", "ema5", "ema10")["trend"].alias("trend"),
        signal("last", "ma5", "ema5", "rsi")["signal"].alias("signal"),
        *keep,
    )


def dashboard_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change, direction, update count, EMA gaps, RSI gauge/zone, trend and signal per bar."""
    use_utc(spark)
    return panel(series(read_ticks(spark, tables_dir), readings=True))


def ema_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per bar, the close's gap to each EMA and whether price sits above it."""
    s = _series(spark, tables_dir)
    cols = []
    for n in (5, 10, 30):
        gap, up = indicator_gap("last", f"ema{n}")
        cols += [gap.alias(f"gap{n}"), up.alias(f"up{n}")]
    return s.select("symbol", "timestamp", *cols)


def trend_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per bar, the trend stack label with its reason and direction."""
    s = _series(spark, tables_dir)
    return s.select("symbol", "timestamp", trend("last", "ma5", "ma10", "ema5", "ema10").alias("t")).select(
        "symbol", "timestamp", "t.trend", "t.reason", "t.up")


def signal_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per bar, the trading bias label with its reason and direction."""
    s = _series(spark, tables_dir)
    return s.select("symbol", "timestamp", signal("last", "ma5", "ema5", "rsi").alias("s")).select(
        "symbol", "timestamp", "s.signal", "s.reason", "s.dir")


def label_tally(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol, how many bars carry each trend and signal label."""
    s = _series(spark, tables_dir)
    labelled = s.select(
        "symbol",
        trend("last", "ma5", "ma10", "ema5", "ema10")["trend"].alias("trend"),
        signal("last", "ma5", "ema5", "rsi")["signal"].alias("signal"),
    )

    def count_of(col, value):
        return F.count(F.when(F.col(col) == value, 1)).cast("bigint")

    return labelled.groupBy("symbol").agg(
        F.count(F.lit(1)).cast("bigint").alias("bars"),
        count_of("trend", "BULLISH STACK").alias("bullish"),
        count_of("trend", "BEARISH STACK").alias("bearish"),
        count_of("trend", "MIXED").alias("mixed"),
        count_of("signal", "BUY BIAS").alias("buy"),
        count_of("signal", "SELL BIAS").alias("sell"),
        count_of("signal", "HOLD").alias("hold"),
    )


def keep_recent(snapshots: DataFrame, n: int = HISTORY_POINTS) -> DataFrame:
    """Per symbol, the newest ``n`` valid snapshots, ``idx`` 0 for the oldest kept.

    The descending rank is planned as a per-partition group limit before the
    shuffle, so each task sends at most ``n`` rows per symbol.
    """
    valid = snapshots.where(is_finite("last"))
    newest = Window.partitionBy("symbol").orderBy(F.col("timestamp").desc())
    kept = valid.withColumn("_r", F.row_number().over(newest)).where(F.col("_r") <= n)
    oldest = Window.partitionBy("symbol").orderBy("timestamp")
    return kept.withColumn("idx", (F.row_number().over(oldest) - 1).cast("int")).drop("_r")


def recent_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol, the newest 120 bars of price and simple averages, oldest first."""
    kept = keep_recent(_series(spark, tables_dir))
    return kept.select("symbol", "idx", "timestamp", "last", "ma5", "ma10", "ma30")


HISTORY_SERIES = ("last", "ma5", "ma10", "ma30")


def extent(history: DataFrame, cols=HISTORY_SERIES) -> DataFrame:
    """One shared min and max over the finite values of ``cols`` per symbol;
    symbols with fewer than two such values give no row."""
    values = history.select("symbol", F.explode(F.array(*[F.col(c) for c in cols])).alias("v"))
    values = values.where(is_finite("v"))
    return (values.groupBy("symbol")
            .agg(F.min("v").alias("lo"), F.max("v").alias("hi"), F.count("v").alias("_n"))
            .where(F.col("_n") >= 2).drop("_n"))


def history_extent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol, one min and max over kept price and simple averages."""
    return extent(keep_recent(_series(spark, tables_dir)))


def scale(history: DataFrame, bounds: DataFrame, cols=HISTORY_SERIES) -> DataFrame:
    """Chart coordinates: ``x = idx / max(len - 1, 1)`` and ``(v - lo) / range``."""
    per_symbol = Window.partitionBy("symbol")
    rng = F.when(F.col("hi") == F.col("lo"), F.lit(1.0)).otherwise(F.col("hi") - F.col("lo"))
    joined = history.join(bounds, "symbol", "inner")
    length = F.count(F.lit(1)).over(per_symbol)
    scaled = [F.when(is_finite(c), (F.col(c) - F.col("lo")) / rng).alias(f"{c}_scaled") for c in cols]
    return joined.select(
        "symbol", "idx",
        (F.col("idx") / F.greatest(length - 1, F.lit(1))).cast("double").alias("x"),
        *scaled,
    )


def history_scaled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each symbol's kept history scaled onto the unit square, as the chart plots it."""
    kept = keep_recent(_series(spark, tables_dir))
    return scale(kept, extent(kept))


def panel_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dashboard's text per bar: price, delta line, EMA gaps, RSI, zone, time."""
    use_utc(spark)
    p = panel(series(read_ticks(spark, tables_dir), readings=True), keep=("rsi",))
    sign = F.when(F.col("delta") >= 0, F.lit("+")).otherwise(F.lit(""))
    pct = F.when(F.col("delta_pct").isNull(), F.lit(text.MISSING)).otherwise(
        F.concat(text.amount("delta_pct"), F.lit("%")))
    delta_line = F.when(F.col("delta").isNull(), F.lit("DELTA: --")).otherwise(
        F.concat(F.lit("DELTA: "), sign, text.amount("delta"), F.lit(" ("), sign, pct, F.lit(")")))

    def gap_line(n):
        g = F.col(f"gap{n}")
        return F.when(g.isNull(), F.lit("Gap vs Last: --")).otherwise(
            F.concat(F.lit("Gap vs Last: "), F.when(g >= 0, F.lit("+")).otherwise(F.lit("")), text.amount(g)))

    return p.select(
        "symbol", "timestamp",
        text.price_text("last").alias("price_text"),
        delta_line.alias("delta_text"),
        *[gap_line(n).alias(f"gap{n}_text") for n in (5, 10, 30)],
        text.amount("rsi").alias("rsi_text"),
        F.concat(F.lit("STATE: "), F.col("rsi_zone")).alias("zone_text"),
        F.concat(F.lit("TIMESTAMP: "), text.utc_header("timestamp")).alias("time_text"),
    )


SUMMARY_COLUMNS = ["symbol", "timestamp", "last", "change_pct", "volume", "low", "high", "rsi_zone", "trend", "signal"]


def summary_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The summary page's table: every subscribed pair with its newest bar, 24-hour figures and labels.

    The 24-hour figures are those of the bar's closing tick. A pair that never
    traded still has its row, labelled as for missing values.
    """
    use_utc(spark)
    pairs = read_pairs(spark, tables_dir).where("subscribed").select("symbol")
    ticks = read_ticks(spark, tables_dir)
    newest = _stored(latest_by(series(ticks, symbols=pairs), "symbol", ["timestamp"]))
    closing = clean_ticks(ticks.select("seq", "symbol", "last", "timestamp", "received_at", "change_pct", "volume", "low", "high")
                          .join(newest.select("seq"), "seq", "left_semi"))
    rows = pairs.join(newest, "symbol", "left").join(closing.select("seq", "change_pct", "volume", "low", "high"), "seq", "left")
    path = new_work_dir(spark, "summary_dashboard")
    rows.select(
        *SUMMARY_COLUMNS[:-3], rsi_zone("rsi").alias("rsi_zone"),
        trend("last", "ma5", "ma10", "ema5", "ema10")["trend"].alias("trend"),
        signal("last", "ma5", "ema5", "rsi")["signal"].alias("signal")).write.parquet(path)
    return spark.read.parquet(path)


BACKTEST_HORIZONS = (5, 10, 30)


def label_moves(bars: DataFrame, horizons=BACKTEST_HORIZONS) -> DataFrame:
    """How the price moved after each labelled bar: ``label, horizon, move`` in percent.

    ``bars`` has ``symbol, timestamp, last, trend, signal``. A bar meets the bars it is
    judged by at the later one: each day gets copies of the bars before it, so no
    task needs more of a symbol than a day. A missing label (``--``) has no moves.
    """
    rows = with_bar_halo(bars, max(horizons), "symbol", "timestamp")
    in_day = Window.partitionBy("symbol", "_seg").orderBy("timestamp")

    def move(h: int) -> Column:
        before = F.lag(F.struct("last", "trend", "signal"), h).over(in_day)
        return F.struct(F.lit(h).alias("horizon"), F.array(before["trend"], before["signal"]).alias("labels"),
                        pct_change(F.col("last") - before["last"], before["last"]).alias("move"))

    moves = rows.select("_role", F.array(*[move(h) for h in horizons]).alias("m")).where("_role = 0").select(F.explode("m").alias("m"))
    return (moves.where("m.move IS NOT NULL").select(F.explode("m.labels").alias("label"), "m.horizon", "m.move")
            .where(F.col("label") != MISSING_LABEL))


def signal_backtest(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per trend and signal label: how prices moved 5, 10 and 30 bars later.

    The median comes from a mergeable quantile sketch whose rank error is 1/``accuracy`` of the moves.
    """
    use_utc(spark)
    bars = _stored(series(read_ticks(spark, tables_dir)).select(
        "symbol", "timestamp", "last", trend("last", "ma5", "ma10", "ema5", "ema10")["trend"].alias("trend"),
        signal("last", "ma5", "ema5", "rsi")["signal"].alias("signal")))
    return label_moves(bars).groupBy("label", "horizon").agg(
        F.count("*").alias("n"), F.percentile_approx("move", 0.5, accuracy).alias("median_pct"),
        F.avg((F.col("move") > 0).cast("double")).alias("up_share"))


def bar_close_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol, how large one-minute moves are: median, 90th and 99th percentile of the
    bars' percent change from the bar before. Each quantile is one of the changes."""
    use_utc(spark)
    moves = panel(series(read_ticks(spark, tables_dir), readings=True)).where("delta_pct IS NOT NULL")
    return moves.groupBy("symbol").agg(
        F.count("*").alias("n"),
        *[F.expr(f"percentile_disc({q / 100}) WITHIN GROUP (ORDER BY delta_pct)").alias(f"p{q}") for q in (50, 90, 99)])


# Reference SQL (DuckDB, over a ``ticks`` view) for the jobs above.
SUMMARY_DASHBOARD_SQL = f"""WITH {LABELS_CTE}, newest AS (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY "timestamp" DESC) AS r FROM labelled)
SELECT p.symbol, n."timestamp", n."last", c.change_pct, c.volume, c.low, c.high,
       CASE WHEN rsi IS NULL OR NOT isfinite(rsi) THEN 'NO DATA' WHEN rsi >= 70 THEN 'OVERBOUGHT'
            WHEN rsi <= 30 THEN 'OVERSOLD' ELSE 'NEUTRAL' END AS rsi_zone,
       coalesce(trend, '--') AS trend, coalesce(signal, '--') AS signal
FROM pairs p LEFT JOIN newest n ON p.symbol = n.symbol AND n.r = 1 LEFT JOIN clean c ON n.seq = c.seq WHERE p.subscribed"""
SIGNAL_BACKTEST_SQL = f"""WITH {LABELS_CTE}, moves AS (
    SELECT symbol, trend, signal, h AS horizon, CASE h WHEN 5 THEN lead("last", 5) OVER w WHEN 10 THEN lead("last", 10) OVER w
           ELSE lead("last", 30) OVER w END AS later, "last"
    FROM labelled, (VALUES (5), (10), (30)) AS horizons(h) WINDOW w AS (PARTITION BY symbol, h ORDER BY "timestamp")
), labels AS (
    SELECT unnest([trend, signal]) AS label, horizon, (later - "last") / "last" * 100 AS move
    FROM moves WHERE later IS NOT NULL AND "last" <> 0)
SELECT label, horizon, count(*) AS n, quantile_disc(move, 0.5) AS median_pct, avg((move > 0)::DOUBLE) AS up_share
FROM labels WHERE label <> '--' GROUP BY ALL"""
BAR_CLOSE_QUANTILES_SQL = f"""WITH {SERIES_CTE}, moves AS (
    SELECT symbol, CASE WHEN lag("last") OVER w <> 0 THEN ("last" - lag("last") OVER w) / lag("last") OVER w * 100 END AS r
    FROM series WINDOW w AS (PARTITION BY symbol ORDER BY "timestamp"))
SELECT symbol, count(*) AS n, quantile_disc(r, 0.5) AS p50, quantile_disc(r, 0.9) AS p90, quantile_disc(r, 0.99) AS p99
FROM moves WHERE r IS NOT NULL GROUP BY symbol"""
MINUTE_CLOSE_BARS_SQL = f"""WITH {SERIES_CTE}
SELECT symbol, bar_start, seq, "timestamp", "last" FROM closes WHERE rn = 1"""
BAR_MOVING_AVERAGES_SQL = f"""WITH {SERIES_CTE}
SELECT symbol, "timestamp" AS bar_start, "last", ma5, ma10, ma30 FROM series"""
BAR_EMA_SQL = f"""WITH {SERIES_CTE}
SELECT symbol, "timestamp" AS bar_start, "last", ema5, ema10, ema30 FROM series"""
DASHBOARD_TIMESERIES_SQL = f"""WITH {SERIES_CTE}
SELECT symbol, seq, "timestamp", "last", ma5, ma10, ma30, ema5, ema10, ema30, rsi FROM series"""
EMA_GAP_SQL = f"""WITH {SERIES_CTE}
SELECT symbol, "timestamp", "last" - ema5 AS gap5, "last" - ema5 >= 0 AS up5,
       "last" - ema10 AS gap10, "last" - ema10 >= 0 AS up10, "last" - ema30 AS gap30, "last" - ema30 >= 0 AS up30
FROM series"""
DASHBOARD_PANEL_SQL = f"""WITH {LABELS_CTE}
SELECT symbol, "timestamp", "last",
       "last" - lag("last") OVER w AS delta,
       CASE WHEN lag("last") OVER w <> 0 THEN ("last" - lag("last") OVER w) / lag("last") OVER w * 100 END AS delta_pct,
       coalesce("last" >= lag("last") OVER w, true) AS is_up,
       row_number() OVER w AS updates,
       "last" - ema5 AS gap5, "last" - ema10 AS gap10, "last" - ema30 AS gap30,
       greatest(0.0, least(100.0, coalesce(CASE WHEN isfinite(rsi) THEN rsi END, 0.0))) AS rsi_gauge,
       CASE WHEN rsi IS NULL OR NOT isfinite(rsi) THEN 'NO DATA' WHEN rsi >= 70 THEN 'OVERBOUGHT'
            WHEN rsi <= 30 THEN 'OVERSOLD' ELSE 'NEUTRAL' END AS rsi_zone,
       trend, signal
FROM labelled WINDOW w AS (PARTITION BY symbol ORDER BY "timestamp")"""
TREND_LABEL_SQL = f"""WITH {LABELS_CTE}
SELECT symbol, "timestamp", trend,
       CASE trend WHEN '--' THEN 'Waiting for valid MA/EMA values'
                  WHEN 'BULLISH STACK' THEN 'Last > MA5 > MA10 and EMA5 > EMA10'
                  WHEN 'BEARISH STACK' THEN 'Last < MA5 < MA10 and EMA5 < EMA10'
                  ELSE 'Indicators are crossing or diverging' END AS reason,
       CASE trend WHEN 'BULLISH STACK' THEN true WHEN 'BEARISH STACK' THEN false END AS up
FROM labelled"""
SIGNAL_LABEL_SQL = f"""WITH {LABELS_CTE}
SELECT symbol, "timestamp", signal,
       CASE signal WHEN '--' THEN 'Signal unavailable (insufficient data)'
                   WHEN 'BUY BIAS' THEN 'Price above trend while RSI is low'
                   WHEN 'SELL BIAS' THEN 'Price below trend while RSI is high'
                   ELSE 'No strong directional confluence' END AS reason,
       CASE signal WHEN 'BUY BIAS' THEN 'up' WHEN 'SELL BIAS' THEN 'down' END AS dir
FROM labelled"""
LABEL_TALLY_SQL = f"""WITH {LABELS_CTE}
SELECT symbol, count(*) AS bars,
       count(*) FILTER (WHERE trend = 'BULLISH STACK') AS bullish,
       count(*) FILTER (WHERE trend = 'BEARISH STACK') AS bearish,
       count(*) FILTER (WHERE trend = 'MIXED') AS mixed,
       count(*) FILTER (WHERE signal = 'BUY BIAS') AS buy,
       count(*) FILTER (WHERE signal = 'SELL BIAS') AS sell,
       count(*) FILTER (WHERE signal = 'HOLD') AS hold
FROM labelled GROUP BY symbol"""
RECENT_HISTORY_SQL = f"""WITH {HISTORY_CTE}
SELECT symbol, idx, "timestamp", "last", ma5, ma10, ma30 FROM kept_history"""
HISTORY_EXTENT_SQL = f"WITH {HISTORY_CTE} SELECT symbol, lo, hi FROM extents"
HISTORY_SCALED_SQL = f"""WITH {HISTORY_CTE}
SELECT h.symbol, h.idx,
       h.idx / greatest(count(*) OVER (PARTITION BY h.symbol) - 1, 1)::DOUBLE AS x,
       CASE WHEN isfinite(h."last") THEN (h."last" - e.lo) / CASE WHEN e.hi = e.lo THEN 1.0 ELSE e.hi - e.lo END END AS last_scaled,
       CASE WHEN isfinite(h.ma5) THEN (h.ma5 - e.lo) / CASE WHEN e.hi = e.lo THEN 1.0 ELSE e.hi - e.lo END END AS ma5_scaled,
       CASE WHEN isfinite(h.ma10) THEN (h.ma10 - e.lo) / CASE WHEN e.hi = e.lo THEN 1.0 ELSE e.hi - e.lo END END AS ma10_scaled,
       CASE WHEN isfinite(h.ma30) THEN (h.ma30 - e.lo) / CASE WHEN e.hi = e.lo THEN 1.0 ELSE e.hi - e.lo END END AS ma30_scaled
FROM kept_history h JOIN extents e ON h.symbol = e.symbol"""
