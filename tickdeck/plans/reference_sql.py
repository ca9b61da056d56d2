"""Shared DuckDB SQL fragments that state the cleaning and indicator rules.

The jobs' reference SQL (``*_SQL`` constants beside each job) is built from
these common table expressions over views named like the stored tables.
Tests run the SQL in DuckDB and compare it with the Spark job.
"""

# Clean ticks: symbol and time present, first delivery per seq, finite last, sec.
CLEAN_TICKS_CTE = """
kept AS (
    SELECT * FROM ticks WHERE symbol IS NOT NULL AND "timestamp" IS NOT NULL
), firsts AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY seq ORDER BY received_at) AS rn FROM kept
    ) WHERE rn = 1
), clean AS (
    SELECT seq, symbol, bid, bid_qty, ask, ask_qty,
           CASE WHEN isfinite("last") THEN "last" END AS "last",
           volume, vwap, low, high, change, change_pct, "timestamp", received_at, batch_id,
           floor(epoch_us("timestamp") / 1000000)::BIGINT AS sec
    FROM firsts
)"""

# Per clean tick: delta, gain, loss, trailing means, mean gain/loss and RSI.
INDICATORS_CTE = CLEAN_TICKS_CTE + """, deltas AS (
    SELECT *, "last" - lag("last") OVER (PARTITION BY symbol ORDER BY "timestamp", seq) AS delta_last
    FROM clean
), split AS (
    SELECT *, CASE WHEN delta_last > 0 THEN delta_last ELSE 0.0 END AS gain,
              CASE WHEN delta_last < 0 THEN -delta_last ELSE 0.0 END AS loss
    FROM deltas
), framed AS (
    SELECT *,
        avg("last") OVER (PARTITION BY symbol ORDER BY sec RANGE BETWEEN 30 PRECEDING AND CURRENT ROW) AS ma30s,
        avg("last") OVER (PARTITION BY symbol ORDER BY sec RANGE BETWEEN 60 PRECEDING AND CURRENT ROW) AS ma1m,
        avg("last") OVER (PARTITION BY symbol ORDER BY sec RANGE BETWEEN 120 PRECEDING AND CURRENT ROW) AS ma3m,
        avg(gain) OVER (PARTITION BY symbol ORDER BY sec RANGE BETWEEN 60 PRECEDING AND CURRENT ROW) AS avg_gain_1m,
        avg(loss) OVER (PARTITION BY symbol ORDER BY sec RANGE BETWEEN 60 PRECEDING AND CURRENT ROW) AS avg_loss_1m
    FROM split
), ind AS (
    SELECT *, CASE WHEN avg_loss_1m = 0 THEN 100.0
                   ELSE 100.0 - 100.0 / (1.0 + avg_gain_1m / avg_loss_1m) END AS rsi1m
    FROM framed
)"""

# One-minute bars of indicator rows, with 5/10/30 bar means and EMAs.
SERIES_CTE = INDICATORS_CTE + """, closes AS (
    SELECT symbol, to_timestamp(sec // 60 * 60) AS bar_start, seq, "timestamp", "last", rsi1m,
           row_number() OVER (PARTITION BY symbol, sec // 60 ORDER BY "timestamp" DESC, seq DESC) AS rn
    FROM ind WHERE "last" IS NOT NULL
), series AS (
    SELECT symbol, seq, bar_start AS "timestamp", "last",
        avg("last") OVER (PARTITION BY symbol ORDER BY bar_start ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS ma5,
        avg("last") OVER (PARTITION BY symbol ORDER BY bar_start ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS ma10,
        avg("last") OVER (PARTITION BY symbol ORDER BY bar_start ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS ma30,
        list_reduce(list("last") OVER (PARTITION BY symbol ORDER BY bar_start ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                    lambda e, x: e + (2.0 / 6.0) * (x - e)) AS ema5,
        list_reduce(list("last") OVER (PARTITION BY symbol ORDER BY bar_start ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                    lambda e, x: e + (2.0 / 11.0) * (x - e)) AS ema10,
        list_reduce(list("last") OVER (PARTITION BY symbol ORDER BY bar_start ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                    lambda e, x: e + (2.0 / 31.0) * (x - e)) AS ema30,
        rsi1m AS rsi
    FROM closes WHERE rn = 1
)"""

# Trend and signal labels of the series.
LABELS_CTE = SERIES_CTE + """, labelled AS (
    SELECT *,
        CASE WHEN NOT (isfinite("last") AND isfinite(ma5) AND isfinite(ma10) AND isfinite(ema5) AND isfinite(ema10))
                  OR "last" IS NULL OR ma5 IS NULL OR ma10 IS NULL OR ema5 IS NULL OR ema10 IS NULL THEN '--'
             WHEN "last" > ma5 AND ma5 > ma10 AND ema5 > ema10 THEN 'BULLISH STACK'
             WHEN "last" < ma5 AND ma5 < ma10 AND ema5 < ema10 THEN 'BEARISH STACK'
             ELSE 'MIXED' END AS trend,
        CASE WHEN NOT (isfinite("last") AND isfinite(ma5) AND isfinite(ema5) AND isfinite(rsi))
                  OR "last" IS NULL OR ma5 IS NULL OR ema5 IS NULL OR rsi IS NULL THEN '--'
             WHEN "last" > ma5 AND "last" > ema5 AND rsi < 35 THEN 'BUY BIAS'
             WHEN "last" < ma5 AND "last" < ema5 AND rsi > 65 THEN 'SELL BIAS'
             ELSE 'HOLD' END AS signal
    FROM series
)"""

# The chart's kept history: newest 120 bars per symbol, idx 0 for the oldest.
HISTORY_CTE = SERIES_CTE + """, newest AS (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY "timestamp" DESC) AS r FROM series
    WHERE isfinite("last")
), kept_history AS (
    SELECT *, (row_number() OVER (PARTITION BY symbol ORDER BY "timestamp") - 1)::INTEGER AS idx
    FROM newest WHERE r <= 120
), extents AS (
    SELECT symbol, min(v) AS lo, max(v) AS hi FROM (
        SELECT symbol, unnest([\"last\", ma5, ma10, ma30]) AS v FROM kept_history
    ) WHERE v IS NOT NULL AND isfinite(v) GROUP BY symbol HAVING count(v) >= 2
)"""

# Poll samples: each clean tick read at the 2 s grid points before the next tick.
SAMPLES_CTE = CLEAN_TICKS_CTE + """, spans AS (
    SELECT *, epoch_us("timestamp") AS us,
           lead(epoch_us("timestamp")) OVER (PARTITION BY symbol ORDER BY "timestamp", seq) AS next_us
    FROM clean
), grids AS (
    SELECT *, ((us + 1999999) // 2000000) * 2000000 AS g0,
           CASE WHEN next_us IS NULL THEN CASE WHEN us % 2000000 = 0 THEN us END
                ELSE ((next_us - 1) // 2000000) * 2000000 END AS g1
    FROM spans
), samples AS (
    SELECT symbol, seq, "last", make_timestamptz(g) AS poll_time FROM (
        SELECT symbol, seq, "last", unnest(range(g0, g1 + 1, 2000000)) AS g FROM grids WHERE g1 >= g0
    )
), valid_samples AS (
    SELECT *, lag("last") OVER (PARTITION BY symbol ORDER BY poll_time) AS prev,
              row_number() OVER (PARTITION BY symbol ORDER BY poll_time) AS updates
    FROM samples WHERE "last" IS NOT NULL
)"""
