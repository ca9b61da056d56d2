"""Latest-value store jobs and readings of stored indicator rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickdeck.functions import text
from tickdeck.functions.labels import rsi_zone as zone
from tickdeck.functions.numeric import clamp_rsi
from tickdeck.operators.store import VersionedTable, merge_latest
from tickdeck.plans.indicators import indicator_rows
from tickdeck.plans.reference_sql import INDICATORS_CTE
from tickdeck.schema import INDICATOR_COLUMNS, TICK_DOUBLES
from tickdeck.session import new_work_dir, use_utc
from tickdeck.sources.tables import read_quote_store, read_ticks

STORE_COLUMNS = ["symbol", "seq", *TICK_DOUBLES, "timestamp", *INDICATOR_COLUMNS]
MERGED_COLUMNS = [*STORE_COLUMNS, "source"]


def rsi_gauge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored RSI held to the 0..100 gauge; a missing value reads 0."""
    q = read_quote_store(spark, tables_dir).select("symbol", "rsi1m")
    return q.select("symbol", "rsi1m", clamp_rsi("rsi1m").alias("gauge"))


def rsi_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored RSI labelled OVERBOUGHT, OVERSOLD, NEUTRAL or NO DATA."""
    q = read_quote_store(spark, tables_dir).select("symbol", "rsi1m")
    return q.select("symbol", "rsi1m", zone("rsi1m").alias("zone"))


def amount_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored price, change, percent and volume as the dashboard writes amounts."""
    q = read_quote_store(spark, tables_dir).select("symbol", "last", "change", "change_pct", "volume")
    return q.select(
        "symbol",
        text.price_text("last").alias("last_text"),
        text.signed_text("change").alias("change_text"),
        text.percent_text("change_pct").alias("change_pct_text"),
        text.amount("volume").alias("volume_text"),
    )


def merged_store(stored: DataFrame, ticks: DataFrame) -> DataFrame:
    """The stored latest values updated with the newest indicator row per symbol."""
    rows = indicator_rows(ticks).select(*STORE_COLUMNS)
    return merge_latest(stored.select(*STORE_COLUMNS), rows).select(*MERGED_COLUMNS)


def quote_store_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert every symbol's newest indicator row into the store, as a new version.

    The store folder starts with the given table as version 0; the merge is
    written as version 1 and the newest committed version is returned.
    """
    store = VersionedTable(spark, new_work_dir(spark, "quote_store"))
    base = read_quote_store(spark, tables_dir).select(*STORE_COLUMNS).withColumn("source", F.lit("store"))
    use_utc(spark)
    store.write(base, 0)
    store.write(merged_store(store.read(0), read_ticks(spark, tables_dir)), 1)
    return store.read().select(*MERGED_COLUMNS)


_AMOUNT = ("CASE WHEN {c} IS NULL OR NOT isfinite({c}) THEN NULL "
           "ELSE CASE WHEN {c} < 0 AND round(CAST({c} AS DECIMAL(38,10)), 2) = 0 THEN '-' ELSE '' END "
           "|| format('{{:,.2f}}', round(CAST({c} AS DECIMAL(38,10)), 2)) END")


def _amount_sql(c: str) -> str:
    return _AMOUNT.format(c=c)


# Reference SQL (DuckDB, over views named like the stored tables) for the jobs above.
RSI_GAUGE_SQL = """SELECT symbol, rsi1m,
       greatest(0.0, least(100.0, coalesce(CASE WHEN isfinite(rsi1m) THEN rsi1m END, 0.0))) AS gauge
FROM quote_store"""
RSI_ZONE_SQL = """SELECT symbol, rsi1m,
       CASE WHEN rsi1m IS NULL OR NOT isfinite(rsi1m) THEN 'NO DATA' WHEN rsi1m >= 70 THEN 'OVERBOUGHT'
            WHEN rsi1m <= 30 THEN 'OVERSOLD' ELSE 'NEUTRAL' END AS zone
FROM quote_store"""
AMOUNT_TEXT_SQL = f"""SELECT symbol,
       '$' || coalesce({_amount_sql('"last"')}, '--') AS last_text,
       coalesce(CASE WHEN change >= 0 THEN '+' ELSE '' END || {_amount_sql('change')}, '--') AS change_text,
       coalesce({_amount_sql('change_pct')} || '%', '--') AS change_pct_text,
       coalesce({_amount_sql('volume')}, '--') AS volume_text
FROM quote_store"""
QUOTE_STORE_MERGE_SQL = f"""WITH {INDICATORS_CTE}, candidates AS (
    SELECT symbol, seq, bid, bid_qty, ask, ask_qty, "last", volume, vwap, low, high, change, change_pct,
           "timestamp", ma30s, ma1m, ma3m, rsi1m, 'store' AS source, 0 AS pri FROM quote_store
    UNION ALL
    SELECT symbol, seq, bid, bid_qty, ask, ask_qty, "last", volume, vwap, low, high, change, change_pct,
           "timestamp", ma30s, ma1m, ma3m, rsi1m, 'ticks' AS source, 1 AS pri FROM ind
)
SELECT symbol, seq, bid, bid_qty, ask, ask_qty, "last", volume, vwap, low, high, change, change_pct,
       "timestamp", ma30s, ma1m, ma3m, rsi1m, source
FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY "timestamp" DESC, seq DESC, pri DESC) AS r
      FROM candidates) WHERE r = 1"""
