"""Feed jobs: stored raw lines (``ticker_frames``) to typed ticks.

The live job receives one ticker frame per line; these jobs replay the stored
lines through the same decoding so stored and live ticks agree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickdeck.functions.numeric import finite_or_null
from tickdeck.operators.clean import with_epoch_seconds
from tickdeck.operators.history import FeedHistory
from tickdeck.operators.indicators import tick_indicators as indicators
from tickdeck.schema import INDICATOR_COLUMNS, TICK_FIELDS
from tickdeck.session import new_work_dir, use_utc
from tickdeck.sources.feed import (
    decode_ticks, filter_channel, ingest_frames, last_price_value, tick_text, unwrap_frames,
)
from tickdeck.sources.tables import read_ticker_frames

INGEST_COLUMNS = ["line_id", "received_at", *TICK_FIELDS, "corrupt"]


def ticker_channel_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed lines that are ticker frames: line_id, received_at, value."""
    lines = read_ticker_frames(spark, tables_dir).select("line_id", "received_at", "value")
    return filter_channel(lines)


def frame_first_tick(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each ticker frame's first tick, as JSON text."""
    lines = read_ticker_frames(spark, tables_dir).select("line_id", "value")
    return unwrap_frames(lines, first_only=True).select("line_id", tick_text().alias("tick"))


def frame_all_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every tick of every ticker frame with its 0-based position, as JSON text."""
    lines = read_ticker_frames(spark, tables_dir).select("line_id", "value")
    return unwrap_frames(lines, first_only=False).select(
        "line_id", F.col("pos").cast("int").alias("pos"), tick_text().alias("tick"))


def tick_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every tick of every ticker frame decoded into typed fields and ``corrupt``."""
    use_utc(spark)
    lines = read_ticker_frames(spark, tables_dir).select("line_id", "value")
    elements = unwrap_frames(lines, first_only=False)
    return decode_ticks(elements.withColumn("pos", F.col("pos").cast("int")))


def finite_price_coercion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every tick element's ``last`` coerced to a finite double or NULL."""
    lines = read_ticker_frames(spark, tables_dir).select("line_id", "value")
    elements = unwrap_frames(lines, first_only=False)
    return elements.select("line_id", F.col("pos").cast("int").alias("pos"), last_price_value().alias("last_value"))


def ingest(lines: DataFrame) -> DataFrame:
    """Typed ticks of stored or streamed feed lines (``tick_ingest`` columns)."""
    return ingest_frames(lines.select("line_id", "received_at", "value")).select(*INGEST_COLUMNS)


def tick_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines to typed ticks, written as a Parquet table and read back."""
    use_utc(spark)
    path = new_work_dir(spark, "tick_ingest")
    ingest(read_ticker_frames(spark, tables_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def feed_history_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the stored lines into a dated tick history; every line's outcome and, if it gave a tick, its event date.

    A history that is loaded nightly keeps its folder, and lines it holds already are left out.
    """
    use_utc(spark)
    history = FeedHistory(spark, new_work_dir(spark, "feed_history_load"))
    history.load(read_ticker_frames(spark, tables_dir))
    return history.outcomes()


def feed_indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The live job end to end on stored lines: decode, then per-tick indicators.

    ``line_id`` orders ticks that share a time and stands in for ``seq``.
    Every decoded row counts (repeated lines too); rows without symbol or
    time are dropped. The indicator table is written and read back.
    """
    ticks = tick_ingest(spark, tables_dir)  # stored first, as the indicators read the ticks twice
    kept = ticks.where(F.col("symbol").isNotNull() & F.col("timestamp").isNotNull())
    kept = with_epoch_seconds(kept.withColumn("last", finite_or_null("last")))
    rows = indicators(kept, seq="line_id").select("line_id", *TICK_FIELDS, *INDICATOR_COLUMNS)
    path = new_work_dir(spark, "feed_indicators")
    rows.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# Reference SQL (DuckDB, over a ``ticker_frames`` view) for the jobs above,
# using DuckDB's JSON type functions for the same decoding rules.
TICKER_LINES_CTE = """
lines AS (
    SELECT line_id, received_at, value FROM ticker_frames
    WHERE json_valid(value) AND json_type(value) = 'OBJECT'
      AND json_type(value, '$.channel') = 'VARCHAR' AND json_extract_string(value, '$.channel') = 'ticker'
), elements AS (
    SELECT line_id, received_at, (i - 1)::INTEGER AS pos, json_extract(value, '$.data[' || (i - 1) || ']') AS el
    FROM (SELECT *, unnest(range(1, json_array_length(value, '$.data')::BIGINT + 1)) AS i
          FROM lines WHERE json_type(value, '$.data') = 'ARRAY')
)"""

_NUMERIC = "('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')"
_ISO_SQL = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?$"


def _double_sql(f: str) -> str:
    return (f"CASE WHEN json_type(el, '$.{f}') IN {_NUMERIC} THEN json_extract(el, '$.{f}')::DOUBLE "
            f"WHEN json_type(el, '$.{f}') = 'VARCHAR' AND json_extract_string(el, '$.{f}') IN ('NaN', 'Infinity', '-Infinity') "
            f"THEN json_extract_string(el, '$.{f}')::DOUBLE END")


_FIELD_SQL = (
    [("symbol", "CASE WHEN json_type(el, '$.symbol') = 'VARCHAR' THEN json_extract_string(el, '$.symbol') END")]
    + [(f, _double_sql(f)) for f in TICK_FIELDS[1:-1]]
    + [("timestamp", f"CASE WHEN json_type(el, '$.timestamp') = 'VARCHAR' AND "
                     f"regexp_matches(json_extract_string(el, '$.timestamp'), '{_ISO_SQL}') "
                     f"THEN try_cast(json_extract_string(el, '$.timestamp') AS TIMESTAMPTZ) END")]
)
_IS_OBJECT = "json_type(el) = 'OBJECT'"
_DECODED = ",\n       ".join(f'CASE WHEN {_IS_OBJECT} THEN {e} END AS "{f}"' for f, e in _FIELD_SQL)
_CORRUPT = (f"coalesce(NOT ({_IS_OBJECT}) OR "
            + " OR ".join(f"(json_type(el, '$.{f}') IS NOT NULL AND json_type(el, '$.{f}') <> 'NULL' AND ({e}) IS NULL)"
                          for f, e in _FIELD_SQL)
            + ", false) AS corrupt")

TICKER_CHANNEL_FILTER_SQL = f"WITH {TICKER_LINES_CTE} SELECT line_id, received_at, value FROM lines"
TICK_PARSE_SQL = f"WITH {TICKER_LINES_CTE}\nSELECT line_id, pos,\n       {_DECODED},\n       {_CORRUPT}\nFROM elements"
TICK_INGEST_SQL = (f"WITH {TICKER_LINES_CTE}\nSELECT line_id, received_at,\n       {_DECODED},\n       {_CORRUPT}\n"
                   f"FROM elements WHERE pos = 0 AND {_IS_OBJECT}")
_PLAIN_DECIMAL_SQL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
FEED_HISTORY_LOAD_SQL = f"""WITH judged AS (
    SELECT line_id, CASE WHEN json_valid(value) THEN value END AS v FROM ticker_frames
), firsts AS (SELECT line_id, v, CASE WHEN json_type(v, '$.data') = 'ARRAY' THEN json_extract(v, '$.data[0]') END AS el FROM judged
), decoded AS (SELECT line_id, v, el, {_DECODED} FROM firsts
), outcomes AS (
    SELECT line_id, "timestamp", CASE
        WHEN v IS NULL OR json_type(v) <> 'OBJECT' THEN 'UNREADABLE'
        WHEN coalesce(json_type(v, '$.channel') <> 'VARCHAR' OR json_extract_string(v, '$.channel') <> 'ticker', true) THEN 'OTHER CHANNEL'
        WHEN coalesce(json_type(el) <> 'OBJECT', true) THEN 'NO TICK'
        WHEN symbol IS NULL OR "timestamp" IS NULL THEN 'NO KEY'
        WHEN "last" IS NULL OR NOT isfinite("last") THEN 'INVALID PAYLOAD' ELSE 'LIVE' END AS outcome
    FROM decoded
)
SELECT line_id, outcome, CASE WHEN outcome = 'LIVE' THEN ("timestamp" AT TIME ZONE 'UTC')::DATE END AS event_date FROM outcomes"""
FINITE_PRICE_COERCION_SQL = f"""WITH {TICKER_LINES_CTE}, raw AS (
    SELECT line_id, pos,
        CASE WHEN json_type(el, '$.last') IN {_NUMERIC} THEN json_extract(el, '$.last')::DOUBLE
             WHEN json_type(el, '$.last') = 'VARCHAR' AND regexp_matches(trim(json_extract_string(el, '$.last')), '{_PLAIN_DECIMAL_SQL}')
             THEN try_cast(trim(json_extract_string(el, '$.last')) AS DOUBLE) END AS v
    FROM elements
)
SELECT line_id, pos, CASE WHEN isfinite(v) THEN v END AS last_value FROM raw"""
