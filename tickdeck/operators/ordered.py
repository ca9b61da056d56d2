"""Per-symbol ordered work, split by time so one busy symbol is not one task.

Trailing frames and "previous tick" values need each symbol's ticks in order.
Partitioning by symbol alone puts a hot symbol (a third of all rows) into one
task. Instead rows are partitioned by ``(symbol, time bucket)`` and each bucket
receives what it needs from earlier buckets:

- halo rows: copies of the previous bucket's ticks in its last ``halo`` seconds,
  so trailing frames of up to ``halo`` seconds see every tick they cover;
- one anchor row: the symbol's latest tick before the halo, however old, so the
  first rows of a bucket find their predecessor.

The anchors come from a small per-bucket table (two rows per symbol and
bucket), ordered per symbol with a window over buckets only. Results are exact:
the copies and anchors are marked by ``_role`` and dropped after the windows.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

OWN, HALO, ANCHOR = 0, 1, 2

DEFAULT_BUCKET_SECONDS = 600

_SEQ_SHIFT = Decimal(2 ** 63)
_KEY_BASE = Decimal(10 ** 20)


def _dec(value: Decimal):
    return F.lit(value).cast("decimal(38,0)")


def order_key(ts: str, seq: str):
    """(timestamp, seq) as one ``decimal(38,0)`` that sorts the same way.

    Lets "row with the greatest (timestamp, seq)" run as ``max_by`` with a
    primitive ordering, which Spark aggregates in a hash table map-side
    instead of sorting every row.
    """
    micros = F.unix_micros(F.col(ts)).cast("decimal(38,0)")
    return (micros * _dec(_KEY_BASE) + F.col(seq).cast("decimal(38,0)") + _dec(_SEQ_SHIFT)).cast("decimal(38,0)")


def key_timestamp(key):
    """The timestamp encoded in an ``order_key``."""
    return F.timestamp_micros(F.floor(key / _dec(_KEY_BASE)).cast("long"))


def key_seq(key):
    """The sequence number encoded in an ``order_key``."""
    micros = F.floor(key / _dec(_KEY_BASE)).cast("decimal(38,0)")
    return (key - micros * _dec(_KEY_BASE) - _dec(_SEQ_SHIFT)).cast("long")


def with_lookback(df: DataFrame, key: str, sec: str, ts: str, seq: str, carry: list[str],
                  bucket_seconds: int = DEFAULT_BUCKET_SECONDS, halo: int = 0) -> DataFrame:
    """Rows of ``df`` plus halo copies and anchors, with ``_bucket`` and ``_role``.

    Rows of a symbol are ordered by ``(ts, seq)``, which must agree with
    ``sec`` (whole seconds of ``ts``). ``halo`` is the longest trailing frame
    in seconds. Anchor rows carry the key, order and ``carry`` columns (what
    later ``lag`` calls read); their other columns are NULL.
    """
    if bucket_seconds < halo or bucket_seconds <= 0:
        raise ValueError("bucket_seconds must be positive and at least the halo")
    bucket = F.floor(F.col(sec) / F.lit(bucket_seconds))
    t = df.withColumn("_bucket", bucket)
    halo_start = (F.col("_bucket") + 1) * F.lit(bucket_seconds) - F.lit(halo)
    before_halo = F.col(sec) < halo_start
    k = order_key(ts, seq)
    pre_k = F.when(before_halo, k)

    per_bucket = t.groupBy(key, "_bucket").agg(
        F.max(k).alias("_lk"),
        *[F.max_by(F.col(c), k).alias(f"_l_{c}") for c in carry],
        F.max(pre_k).alias("_pk"),
        *[F.max_by(F.col(c), pre_k).alias(f"_p_{c}") for c in carry],
    )
    w = Window.partitionBy(key).orderBy("_bucket")
    last_row = F.struct(F.col("_lk").alias("k"), *[F.col(f"_l_{c}").alias(c) for c in carry])
    pre_row = F.when(F.col("_pk").isNotNull(),
                     F.struct(F.col("_pk").alias("k"), *[F.col(f"_p_{c}").alias(c) for c in carry]))
    anchor = F.when(
        F.lag("_bucket").over(w) == F.col("_bucket") - 1,
        F.coalesce(F.lag(pre_row).over(w), F.lag(last_row, 2).over(w)),
    ).otherwise(F.lag(last_row).over(w))
    anchors = (
        per_bucket.select(key, "_bucket", anchor.alias("_a"))
        .where(F.col("_a").isNotNull())
        .select(key, "_bucket",
                key_timestamp(F.col("_a.k")).alias(ts), key_seq(F.col("_a.k")).alias(seq),
                *[F.col(f"_a.{c}").alias(c) for c in carry], F.lit(ANCHOR).alias("_role"))
        .withColumn(sec, F.unix_seconds(F.col(ts)))
    )

    if halo > 0:
        shift = F.explode(
            F.when(F.col(sec) >= halo_start, F.array(F.lit(OWN), F.lit(HALO))).otherwise(F.array(F.lit(OWN)))
        )
        rows = (
            t.withColumn("_role", shift)
            .withColumn("_bucket", F.col("_bucket") + F.col("_role"))
        )
    else:
        rows = t.withColumn("_role", F.lit(OWN))
    return rows.unionByName(anchors, allowMissingColumns=True)


def own_rows(df: DataFrame) -> DataFrame:
    """Drop the halo copies and anchors added by ``with_lookback``."""
    return df.where(F.col("_role") == OWN).drop("_role", "_bucket")


def with_position(df: DataFrame, key: str, sec: str, ts: str, seq: str,
                  bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Add ``_pos``: how many rows of the same ``key`` come before this one by ``(ts, seq)``.

    Rows are ranked within time buckets; the rows of earlier buckets come from
    a table with one row per key and bucket.
    """
    t = df.withColumn("_bucket", F.floor(F.col(sec) / F.lit(bucket_seconds)))
    earlier = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = (t.groupBy(key, "_bucket").agg(F.count("*").alias("_n"))
              .select(key, "_bucket", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")))
    in_bucket = Window.partitionBy(key, "_bucket").orderBy(ts, seq)
    return (t.join(before, [key, "_bucket"])
            .withColumn("_pos", F.col("_before") + F.row_number().over(in_bucket) - 1).drop("_before", "_bucket"))
