"""Raw feed lines to typed ticks.

A feed line is one JSON frame ``{"channel": ..., "type": ..., "data": [tick, ...]}``.
Only ticker frames carry ticks; heartbeats, status frames, subscription replies
and unreadable lines are dropped. Each tick is decoded with the fixed tick
schema (never inferred), by the JSON type of every field:

- ``symbol`` must be a JSON string and is kept exactly.
- The eleven doubles take JSON numbers (integers widen); the strings "NaN",
  "Infinity" and "-Infinity" give those values; other values give NULL.
- ``timestamp`` takes ISO 8601 text: date, 'T' or one space, time, 0 to 6
  fraction digits, an optional 'Z' or +hh:mm offset (none means UTC).
- ``corrupt`` is true when a present, non-null field could not be decoded, or
  when the element is not a JSON object.

Lines are parsed once into Spark's VARIANT type, which keeps the JSON type of
every value, so the rules above are plain column expressions on executors.
The functions take any DataFrame with a ``value`` text column, batch or stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickdeck.functions.numeric import finite_from_text, finite_or_null, is_finite
from tickdeck.schema import TICK_DOUBLES, TICK_FIELDS

TICKER_CHANNEL = "ticker"

_NUMBER_TYPE = r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL)"
_SPECIAL_DOUBLES = ["NaN", "Infinity", "-Infinity"]
_ISO_8601 = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?\z"


def read_lines(spark: SparkSession, path: str, streaming: bool = False) -> DataFrame:
    """Newline-delimited text files as one ``value`` column, batch or stream."""
    reader = spark.readStream if streaming else spark.read
    return reader.format("text").load(path)


def _parsed_lines(lines: DataFrame, value: str) -> DataFrame:
    """All lines with their JSON object as VARIANT column ``_line``, NULL unless the line is exactly one object.

    The parser stops after the first value, whatever follows. Each line is
    therefore read as the first of two elements of an array, the second being
    a hash of the line: text behind the object would end the array early or
    take the place of the hash. Passing the value through ``explode`` keeps the
    optimizer from repeating the parse in every later column.
    """
    mark = F.xxhash64(value)
    both = F.try_parse_json(F.concat(F.lit("["), F.col(value), F.lit(","), mark.cast("string"), F.lit("]")))
    parsed = lines.select("*", F.explode(F.array(both)).alias("_both"))
    first = F.try_variant_get("_both", "$[0]", "variant")
    whole = (F.try_variant_get("_both", "$[1]", "bigint") == mark) & _type(first).startswith("OBJECT")
    return parsed.select(*lines.columns, F.explode(F.array(F.when(whole, first))).alias("_line"))


def _parsed_frames(lines: DataFrame, channel: str, value: str) -> DataFrame:
    """The lines that are frames of ``channel``, with their JSON as VARIANT column ``_line``."""
    return _parsed_lines(lines, value).where(_is_channel(channel))


def _is_channel(channel: str) -> Column:
    return F.coalesce(F.try_variant_get("_line", "$.channel", "string") == F.lit(channel), F.lit(False))


def filter_channel(lines: DataFrame, channel: str = TICKER_CHANNEL, value: str = "value") -> DataFrame:
    """Keep the lines that are frames of ``channel``; other columns unchanged.

    A frame is a complete JSON object whose top-level ``channel`` is exactly
    ``channel``. Unreadable, truncated and empty lines are dropped.
    """
    return _parsed_frames(lines, channel, value).drop("_line")


def unwrap_frames(lines: DataFrame, first_only: bool = True, value: str = "value",
                  channel: str = TICKER_CHANNEL) -> DataFrame:
    """One row per tick element of each frame of ``channel``, as VARIANT column ``tick_v``.

    ``first_only`` keeps element 0 and discards the rest; otherwise every
    element is kept with its 0-based ``pos``. Frames whose data is missing,
    null, not an array or empty give no row.
    """
    keep = [c for c in lines.columns if c != value]
    data = F.try_variant_get("_line", "$.data", "array<variant>")
    if first_only:
        data = F.slice(data, 1, 1)
    return _parsed_frames(lines, channel, value).select(*keep, F.posexplode(data).alias("pos", "tick_v"))


def tick_text(tick_v: str = "tick_v") -> Column:
    """A tick element back as JSON text (key order may differ from the line)."""
    return F.to_json(F.col(tick_v))


_FIELDS_AS_VARIANTS = "struct<" + ", ".join(f"`{name}`: variant" for name in TICK_FIELDS) + ">"


def _fields(tick_v: Column) -> Column:
    """The 13 tick fields of an element as VARIANT values in one struct.

    NULL when the element is not a JSON object; an absent field is NULL and a
    JSON null is a VARIANT null. Unknown fields are never touched.
    """
    return F.try_variant_get(tick_v, "$", _FIELDS_AS_VARIANTS)


def _type(v: Column) -> Column:
    return F.schema_of_variant(v)


def _decode_double(v: Column) -> Column:
    t = _type(v)
    text = F.try_variant_get(v, "$", "string")
    return (
        F.when(t.rlike(_NUMBER_TYPE), F.try_variant_get(v, "$", "double"))
        .when((t == "STRING") & text.isin(*_SPECIAL_DOUBLES), text.cast("double"))
    )


def _decode_symbol(v: Column) -> Column:
    return F.when(_type(v) == "STRING", F.try_variant_get(v, "$", "string"))


def _decode_timestamp(v: Column) -> Column:
    text = F.try_variant_get(v, "$", "string")
    return F.when((_type(v) == "STRING") & text.rlike(_ISO_8601), text.try_cast("timestamp"))


def _present(v: Column) -> Column:
    return v.isNotNull() & ~F.is_variant_null(v)


def decode_ticks(elements: DataFrame, tick_v: str = "tick_v") -> DataFrame:
    """Decode VARIANT tick elements into the 13 typed fields and ``corrupt``.

    Keeps the other columns of ``elements`` (``line_id``, ``pos`` ...) first.
    """
    keep = [c for c in elements.columns if c != tick_v]
    split = elements.select(*keep, _fields(F.col(tick_v)).alias("_f"))
    field = {name: F.col(f"_f.`{name}`") for name in TICK_FIELDS}
    decoded = {"symbol": _decode_symbol(field["symbol"])}
    decoded.update({name: _decode_double(field[name]) for name in TICK_DOUBLES})
    decoded["timestamp"] = _decode_timestamp(field["timestamp"])
    lost = [(_present(field[name]) & decoded[name].isNull()) for name in TICK_FIELDS]
    any_lost = lost[0]
    for c in lost[1:]:
        any_lost = any_lost | c
    is_object = F.col("_f").isNotNull()
    corrupt = ~is_object | F.coalesce(any_lost, F.lit(False))
    return split.select(
        *keep,
        *[decoded[name].alias(name) for name in TICK_FIELDS],
        corrupt.alias("corrupt"),
    )


def parse_ticks(lines: DataFrame, value: str = "value") -> DataFrame:
    """Each line a single tick object (as the relay sends them) -> typed fields.

    An empty or unparsable line gives all-NULL fields.
    """
    keep = [c for c in lines.columns if c != value]
    return decode_ticks(lines.select(*keep, F.try_parse_json(F.col(value)).alias("tick_v")))


def tick_elements(lines: DataFrame, value: str = "value") -> DataFrame:
    """The first tick of each ticker frame whose data begins with a JSON object, as VARIANT column ``tick_v``."""
    first = unwrap_frames(lines, first_only=True, value=value)
    return first.where(_fields(F.col("tick_v")).isNotNull()).drop("pos")


def ingest_frames(lines: DataFrame, value: str = "value") -> DataFrame:
    """The live ingest: ticker frames -> first tick -> typed tick with ``corrupt``.

    A line gives a row only when its first data element is a JSON object.
    """
    return decode_ticks(tick_elements(lines, value))


LIVE, INVALID_PAYLOAD = "LIVE", "INVALID PAYLOAD"
UNREADABLE, OTHER_CHANNEL, NO_TICK, NO_KEY = "UNREADABLE", "OTHER CHANNEL", "NO TICK", "NO KEY"


def judged_lines(lines: DataFrame, value: str = "value", channel: str = TICKER_CHANNEL) -> DataFrame:
    """Every line with its first tick's typed fields, ``corrupt`` and ``outcome``; no line is dropped.

    ``outcome`` is the first that applies: UNREADABLE (not exactly one JSON
    object), OTHER CHANNEL, NO TICK (``data`` does not begin with an object), NO KEY
    (no symbol or event time), INVALID PAYLOAD (no finite ``last``) or LIVE.
    Fields are NULL where there is no tick.
    """
    first = F.get(F.try_variant_get("_line", "$.data", "array<variant>"), F.lit(0))
    parsed = _parsed_lines(lines, value).select(
        *lines.columns, F.col("_line").isNotNull().alias("_whole"), _is_channel(channel).alias("_own"),
        F.when(_is_channel(channel), first).alias("tick_v"))
    has_tick = _fields(F.col("tick_v")).isNotNull()
    rows = decode_ticks(parsed.withColumn("_tick", has_tick))
    outcome = (F.when(~F.col("_whole"), UNREADABLE).when(~F.col("_own"), OTHER_CHANNEL).when(~F.col("_tick"), NO_TICK)
               .when(F.col("symbol").isNull() | F.col("timestamp").isNull(), NO_KEY)
               .when(~is_finite("last"), INVALID_PAYLOAD).otherwise(LIVE))
    return rows.withColumn("outcome", outcome).drop("_whole", "_own", "_tick")


def last_price_value(tick_v: str = "tick_v") -> Column:
    """The element's ``last`` coerced to a finite double, else NULL.

    JSON numbers and plain decimal text count; null, absent, booleans,
    objects, arrays, blank text, NaN, infinities and overflow give NULL.
    """
    v = F.try_variant_get(F.col(tick_v), "$.last", "variant")
    t = _type(v)
    number = F.when(t.rlike(_NUMBER_TYPE), F.try_variant_get(v, "$", "double"))
    text = F.when(t == "STRING", finite_from_text(F.try_variant_get(v, "$", "string")))
    return finite_or_null(F.coalesce(number, text))
