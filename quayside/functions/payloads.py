"""Playback event payloads: decoding, validation and encoding as column
expressions, valid on batch and streaming DataFrames alike.

A payload is valid when its UTF-8 text is exactly one JSON object (white space
around it allowed) whose present fields have the declared JSON types. Spark's
JSON readers stop after the first complete value and ignore whatever follows,
so "exactly one" is checked by wrapping the text as
``[<text>,"<md5 of text>"]``: that is a two-element array ending in the digest
only when nothing follows the object (text cannot contain its own digest).
Field types are read from the parsed VARIANT value, which keeps JSON's own
types (a string "12" stays a string, unlike ``from_json``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Payload fields and their declared types, in the producer's order.
STRING_FIELDS = ("event_id", "user_id", "session_id", "content_id", "event_type",
                 "device_type", "quality", "previous_quality", "error_code")
INTEGER_FIELDS = ("position_seconds", "seek_to_seconds", "buffer_duration_ms")
TIME_FIELD = "timestamp"

#: The eight event types, and the type-specific fields each carries.
EVENT_TYPES = ("play", "pause", "resume", "seek", "buffer", "quality_change", "error",
               "complete")
TYPE_SPECIFIC_FIELDS = {
    "position_seconds": ("play", "resume", "seek"),
    "seek_to_seconds": ("seek",),
    "buffer_duration_ms": ("buffer",),
    "previous_quality": ("quality_change",),
    "error_code": ("error",),
}

ISO_UTC_FORM = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z\z"
ISO_UTC_WRITE = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"

DECODED_COLUMNS = ("event_id", "user_id", "session_id", "content_id", "event_type",
                   "event_ts", "device_type", "quality", "position_seconds",
                   "seek_to_seconds", "buffer_duration_ms", "previous_quality",
                   "error_code")

PLAYBACK_SCHEMA = T.StructType(
    [T.StructField(f, T.StringType()) for f in STRING_FIELDS[:5]]
    + [T.StructField("event_ts", T.TimestampType())]
    + [T.StructField(f, T.StringType()) for f in ("device_type", "quality")]
    + [T.StructField(f, T.IntegerType()) for f in INTEGER_FIELDS]
    + [T.StructField(f, T.StringType()) for f in ("previous_quality", "error_code")])


def payload_text(data: Column) -> Column:
    """The payload as text, or NULL when it is not valid UTF-8."""
    return F.try_validate_utf8(data.cast("string"))


#: Lead character of escapes in archived lines; followed by ``n`` for a line feed
#: and by ``0`` for itself.
LINE_ESCAPE = "\x10"


def archive_line(data: Column) -> Column:
    """The payload's bytes as one line of text, valid UTF-8 or not."""
    escaped = F.replace(data.cast("string"), F.lit(LINE_ESCAPE), F.lit(f"{LINE_ESCAPE}0"))
    return F.replace(escaped, F.lit("\n"), F.lit(f"{LINE_ESCAPE}n"))


def archived_payload(line: Column) -> Column:
    """The payload text that ``archive_line`` wrote."""
    broken = F.replace(line, F.lit(f"{LINE_ESCAPE}n"), F.lit("\n"))
    return F.replace(broken, F.lit(f"{LINE_ESCAPE}0"), F.lit(LINE_ESCAPE))


def exactly_one_value(text: Column, digest: Column) -> Column:
    """True when ``text`` is one complete JSON value with nothing after it;
    ``digest`` is ``md5(text)``."""
    wrapped = F.concat(F.lit("["), text, F.lit(',"'), digest, F.lit('"]'))
    return (F.coalesce(F.json_array_length(wrapped) == 2, F.lit(False))
            & F.coalesce(F.get_json_object(wrapped, "$[1]") == digest, F.lit(False)))


def _kind(v: Column, name: str) -> Column:
    """JSON type of field ``name`` of object ``v``: STRING, BIGINT, VOID (null)...;
    NULL when the field is absent."""
    return F.schema_of_variant(F.try_variant_get(v, f"$.{name}", "variant"))


def _string_ok(v: Column, name: str) -> Column:
    return F.coalesce(_kind(v, name).isin("STRING", "VOID"), F.lit(True))


def _integer_ok(v: Column, name: str) -> Column:
    kind = _kind(v, name)
    fits = F.try_variant_get(v, f"$.{name}", "int").isNotNull()
    return F.coalesce((kind == "VOID") | (kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT")
                                          & fits), F.lit(True))


def _time_value(v: Column) -> Column:
    s = F.try_variant_get(v, f"$.{TIME_FIELD}", "string")
    return F.when(s.rlike(ISO_UTC_FORM), s.try_cast("timestamp"))


def _time_ok(v: Column) -> Column:
    kind = _kind(v, TIME_FIELD)
    return F.coalesce((kind == "VOID") | ((kind == "STRING") & _time_value(v).isNotNull()),
                      F.lit(True))


def with_decoded(df: DataFrame, data_col: str = "data", name: str = "_p") -> DataFrame:
    """Add struct column ``name`` with ``valid`` and the typed payload fields
    (all NULL unless valid) decoded from binary column ``data_col``.

    The text, its digest and its parsed value are separate projections, so each
    is computed once per row however often the checks refer to it. The decoded
    struct is emitted through a one-row ``inline`` generator: Catalyst pushes a
    filter below a projection by copying the projected expression into the
    filter, which would re-parse the payload for every use of ``valid``;
    it cannot push a filter on a generator's output below the generator.
    """
    staged = (df.withColumn("_text", payload_text(F.col(data_col)))
              .withColumn("_digest", F.md5(F.col("_text")))
              .withColumn("_v", F.try_parse_json(F.col("_text"))))
    v = F.col("_v")
    checks = [(exactly_one_value(F.col("_text"), F.col("_digest")),
               "not one complete JSON value"),
              (F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False)),
               "not a JSON object")]
    checks += [(_string_ok(v, f), f"{f} is not a string") for f in STRING_FIELDS]
    checks += [(_integer_ok(v, f), f"{f} is not an integer") for f in INTEGER_FIELDS]
    checks.append((_time_ok(v), "timestamp is not an ISO-8601 UTC time"))
    reason = F.coalesce(*[F.when(~ok, F.lit(why)) for ok, why in checks])
    staged = staged.withColumn("_reason", reason).withColumn("_valid", F.col("_reason").isNull())
    fields = []
    for field in DECODED_COLUMNS:
        if field == "event_ts":
            value = _time_value(v)
        elif field in INTEGER_FIELDS:
            value = F.try_variant_get(v, f"$.{field}", "int")
        else:
            value = F.try_variant_get(v, f"$.{field}", "string")
        fields.append(F.when(F.col("_valid"), value).alias(field))
    decoded = F.struct(F.col("_valid").alias("valid"), *fields,
                       F.col("_reason").alias("reason"))
    keep = [F.col(f"`{c}`") for c in df.columns]
    return staged.select(*keep, F.inline(F.array(F.struct(decoded.alias(name)))))


def decode_records(records: DataFrame, unknown_type: str = "unknown") -> DataFrame:
    """Stream records with their payload decoded into typed columns.

    Keeps ``partition_key``, ``shard_id``, ``seq`` and ``arrival_ts``; an absent,
    null or unreadable event type becomes ``unknown_type``.
    """
    d = with_decoded(records.select("partition_key", "shard_id", "seq", "arrival_ts", "data"))
    cols = [F.col("_p.valid").alias("valid")]
    for field in DECODED_COLUMNS:
        c = F.col(f"_p.{field}")
        if field == "event_type":
            c = F.coalesce(c, F.lit(unknown_type))
        cols.append(c.alias(field))
    return d.select("partition_key", "shard_id", "seq", "arrival_ts", *cols)


def latency_ms(processed: Column, arrival: Column) -> Column:
    """Whole milliseconds from arrival to processing, truncated toward zero."""
    micros = F.unix_micros(processed) - F.unix_micros(arrival)
    return ((micros - micros % 1000) / 1000).cast("long")


def encode_playback(events: DataFrame) -> DataFrame:
    """Typed playback events to ``partition_key`` and UTF-8 JSON ``data``.

    Type-specific fields appear only for the types that carry them; NULL values
    are omitted (``to_json`` drops NULL struct fields). Times are written as
    ISO-8601 with microseconds and ``Z``.
    """
    etype = F.col("event_type")
    fields = [F.col(f) for f in ("event_id", "user_id", "session_id", "content_id")]
    fields.append(etype)
    fields.append(F.date_format(F.col("event_ts"), ISO_UTC_WRITE).alias("timestamp"))
    fields += [F.col("device_type"), F.col("quality")]
    for name, types in TYPE_SPECIFIC_FIELDS.items():
        fields.append(F.when(etype.isin(*types), F.col(name)).alias(name))
    body = F.to_json(F.struct(*fields))
    return events.select(F.col("user_id").alias("partition_key"),
                         F.encode(body, "UTF-8").alias("data"))
