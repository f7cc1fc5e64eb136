"""Vehicle telemetry lines: strict parsing against the declared schema, with a
reason for every line that fails, and encoding back to JSON lines.

A good line is exactly one JSON object whose ``vehicle_id`` is a string, whose
``timestamp`` is a ``yyyy-MM-dd HH:mm:ss`` string read as UTC, and whose
``latitude``, ``longitude`` and ``speed`` are JSON numbers; all five present and
non-null, other fields ignored. The revised layout additionally accepts the
older field names ``lat`` and ``long`` and a ``yyyy-MM-ddTHH:mm:ssZ`` time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside.functions.payloads import exactly_one_value

TIME_FORM = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
ISO_Z_FORM = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z"
NUMBER_KINDS = r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL\(.*\))\z"
WRITE_TIME = "yyyy-MM-dd HH:mm:ss"

#: Field names of the revised layout and the declared names they stand for.
OLD_NAMES = {"latitude": "lat", "longitude": "long"}

POINT_SCHEMA = T.StructType([
    T.StructField("vehicle_id", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("speed", T.DoubleType()),
    T.StructField("received_ts", T.TimestampType()),
])
POINT_COLUMNS = [f.name for f in POINT_SCHEMA.fields]


def _get(v: Column, name: str, kind: str) -> Column:
    return F.try_variant_get(v, f"$.{name}", kind)


def _kind(v: Column, name: str) -> Column:
    return F.schema_of_variant(_get(v, name, "variant"))


def _utc_time(text: Column, revised: bool) -> Column:
    plain = F.when(text.rlike(TIME_FORM), F.concat(text, F.lit("Z")).try_cast("timestamp"))
    if not revised:
        return plain
    return F.coalesce(plain, F.when(text.rlike(ISO_Z_FORM), text.try_cast("timestamp")))


def with_parsed_lines(lines: DataFrame, revised: bool = False, line_col: str = "line",
                      name: str = "_t") -> DataFrame:
    """Add struct column ``name`` holding ``good``, ``reason`` (NULL when good) and
    the typed point fields (NULL unless good).

    As with playback payloads, the parse is its own projection and the result
    comes out of a one-row generator so filters on it never re-parse the line.
    """
    staged = (lines.withColumn("_text", F.coalesce(F.col(line_col), F.lit("")))
              .withColumn("_digest", F.md5(F.col("_text")))
              .withColumn("_v", F.try_parse_json(F.col("_text"))))
    v = F.col("_v")
    problems = [
        F.when(F.trim(F.col("_text")) == "", F.lit("empty line")),
        F.when(~exactly_one_value(F.col("_text"), F.col("_digest")),
               F.lit("not one complete JSON value")),
        F.when(~F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False)),
               F.lit("not a JSON object")),
    ]

    def field(declared: str) -> tuple[Column, Column]:
        """(kind, value variant) of a declared field, honouring old names."""
        kind = _kind(v, declared)
        if revised and declared in OLD_NAMES:
            old = OLD_NAMES[declared]
            use_old = kind.isNull() | (kind == "VOID")
            return (F.when(use_old, _kind(v, old)).otherwise(kind),
                    F.when(use_old, old).otherwise(declared))
        return kind, F.lit(declared)

    vid_kind, _ = field("vehicle_id")
    problems.append(F.when(vid_kind.isNull() | (vid_kind == "VOID"), F.lit("missing vehicle_id")))
    problems.append(F.when(vid_kind != "STRING", F.lit("vehicle_id is not a string")))
    ts_kind = _kind(v, "timestamp")
    ts_text = _get(v, "timestamp", "string")
    ts_value = _utc_time(ts_text, revised)
    problems.append(F.when(ts_kind.isNull() | (ts_kind == "VOID"), F.lit("missing timestamp")))
    problems.append(F.when((ts_kind != "STRING") | ts_value.isNull(),
                           F.lit("timestamp is not a UTC time string")))
    values = {}
    for declared in ("latitude", "longitude", "speed"):
        kind, source = field(declared)
        problems.append(F.when(kind.isNull() | (kind == "VOID"), F.lit(f"missing {declared}")))
        problems.append(F.when(~kind.rlike(NUMBER_KINDS), F.lit(f"{declared} is not a number")))
        if revised and declared in OLD_NAMES:
            values[declared] = F.when(source == declared, _get(v, declared, "double")) \
                .otherwise(_get(v, OLD_NAMES[declared], "double"))
        else:
            values[declared] = _get(v, declared, "double")
    staged = staged.withColumn("_reason", F.coalesce(*problems))
    good = F.col("_reason").isNull()
    parsed = F.struct(
        good.alias("good"), F.col("_reason").alias("reason"),
        F.when(good, _get(v, "vehicle_id", "string")).alias("vehicle_id"),
        F.when(good, ts_value).alias("ts"),
        *[F.when(good, values[k]).alias(k) for k in ("latitude", "longitude", "speed")])
    keep = [F.col(f"`{c}`") for c in lines.columns]
    return staged.select(*keep, F.inline(F.array(F.struct(parsed.alias(name)))))


def good_points(lines: DataFrame, revised: bool = False) -> DataFrame:
    """The typed points of the good lines, with their ``received_ts``."""
    parsed = with_parsed_lines(lines, revised)
    return parsed.where(F.col("_t.good")).select(
        "_t.vehicle_id", "_t.ts", "_t.latitude", "_t.longitude", "_t.speed", "received_ts")


def dead_letters(lines: DataFrame, revised: bool = False) -> DataFrame:
    """Every line that is not good, unchanged, with ``received_ts`` and a reason."""
    parsed = with_parsed_lines(lines, revised)
    return parsed.where(~F.col("_t.good")).select("line", "received_ts",
                                                  F.col("_t.reason").alias("reason"))


def encode_points(points: DataFrame) -> DataFrame:
    """Points to JSON lines: time to the second (UTC), coordinates rounded half
    away from zero to 6 places and speed to 2."""
    body = F.struct(
        F.col("vehicle_id"),
        F.date_format(F.col("ts"), WRITE_TIME).alias("timestamp"),
        F.round(F.col("latitude"), 6).alias("latitude"),
        F.round(F.col("longitude"), 6).alias("longitude"),
        F.round(F.col("speed"), 2).alias("speed"))
    return points.select(F.to_json(body).alias("value"))
