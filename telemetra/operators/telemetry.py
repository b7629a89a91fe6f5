"""Typed telemetry: Kafka records decoded into ``topic, data1..data10, ts``.

A record is *good* when its value is one UTF-8 JSON object with no repeated
member names whose ``data1``..``data10`` members (exact, case-sensitive names) are
absent, null or convertible to INT. ``topic`` is the string member ``topic`` (the
device path the bridge added), ``ts`` the record timestamp. Bad records get the
first reason that applies, so they can be quarantined instead of failing a job
or vanishing silently.

Two conversion modes:

* coercing (default) - JSON integers, fractions truncated toward zero, and
  strings holding a decimal integer are accepted;
* strict - only JSON integers are accepted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from telemetra.functions import payloads as P
from telemetra.operators.rows import select_where
from telemetra.sources.kafka import DEVICE_ROUTE_PREFIX
from telemetra.sources.schemas import READING_COLUMNS

# Quarantine reasons, in the order they are tested.
NULL_VALUE = "null_value"
NOT_UTF8 = "not_utf8"
NOT_JSON = "not_json"
NOT_OBJECT = "not_object"
REPEATED_MEMBER = "repeated_member"
BAD_FIELD = "bad_field"

TELEMETRY_COLUMNS = ["topic", *READING_COLUMNS, "ts"]

# Members a typed record is read for, each kept with its JSON type, plus a column
# that receives the text of records the strict parser rejects.
_CORRUPT = "_corrupt"
_MEMBER_STRUCT = T.StructType(
    [T.StructField("topic", T.VariantType())]
    + [T.StructField(c, T.VariantType()) for c in READING_COLUMNS]
    + [T.StructField(_CORRUPT, T.StringType())])
RECORD_ID_COLUMNS = ["kafka_topic", "partition", "offset"]


def decode_records(records: DataFrame, strict: bool = False) -> DataFrame:
    """Every record with its typed columns and ``bad_reason`` (NULL when good).

    Output: ``kafka_topic, partition, offset, value, ts, topic, data1..data10,
    bad_reason``; the typed columns are NULL for bad records. Kafka's own
    ``topic`` column is renamed ``kafka_topic`` before the payload is expanded.
    """
    convert = P.strict_int if strict else P.coerce_int
    base = records.select(
        F.col("topic").alias("kafka_topic"), "partition", "offset", "value",
        F.col("timestamp").alias("ts"),
        P.utf8_text("value").alias("_text"),
    )
    trimmed = base.select("*", P.trimmed("_text").alias("_t"))
    # Only the declared members are materialised; the key list gives object-ness
    # and repeated names without building the other members.
    parsed = trimmed.select(
        "*", F.json_object_keys("_t").alias("_keys"),
        F.from_json("_t", _MEMBER_STRUCT, {**P.STRICT_JSON_OPTIONS,
                                           "columnNameOfCorruptRecord": _CORRUPT}).alias("_s"))
    # The parser also refuses names repeated inside a member, which only matter for the members' types.
    failed = F.col("_s").getField(_CORRUPT).isNotNull() & F.col("_keys").isNotNull() & P.strictly_valid("_t")
    reread = F.from_json(P.declared_members("_t", _MEMBER_STRUCT.names[:-1]), _MEMBER_STRUCT,
                         {**P.STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": _CORRUPT})
    parsed = parsed.withColumn("_s", F.when(failed, reread).otherwise(F.col("_s")))
    members = parsed.select(
        "*",
        P.is_single_object("_t", "_keys", F.col("_s").getField(_CORRUPT).isNull()).alias("_is_object"),
        (F.size("_keys") != F.size(F.array_distinct("_keys"))).alias("_repeated"),
        F.when(F.schema_of_variant(F.col("_s.topic")) == "STRING",
               F.variant_get(F.col("_s.topic"), "$", "string")).alias("_topic"),
        *[F.col("_s").getField(c).alias(f"_x_{c}") for c in READING_COLUMNS],
    )
    # Each member's JSON type is computed once and read by the conversion.
    typed_members = members.select(
        "*", *[P.member_type(F.col(f"_x_{c}")).alias(f"_ty_{c}") for c in READING_COLUMNS])
    converted = typed_members.select(
        "*", *[convert(F.col(f"_x_{c}"), F.col(f"_ty_{c}")).alias(f"_v_{c}") for c in READING_COLUMNS])
    fields_ok = F.lit(True)
    for c in READING_COLUMNS:
        fields_ok = fields_ok & P.int_member_ok(F.col(f"_x_{c}"), F.col(f"_v_{c}"))
    reason = (F.when(F.col("value").isNull(), F.lit(NULL_VALUE))
              .when(F.col("_text").isNull(), F.lit(NOT_UTF8))
              .when(~F.col("_is_object"),
                    F.when(P.is_other_json("_t"), F.lit(NOT_OBJECT))
                    .otherwise(F.lit(NOT_JSON)))
              .when(F.col("_repeated"), F.lit(REPEATED_MEMBER))
              .when(~fields_ok, F.lit(BAD_FIELD)))
    flagged = converted.select("*", reason.alias("bad_reason"))
    good = F.col("bad_reason").isNull()
    return flagged.select(
        *RECORD_ID_COLUMNS, "value", "ts",
        F.when(good, F.col("_topic")).alias("topic"),
        *[F.when(good, F.col(f"_v_{c}")).alias(c) for c in READING_COLUMNS],
        "bad_reason",
    )


def decoded_view(records: DataFrame, strict: bool = False) -> DataFrame:
    """One row per record: ids, typed columns and an ``is_bad`` flag."""
    d = decode_records(records, strict=strict)
    return d.select(*RECORD_ID_COLUMNS, "topic", *READING_COLUMNS,
                    F.col("bad_reason").isNotNull().alias("is_bad"))


def device_records(records: DataFrame, route_prefix: str = DEVICE_ROUTE_PREFIX) -> DataFrame:
    """Records of the device routes only (pushed down to the scan)."""
    return records.where(F.col("topic").startswith(route_prefix))


def typed_telemetry(records: DataFrame, keep_ids: bool = False, strict: bool = False,
                    route_prefix: str | None = DEVICE_ROUTE_PREFIX) -> DataFrame:
    """Good device-route records as typed telemetry, repeats kept.

    With ``keep_ids`` the Kafka coordinates (``kafka_topic, partition, offset``)
    come first, for jobs that must break ties or deduplicate replays.
    """
    src = device_records(records, route_prefix) if route_prefix else records
    d = decode_records(src, strict=strict)
    cols = (RECORD_ID_COLUMNS if keep_ids else []) + TELEMETRY_COLUMNS
    return select_where(d, F.col("bad_reason").isNull(), cols)


def quarantine(records: DataFrame, route_prefix: str | None = DEVICE_ROUTE_PREFIX) -> DataFrame:
    """Device-route records the coercing decode rejects, with the raw value and reason."""
    src = device_records(records, route_prefix) if route_prefix else records
    d = decode_records(src)
    return select_where(d, F.col("bad_reason").isNotNull(),
                        [*RECORD_ID_COLUMNS, "value", F.col("bad_reason").alias("reason")])


def split_good_bad(records: DataFrame, strict: bool = False,
                   route_prefix: str | None = DEVICE_ROUTE_PREFIX) -> tuple[DataFrame, DataFrame]:
    """Typed rows and the quarantined rest, from one decode."""
    src = device_records(records, route_prefix) if route_prefix else records
    d = decode_records(src, strict=strict)
    good = select_where(d, F.col("bad_reason").isNull(), [*RECORD_ID_COLUMNS, *TELEMETRY_COLUMNS])
    bad = select_where(d, F.col("bad_reason").isNotNull(),
                       [*RECORD_ID_COLUMNS, "value", F.col("bad_reason").alias("reason")])
    return good, bad


def assert_decodes(records: DataFrame, strict: bool = False) -> DataFrame:
    """Typed rows, failing the job at the first bad record (the fail-fast option)."""
    d = decode_records(records, strict=strict)
    checked = d.select("*", F.when(F.col("bad_reason").isNotNull(), F.raise_error(
        F.concat(F.lit("bad record at "), F.col("kafka_topic"), F.lit("/"),
                 F.col("partition").cast("string"), F.lit("/"), F.col("offset").cast("string"),
                 F.lit(": "), F.col("bad_reason")))).alias("_check"))
    return checked.where(F.col("_check").isNull()).select(*TELEMETRY_COLUMNS)
