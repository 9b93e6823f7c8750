"""Search ingestion: topic records to typed search events, with a quarantine.

A search record is valid when its value is non-null, non-empty, valid UTF-8
and exactly one JSON object whose ``query`` is a string and whose
``timestamp`` is absent, null, an integer, or a string of an optional minus
sign and digits. Field names match case-sensitively; other fields are
ignored. Every other record is rejected with the first reason that applies.

Parsing happens per record inside the JVM (``try_parse_json`` into a
variant), so it is a narrow projection; deduplication is left to the caller,
after it has projected to the columns it needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamlens.sources.topics import decode_utf8

# Rejection reasons, in the order they are tested.
REJECT_REASONS = ["null_value", "empty_value", "bad_utf8", "bad_json", "not_object",
                  "bad_timestamp", "missing_query"]

EVENT_COLUMNS = ["partition_id", "log_offset", "msg_key", "ts", "payload_ts", "user_id",
                 "query", "hint_product_id", "hint_description"]


def _field(payload: Column, path: str, sql_type: str) -> Column:
    return F.try_variant_get(payload, path, sql_type)


def _kind(payload: Column, path: str) -> Column:
    """Type name of a JSON field (``STRING``, ``BIGINT``, ``VOID`` for null), null when absent."""
    return F.schema_of_variant(F.variant_get(payload, path, "variant"))


def parse_search_records(records: DataFrame, text_fields: tuple[str, ...] = ()) -> DataFrame:
    """Parse every record; keeps all input rows and adds ``reason`` (null when valid).

    Output columns: topic, partition_id, log_offset, msg_key (text),
    msg_value (raw bytes), ts, payload_ts, user_id, query, hint_present,
    hint_product_id, hint_description, reason; then the ``text_fields`` of the
    payload, each null unless the value is one JSON object that holds it as text.

    The typed columns come out of a one-row generator over the parsed
    payload. Filters on them (validity, empty queries) therefore stay above
    the parse instead of being pushed below it with the parse inlined, so
    each record is parsed exactly once.
    """
    # A repeated field name is valid JSON, whoever built the session.
    records.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    text = F.col("msg_value").cast("string")
    step = records.select(
        "topic", "partition_id", "log_offset", "msg_value",
        decode_utf8("msg_key").alias("msg_key"),
        F.col("record_ts").alias("ts"),
        F.is_valid_utf8(text).alias("_utf8"),
        # One complete JSON text: it parses, and wrapped in brackets it is an
        # array of exactly one element, and wrapped as a field it still is an
        # object (so no trailing content follows it, brackets included).
        F.try_parse_json(text).alias("_json"),
        F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))).alias("_n"),
        F.json_object_keys(F.concat(F.lit('{"v":'), text, F.lit("}"))).isNotNull().alias("_whole"),
        text.rlike("^[ \\t\\n\\r]*\\{").alias("_object"),
    )
    payload = F.col("_json")
    step = step.select(
        "*",
        _kind(payload, "$.timestamp").alias("_ts_kind"),
        _field(payload, "$.timestamp", "string").alias("_ts_text"),
        _kind(payload, "$.query").alias("_q_kind"),
        _kind(payload, "$.productData").alias("_pd_kind"),
    )
    ts_digits = (F.col("_ts_text").rlike("^-?[0-9]+\\z")
                 & F.col("_ts_text").try_cast("bigint").isNotNull())
    ts_ok = (F.col("_ts_kind").isNull() | (F.col("_ts_kind") == "VOID")
             | (F.col("_ts_kind") == "BIGINT")
             | ((F.col("_ts_kind") == "STRING") & ts_digits))
    reason = (
        F.when(F.col("msg_value").isNull(), "null_value")
        .when(F.length("msg_value") == 0, "empty_value")
        .when(~F.col("_utf8"), "bad_utf8")
        .when(payload.isNull() | F.col("_n").isNull() | (F.col("_n") != 1) | ~F.col("_whole"), "bad_json")
        .when(~F.col("_object"), "not_object")
        .when(~ts_ok, "bad_timestamp")
        .when(F.col("_q_kind").isNull() | (F.col("_q_kind") != "STRING"), "missing_query")
    )
    payload_ts = (F.when(F.col("_ts_kind") == "BIGINT", _field(payload, "$.timestamp", "bigint"))
                  .when(F.col("_ts_kind") == "STRING", F.col("_ts_text").try_cast("bigint"))
                  .otherwise(F.lit(0).cast("bigint")))
    typed = F.struct(
        payload_ts.alias("payload_ts"),
        _field(payload, "$.userId", "string").alias("user_id"),
        _field(payload, "$.query", "string").alias("query"),
        F.coalesce(F.col("_pd_kind").startswith("OBJECT"), F.lit(False)).alias("hint_present"),
        _field(payload, "$.productData.productID", "string").alias("hint_product_id"),
        _field(payload, "$.productData.description", "string").alias("hint_description"),
        reason.alias("reason"),
        *[F.when(F.coalesce(~reason.isin(*REJECT_REASONS[:5]), F.lit(True)) & (_kind(payload, f"$.{field}") == "STRING"),
                 _field(payload, f"$.{field}", "string")).alias(field) for field in text_fields],
    )
    return step.select("topic", "partition_id", "log_offset", "msg_key", "msg_value", "ts",
                       F.inline(F.array(typed)))


def valid_events(parsed: DataFrame) -> DataFrame:
    """The valid rows of ``parse_search_records`` (not yet deduplicated)."""
    return parsed.where(F.col("reason").isNull()).drop("reason", "msg_value")


def rejected_records(parsed: DataFrame) -> DataFrame:
    """The rejected rows: partition_id, log_offset, msg_key, msg_value (raw), reason."""
    return (parsed.where(F.col("reason").isNotNull())
            .select("topic", "partition_id", "log_offset", "msg_key", "msg_value", "reason"))


class InvalidRecordError(ValueError):
    """Raised by strict ingestion when a record is invalid."""


def require_all_valid(parsed: DataFrame) -> None:
    """Fail, naming one invalid record, if any record is invalid.

    The check stops at the first invalid record found; no output is written.
    """
    bad = (parsed.where(F.col("reason").isNotNull())
           .select("topic", "partition_id", "log_offset", "reason").limit(1).collect())
    if bad:
        row = bad[0]
        raise InvalidRecordError(
            f"invalid search record in topic {row.topic} partition {row.partition_id} "
            f"offset {row.log_offset}: {row.reason}")
