"""Items of order records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlens.sources.topics import RECORD_ID


def ordered_items(records: DataFrame) -> DataFrame:
    """Units of each product per order: the record's identity, sku and units.

    An order is readable when its value is one valid JSON object whose
    ``items`` is a list. An item counts when it is an object with a text
    ``sku`` and a whole ``qty`` of at least 1; everything else is skipped. Copies
    of a record count once.
    """
    text = F.col("msg_value").cast("string")
    # One complete object: nothing may follow it (see search ingestion, which reads records the same way).
    whole = (F.is_valid_utf8(text) & text.rlike("^[ \\t\\n\\r]*\\{")
             & (F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1)
             & F.json_object_keys(F.concat(F.lit('{"v":'), text, F.lit("}"))).isNotNull())
    items = records.where(whole).select(*RECORD_ID, F.posexplode(F.try_variant_get(
        F.try_parse_json(text), "$.items", "array<variant>")).alias("place", "item"))

    def kind(field: str):
        return F.schema_of_variant(F.try_variant_get("item", field, "variant"))

    counted = items.where((kind("$.sku") == "STRING") & (kind("$.qty") == "BIGINT")).select(
        *RECORD_ID, "place", F.try_variant_get("item", "$.sku", "string").alias("sku"),
        F.try_variant_get("item", "$.qty", "bigint").alias("qty"))
    # Copies of a record give the same items at the same places.
    return counted.where("qty >= 1").distinct().groupBy(*RECORD_ID, "sku").agg(F.sum("qty").alias("units"))
