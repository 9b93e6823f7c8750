"""Wire formats of the search application.

Trend records use a windowed key: the keyword's UTF-8 bytes followed by the
window start in epoch milliseconds as 8 big-endian two's-complement bytes.
The value is the count as 8 big-endian bytes. The window end is not encoded;
readers supply the window size.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def long_hex(c: Column | str) -> Column:
    """A BIGINT as 16 upper-case hex digits (8 big-endian two's-complement bytes)."""
    return F.lpad(F.hex(_col(c).cast("bigint")), 16, "0")


def long_bytes(c: Column | str) -> Column:
    """A BIGINT as 8 big-endian bytes."""
    return F.unhex(long_hex(c))


def bytes_long(c: Column | str) -> Column:
    """8 big-endian bytes read back as a signed BIGINT."""
    return F.conv(F.hex(_col(c)), 16, -10).cast("bigint")


def windowed_key_hex(keyword: Column | str, window_start_ms: Column | str) -> Column:
    """Upper-case hex of a windowed trend key."""
    return F.concat(F.hex(F.encode(_col(keyword), "UTF-8")), long_hex(window_start_ms))


def windowed_key(keyword: Column | str, window_start_ms: Column | str) -> Column:
    """A windowed trend key as bytes."""
    return F.unhex(windowed_key_hex(keyword, window_start_ms))


def search_event_json(payload_ts: Column | str, user_id: Column | str, query: Column | str,
                      product_id: Column | str, description: Column | str,
                      has_product: Column | None = None) -> Column:
    """JSON text of a search event: ``timestamp``, ``userId``, ``query``, ``productData``.

    Nulls are written, never omitted. ``productData`` is null unless
    ``has_product`` holds (by default: a product id is present).
    """
    product_id, description = _col(product_id), _col(description)
    if has_product is None:
        has_product = product_id.isNotNull()
    product = F.when(has_product, F.struct(product_id.alias("productID"),
                                           description.alias("description")))
    event = F.struct(_col(payload_ts).alias("timestamp"), _col(user_id).alias("userId"),
                     _col(query).alias("query"), product.alias("productData"))
    return F.to_json(event, {"ignoreNullFields": "false"})
