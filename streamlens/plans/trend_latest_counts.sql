-- Latest count per keyword and window of the trend changelog topic: the latest
-- record of each raw key by (record_ts, partition_id, log_offset) wins, and a
-- null value deletes the key.
WITH considered AS (
    SELECT msg_key, msg_value, record_ts, partition_id, log_offset
    FROM trend_records
    WHERE octet_length(msg_key) >= 8
      AND try(decode(unhex(left(hex(msg_key), 2 * (octet_length(msg_key) - 8))))) IS NOT NULL
      AND (msg_value IS NULL OR octet_length(msg_value) = 8)
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY msg_key
                                 ORDER BY record_ts DESC, partition_id DESC, log_offset DESC) AS rn
    FROM considered
), latest AS (
    SELECT decode(unhex(left(hex(msg_key), 2 * (octet_length(msg_key) - 8)))) AS keyword,
           '0x' || right(hex(msg_key), 16) AS start_hex,
           '0x' || hex(msg_value) AS count_hex
    FROM ranked
    WHERE rn = 1 AND msg_value IS NOT NULL
), numbers AS (
    SELECT keyword,
           (start_hex::UBIGINT::HUGEINT - CASE WHEN start_hex::UBIGINT >= 9223372036854775808
                THEN 18446744073709551616::HUGEINT ELSE 0 END)::BIGINT AS start_ms,
           (count_hex::UBIGINT::HUGEINT - CASE WHEN count_hex::UBIGINT >= 9223372036854775808
                THEN 18446744073709551616::HUGEINT ELSE 0 END)::BIGINT AS count
    FROM latest
)
SELECT keyword, make_timestamp(start_ms * 1000) AS window_start,
       make_timestamp((start_ms + 10000) * 1000) AS window_end, count
FROM numbers
