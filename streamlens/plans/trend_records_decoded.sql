-- Decoded windowed-key trend records: one row per distinct record whose value
-- is 8 bytes and whose key is at least 8 bytes with a UTF-8 prefix.
WITH records AS (
    SELECT DISTINCT topic, partition_id, log_offset, msg_key, msg_value
    FROM trend_records
), parts AS (
    SELECT partition_id, log_offset,
           try(decode(unhex(left(hex(msg_key), 2 * (octet_length(msg_key) - 8))))) AS keyword,
           '0x' || right(hex(msg_key), 16) AS start_hex,
           '0x' || hex(msg_value) AS count_hex
    FROM records
    WHERE octet_length(msg_value) = 8 AND octet_length(msg_key) >= 8
), numbers AS (
    SELECT partition_id, log_offset, keyword,
           (start_hex::UBIGINT::HUGEINT - CASE WHEN start_hex::UBIGINT >= 9223372036854775808
                THEN 18446744073709551616::HUGEINT ELSE 0 END)::BIGINT AS start_ms,
           (count_hex::UBIGINT::HUGEINT - CASE WHEN count_hex::UBIGINT >= 9223372036854775808
                THEN 18446744073709551616::HUGEINT ELSE 0 END)::BIGINT AS count
    FROM parts
    WHERE keyword IS NOT NULL
)
SELECT partition_id, log_offset, keyword,
       make_timestamp(start_ms * 1000) AS window_start,
       make_timestamp((start_ms + 10000) * 1000) AS window_end,
       count
FROM numbers
