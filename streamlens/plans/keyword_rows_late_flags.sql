-- Each keyword row with its window, its partition's stream time (largest record
-- time of counted events so far in offset order) and whether it is late.
WITH records AS (
    SELECT DISTINCT topic, partition_id, log_offset, msg_value, record_ts FROM search_records
), texts AS (
    SELECT topic, partition_id, log_offset, record_ts, try(decode(msg_value)) AS text
    FROM records
    WHERE octet_length(msg_value) > 0
), valid AS (
    SELECT topic, partition_id, log_offset, record_ts, text
    FROM texts
    WHERE text IS NOT NULL AND json_valid(text) AND json_type(text) = 'OBJECT'
      AND (json_type(text, '$.timestamp') IS NULL
           OR json_type(text, '$.timestamp') IN ('NULL', 'BIGINT')
           OR (json_type(text, '$.timestamp') = 'UBIGINT'
               AND try_cast(json_extract(text, '$.timestamp') AS BIGINT) IS NOT NULL)
           OR (json_type(text, '$.timestamp') = 'VARCHAR'
               AND regexp_full_match(json_extract_string(text, '$.timestamp'), '-?[0-9]+')
               AND try_cast(json_extract_string(text, '$.timestamp') AS BIGINT) IS NOT NULL))
      AND json_type(text, '$.query') = 'VARCHAR'
), cleaned AS (
    SELECT topic, partition_id, log_offset, epoch_ms(record_ts) AS ts_ms,
           lower(trim(regexp_replace(
               regexp_replace(json_extract_string(text, '$.query'), '[^a-zA-Z0-9 \t\n\x0B\f\r]', '', 'g'),
               '[ \t\n\x0B\f\r]+', ' ', 'g'))) AS query
    FROM valid
), events AS (
    SELECT topic, partition_id, log_offset, ts_ms, string_split(query, ' ') AS words,
           ts_ms - (((ts_ms % 10000) + 10000) % 10000) AS start_ms
    FROM cleaned
    WHERE query <> ''
), clocked AS (
    SELECT *, max(ts_ms) OVER (PARTITION BY topic, partition_id ORDER BY log_offset
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS stream_ms
    FROM events
)
SELECT partition_id, log_offset,
       unnest(list_filter(words, lambda w, i: list_position(words, w) = i)) AS keyword,
       make_timestamp(start_ms * 1000) AS window_start,
       make_timestamp((start_ms + 10000) * 1000) AS window_end,
       make_timestamp(stream_ms * 1000) AS stream_time,
       start_ms + 10000 <= stream_ms AS late
FROM clocked
