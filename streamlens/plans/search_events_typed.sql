-- Typed search events: one row per distinct valid search record, with the
-- payload timestamp (0 when absent or null), user, raw query and product hint.
WITH records AS (
    SELECT DISTINCT topic, partition_id, log_offset, msg_key, msg_value, record_ts
    FROM search_records
), texts AS (
    SELECT *, try(decode(msg_value)) AS text FROM records
), checked AS (
    SELECT *,
        CASE
            WHEN msg_value IS NULL THEN 'null_value'
            WHEN octet_length(msg_value) = 0 THEN 'empty_value'
            WHEN text IS NULL THEN 'bad_utf8'
            WHEN NOT json_valid(text) THEN 'bad_json'
            WHEN json_type(text) <> 'OBJECT' THEN 'not_object'
            WHEN NOT (json_type(text, '$.timestamp') IS NULL
                      OR json_type(text, '$.timestamp') IN ('NULL', 'BIGINT')
                      OR (json_type(text, '$.timestamp') = 'UBIGINT'
                          AND try_cast(json_extract(text, '$.timestamp') AS BIGINT) IS NOT NULL)
                      OR (json_type(text, '$.timestamp') = 'VARCHAR'
                          AND regexp_full_match(json_extract_string(text, '$.timestamp'), '-?[0-9]+')
                          AND try_cast(json_extract_string(text, '$.timestamp') AS BIGINT) IS NOT NULL))
                THEN 'bad_timestamp'
            WHEN json_type(text, '$.query') IS DISTINCT FROM 'VARCHAR' THEN 'missing_query'
        END AS reason
    FROM texts
)
SELECT partition_id, log_offset, decode(msg_key) AS msg_key, record_ts AS ts,
       coalesce(CASE WHEN json_type(text, '$.timestamp') = 'VARCHAR'
                     THEN json_extract_string(text, '$.timestamp')::BIGINT
                     ELSE json_extract(text, '$.timestamp')::BIGINT END, 0) AS payload_ts,
       json_extract_string(text, '$.userId') AS user_id,
       json_extract_string(text, '$.query') AS query,
       json_extract_string(text, '$.productData.productID') AS hint_product_id,
       json_extract_string(text, '$.productData.description') AS hint_description
FROM checked
WHERE reason IS NULL
