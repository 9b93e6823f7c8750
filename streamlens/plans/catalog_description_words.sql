-- The product catalog indexed by cleaned description word: characters other
-- than ASCII letters, digits and whitespace deleted, whitespace runs collapsed,
-- trimmed, lower-cased, repeated words dropped (first occurrence kept).
WITH products_once AS (
    SELECT DISTINCT product_id, description FROM products WHERE product_id IS NOT NULL
), cleaned AS (
    SELECT product_id,
           lower(trim(regexp_replace(regexp_replace(description, '[^a-zA-Z0-9 \t\n\x0B\f\r]', '', 'g'),
                                     '[ \t\n\x0B\f\r]+', ' ', 'g'))) AS text
    FROM products_once
), split_words AS (
    SELECT product_id, string_split(text, ' ') AS words FROM cleaned WHERE text <> ''
), distinct_words AS (
    SELECT product_id, list_filter(words, lambda w, i: list_position(words, w) = i) AS words
    FROM split_words
)
SELECT product_id, unnest(words) AS word,
       unnest(generate_series(1, len(words)))::INTEGER AS position,
       len(words)::INTEGER AS n_words
FROM distinct_words
