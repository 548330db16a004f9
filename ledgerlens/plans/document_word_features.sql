-- Per document: cleaned words, long words, their sorted distinct reversals and the count.
WITH c AS (
    SELECT doc_id,
           replace(replace(lower(regexp_replace(COALESCE(text, ''), '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g')), '!', ''), '.', '') AS t
    FROM documents
), w AS (
    SELECT doc_id, list_filter(regexp_split_to_array(t, '[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+'), lambda x: length(x) > 0) AS words FROM c
), l AS (
    SELECT doc_id, words, list_filter(words, lambda x: length(x) >= 4) AS long_words FROM w
)
SELECT doc_id, words, long_words,
       list_sort(list_distinct(list_transform(long_words, lambda x: reverse(x)))) AS reversed_unique,
       CAST(len(list_distinct(list_transform(long_words, lambda x: reverse(x)))) AS INTEGER) AS unique_count
FROM l
