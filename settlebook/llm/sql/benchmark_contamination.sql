WITH texts AS (
    SELECT doc_id, item_id, is_item, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (
        SELECT doc_id, text, false AS is_item FROM documents
        UNION ALL BY NAME SELECT item_id, text, true AS is_item FROM benchmark
    )
), windows AS (
    SELECT item_id, least(len(words), 13) AS size, unnest([
        array_to_string(words[i : i + 12], ' ') FOR i IN range(1, greatest(len(words) - 11, 2))
    ]) AS phrase
    FROM texts WHERE is_item AND len(words) > 0
), phrases AS (
    SELECT doc_id, unnest(range(1, len(words) - size + 2)) AS start, unnest([
        array_to_string(words[i : i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)
    ]) AS phrase
    FROM (SELECT *, unnest((SELECT list(DISTINCT size) FROM windows)) AS size FROM texts)
    WHERE NOT is_item
), hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM (
        SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + size)) AS place
        FROM phrases JOIN windows USING (phrase)
    ) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256,
    coalesce(20 * n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
WHERE NOT is_item
