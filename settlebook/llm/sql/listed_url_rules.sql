WITH rules (domain, prefix, verdict) AS (
    VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'),
        ('example.org', '/en/1', 'block'), ('com', '/fr/', 'allow'), ('com', '/de/', 'block')
),
addresses AS (
    SELECT page_id, if(contains(url, '://'), url[strpos(url, '://') + 3 :], '') AS rest FROM pages
),
places AS (
    SELECT page_id, split_part(split_part(rest, '#', 1), '?', 1) AS place,
        translate(
            split_part(place, '/', 1), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
        ) AS host,
        place[length(host) + 1 :] AS path
    FROM addresses
)
SELECT page_id, host, path, domain || prefix AS rule, verdict
FROM places LEFT JOIN rules ON suffix('.' || host, '.' || domain) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
