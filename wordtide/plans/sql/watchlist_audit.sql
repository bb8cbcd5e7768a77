-- Watch entries per trimmed, lower-case name: entries, spellings and whether any post uses it.
WITH w AS (
  SELECT lower(regexp_replace(community, '^[\t-\r\x{1c}-\x{20}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{20}\x{85}\p{Z}]+$', '', 'g')) AS name_key, community FROM watchlist
), c AS (SELECT DISTINCT lower(community) AS k FROM submissions)
SELECT name_key, count(*) AS entries, count(DISTINCT community) AS spellings,
       bool_or(c.k IS NOT NULL) AS has_posts
FROM w LEFT JOIN c ON c.k = w.name_key GROUP BY name_key
