-- Each watch entry as blocked, without posts or usable, with the block reason.
WITH b AS (
  SELECT lower(community) AS k, reason FROM blocked_communities
  QUALIFY row_number() OVER (PARTITION BY lower(community) ORDER BY listed_at DESC, reason ASC NULLS FIRST) = 1
), c AS (SELECT DISTINCT lower(community) AS k FROM submissions)
SELECT CAST(w.position AS INTEGER) AS position, w.community,
       CASE WHEN b.k IS NOT NULL THEN 'blocked' WHEN c.k IS NULL THEN 'no_posts' ELSE 'ok' END AS status,
       b.reason
FROM watchlist w LEFT JOIN b ON b.k = lower(w.community) LEFT JOIN c ON c.k = lower(w.community)
