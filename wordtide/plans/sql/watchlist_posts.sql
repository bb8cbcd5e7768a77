-- Watch entries joined to the newest post of their (lower-case, untrimmed) community.
WITH latest AS (
  SELECT * FROM submissions
  QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY fetched_at DESC) = 1
), newest AS (
  SELECT lower(community) AS community_key, post_id FROM latest
  QUALIFY row_number() OVER (PARTITION BY lower(community) ORDER BY created_utc DESC, post_id DESC) = 1
)
SELECT CAST(w.position AS INTEGER) AS position, n.post_id
FROM watchlist w JOIN newest n ON lower(w.community) = n.community_key
