-- The newest post of each lower-case community (latest fetch of each post).
WITH latest AS (
  SELECT * FROM submissions
  QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY fetched_at DESC) = 1
), ranked AS (
  SELECT lower(community) AS community_key, post_id, created_utc,
         row_number() OVER (PARTITION BY lower(community) ORDER BY created_utc DESC, post_id DESC) AS rank
  FROM latest
)
SELECT community_key, CAST(rank AS INTEGER) AS rank, post_id, created_utc FROM ranked WHERE rank <= 1
