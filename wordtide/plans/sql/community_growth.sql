-- Daily posts per community (UTC creation day) beside the previous day's posts.
WITH latest AS (
  SELECT * FROM submissions
  QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY fetched_at DESC) = 1
), daily AS (
  SELECT lower(community) AS community_key,
         DATE '1970-01-01' + CAST(floor(created_utc / 86400) AS INTEGER) AS day, count(*) AS posts
  FROM latest GROUP BY 1, 2
)
SELECT d.community_key, d.day, d.posts, coalesce(p.posts, 0) AS prev_posts
FROM daily d LEFT JOIN daily p ON p.community_key = d.community_key AND p.day = d.day - 1
