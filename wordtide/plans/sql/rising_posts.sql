-- Score growth per hour between each post's first and latest fetch.
WITH f AS (
  SELECT post_id, fetched_at, score FROM submissions
  QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY fetched_at ASC) = 1
), l AS (
  SELECT post_id, fetched_at, score, community FROM submissions
  QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY fetched_at DESC) = 1
)
SELECT l.post_id, lower(l.community) AS community_key, l.score - f.score AS gain,
       (epoch_us(l.fetched_at) - epoch_us(f.fetched_at)) / 3.6e9 AS hours,
       (l.score - f.score) / ((epoch_us(l.fetched_at) - epoch_us(f.fetched_at)) / 3.6e9) AS velocity
FROM f JOIN l USING (post_id)
WHERE f.fetched_at < l.fetched_at AND f.score IS NOT NULL AND l.score IS NOT NULL
