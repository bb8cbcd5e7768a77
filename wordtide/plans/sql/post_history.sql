-- Periods in which a post's fetched state did not change.
WITH f AS (
  SELECT * FROM submissions QUALIFY row_number() OVER (PARTITION BY post_id, fetched_at) = 1
), s AS (
  SELECT *, row(community, title, selftext, score, num_comments, created_utc, upvote_ratio, total_awards_received, ups, downs, is_video)::VARCHAR
    || md5(coalesce(title, '-') || '|' || coalesce(selftext, '-')) || (title IS NULL) || (selftext IS NULL) AS state FROM f
), b AS (
  SELECT *, lag(state) OVER (PARTITION BY post_id ORDER BY fetched_at) IS DISTINCT FROM state AS begins FROM s
)
SELECT post_id, community, title, selftext, score, num_comments, created_utc, upvote_ratio, total_awards_received, ups, downs, is_video,
  fetched_at AS valid_from, lead(fetched_at) OVER (PARTITION BY post_id ORDER BY fetched_at) AS valid_to
FROM b WHERE begins
