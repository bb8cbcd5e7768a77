-- Engagement per lower-case community over each post's latest fetch.
WITH latest AS (
  SELECT * FROM submissions
  QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY fetched_at DESC) = 1
)
SELECT lower(community) AS community_key, count(*) AS posts, avg(score) AS avg_score,
       avg(num_comments) AS avg_comments, avg(upvote_ratio) AS avg_upvote_ratio,
       avg(CAST(is_video AS DOUBLE)) AS video_share
FROM latest GROUP BY 1
