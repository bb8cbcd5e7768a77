-- Fetches and distinct posts per community per ten-minute fetch interval.
SELECT make_timestamp(CAST(floor(epoch_us(fetched_at) / 600000000) AS BIGINT) * 600000000) AS interval_start,
       lower(community) AS community_key, count(*) AS fetches, count(DISTINCT post_id) AS posts
FROM submissions GROUP BY 1, 2
