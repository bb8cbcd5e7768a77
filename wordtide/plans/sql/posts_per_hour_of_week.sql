-- Posts per community by ISO weekday and UTC hour of creation.
WITH latest AS (
  SELECT * FROM submissions
  QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY fetched_at DESC) = 1
)
SELECT lower(community) AS community_key,
       CAST(isodow(DATE '1970-01-01' + CAST(floor(created_utc / 86400) AS INTEGER)) AS INTEGER) AS weekday,
       CAST(floor((floor(created_utc) % 86400) / 3600) AS INTEGER) AS hour,
       count(*) AS posts
FROM latest GROUP BY 1, 2, 3
