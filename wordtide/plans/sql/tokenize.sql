-- One row per raw-text word of every submission (letters, numbers, underscore; no decimal digit), with its position.
WITH t AS (
  SELECT post_id, fetched_at,
         list_filter(regexp_extract_all(lower(coalesce(title, '') || ' ' || coalesce(selftext, '')), '[\p{L}\p{N}_]+'),
                     lambda x: NOT regexp_matches(x, '\p{Nd}')) AS ws
  FROM submissions
)
SELECT post_id, fetched_at, CAST(generate_subscripts(ws, 1) - 1 AS INTEGER) AS pos, unnest(ws) AS word FROM t
