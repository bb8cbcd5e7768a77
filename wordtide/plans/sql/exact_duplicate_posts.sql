-- Groups of distinct posts (latest fetch) with identical cleaned title and body.
WITH latest AS (
  SELECT * FROM submissions
  QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY fetched_at DESC) = 1
), f AS (
  SELECT post_id,
    replace(replace(replace(regexp_replace(trim(regexp_replace(replace(coalesce(title, ''), ',', ''), '[\t-\r\x{1c}-\x{20}\x{85}\p{Z}]+', ' ', 'g'), ' '),
      '[^a-zA-Z0-9\t-\r\x{1c}-\x{20}\x{85}\p{Z}]', '', 'g'), '\n', ' '), chr(10), ' '), '\', ' ') AS t,
    replace(replace(replace(regexp_replace(trim(regexp_replace(replace(coalesce(selftext, ''), ',', ''), '[\t-\r\x{1c}-\x{20}\x{85}\p{Z}]+', ' ', 'g'), ' '),
      '[^a-zA-Z0-9\t-\r\x{1c}-\x{20}\x{85}\p{Z}]', '', 'g'), '\n', ' '), chr(10), ' '), '\', ' ') AS b
  FROM latest
), g AS (
  SELECT post_id, min(post_id) OVER (PARTITION BY t, b) AS group_id, count(*) OVER (PARTITION BY t, b) AS group_size
  FROM f WHERE t <> '' OR b <> ''
)
SELECT post_id, group_id, group_size FROM g WHERE group_size >= 2
