-- Keyword occurrences per UTC creation day (latest fetch of each post).
WITH latest AS (
  SELECT * FROM submissions
  QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY fetched_at DESC) = 1
), stops AS (SELECT DISTINCT unnest(string_split(coalesce(words, ''), ',')) AS word FROM stop_lists),
w AS (SELECT DATE '1970-01-01' + CAST(floor(created_utc / 86400) AS INTEGER) AS day, unnest(regexp_extract_all(lower(regexp_replace(coalesce(title, '') || ' ' || coalesce(selftext, ''), '[^a-zA-Z0-9\t-\r\x{1c}-\x{20}\x{85}\p{Z}]+', '', 'g')), '[a-z0-9]+')) AS word FROM latest)
SELECT day, word, count(*) AS count FROM w
WHERE NOT regexp_matches(word, '[0-9]') AND word NOT IN (SELECT word FROM stops)
GROUP BY day, word
