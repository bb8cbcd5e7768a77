-- Adjacent cleaned-word pairs within each post (latest fetch), neither word a stop entry.
WITH latest AS (
  SELECT * FROM submissions
  QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY fetched_at DESC) = 1
), stops AS (SELECT DISTINCT unnest(string_split(coalesce(words, ''), ',')) AS word FROM stop_lists),
w AS (
  SELECT list_filter(regexp_extract_all(lower(regexp_replace(coalesce(title, '') || ' ' || coalesce(selftext, ''),
           '[^a-zA-Z0-9\t-\r\x{1c}-\x{20}\x{85}\p{Z}]+', '', 'g')), '[a-z0-9]+'), lambda x: NOT regexp_matches(x, '[0-9]')) AS ws
  FROM latest
), p AS (
  SELECT ws[i] AS first, ws[i + 1] AS second FROM (SELECT ws, unnest(range(1, len(ws))) AS i FROM w WHERE len(ws) >= 2)
)
SELECT first, second, count(*) AS count FROM p
WHERE first NOT IN (SELECT word FROM stops) AND second NOT IN (SELECT word FROM stops)
GROUP BY first, second
