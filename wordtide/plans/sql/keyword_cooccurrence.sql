-- Pairs of distinct title keywords used together in at least two posts (latest fetch of each post).
WITH latest AS (
  SELECT * FROM submissions
  QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY fetched_at DESC) = 1
), stops AS (SELECT DISTINCT unnest(string_split(coalesce(words, ''), ',')) AS word FROM stop_lists),
w AS (
  SELECT DISTINCT post_id, word FROM (
    SELECT post_id, unnest(regexp_extract_all(lower(regexp_replace(coalesce(title, ''), '[^a-zA-Z0-9\t-\r\x{1c}-\x{20}\x{85}\p{Z}]+', '', 'g')), '[a-z0-9]+')) AS word
    FROM latest
  ) WHERE NOT regexp_matches(word, '[0-9]') AND word NOT IN (SELECT word FROM stops)
)
SELECT a.word AS word_a, b.word AS word_b, count(*) AS posts
FROM w a JOIN w b ON a.post_id = b.post_id AND a.word < b.word
GROUP BY 1, 2 HAVING count(*) >= 2
