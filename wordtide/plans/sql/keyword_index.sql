-- Posts using each keyword, by the latest fetch of each post.
WITH latest AS (
  SELECT * FROM submissions QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY fetched_at DESC) = 1
), stops AS (SELECT DISTINCT unnest(string_split(coalesce(words, ''), ',')) AS word FROM stop_lists),
texts AS (
  SELECT post_id, true AS in_title, coalesce(title, '') AS text FROM latest UNION ALL SELECT post_id, false, coalesce(selftext, '') FROM latest
), w AS (
  SELECT post_id, in_title, unnest(regexp_extract_all(lower(regexp_replace(text, '[^a-zA-Z0-9\t-\r\x{1c}-\x{20}\x{85}\p{Z}]+', '', 'g')), '[a-z0-9]+')) AS word FROM texts
), kept AS (SELECT * FROM w WHERE NOT regexp_matches(word, '[0-9]') AND word NOT IN (SELECT word FROM stops))
SELECT word, post_id, count(*) AS occurrences, bool_or(in_title) AS in_title, (sum(count(*)) OVER (PARTITION BY post_id))::BIGINT AS post_words
FROM kept GROUP BY word, post_id
