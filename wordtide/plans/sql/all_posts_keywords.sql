-- Occurrences of cleaned, digit-free words over every submission, stop entries removed.
WITH c AS (
  SELECT regexp_replace(coalesce(title, '') || ' ' || coalesce(selftext, ''), '[^a-zA-Z0-9\t-\r\x{1c}-\x{20}\x{85}\p{Z}]+', '', 'g') AS kept
  FROM submissions
), w AS (
  SELECT unnest(regexp_extract_all(lower(kept), '[a-z0-9]+')) AS word FROM c
), s AS (
  SELECT DISTINCT unnest(string_split(coalesce(words, ''), ',')) AS word FROM stop_lists
)
SELECT word, count(*) AS count FROM w
WHERE NOT regexp_matches(word, '[0-9]') AND word NOT IN (SELECT word FROM s)
GROUP BY word
