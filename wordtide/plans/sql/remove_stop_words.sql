-- Raw-text word counts of every submission without the stop entries (exact match).
WITH stops AS (SELECT DISTINCT unnest(string_split(coalesce(words, ''), ',')) AS word FROM stop_lists),
w AS (
  SELECT unnest(list_filter(
           regexp_extract_all(lower(coalesce(title, '') || ' ' || coalesce(selftext, '')), '[\p{L}\p{N}_]+'),
           lambda x: NOT regexp_matches(x, '\p{Nd}'))) AS word
  FROM submissions
)
SELECT word, count(*) AS count FROM w WHERE word NOT IN (SELECT word FROM stops) GROUP BY word
