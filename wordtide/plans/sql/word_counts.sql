-- Occurrences of every raw-text word (letters, numbers, underscore; no decimal digit).
WITH w AS (
  SELECT unnest(list_filter(
           regexp_extract_all(lower(coalesce(title, '') || ' ' || coalesce(selftext, '')), '[\p{L}\p{N}_]+'),
           lambda x: NOT regexp_matches(x, '\p{Nd}'))) AS word
  FROM submissions
)
SELECT word, count(*) AS count FROM w GROUP BY word
