-- The three most frequent raw-text words of all archived posts, stop entries removed, ties by word.
WITH stops AS (SELECT DISTINCT unnest(string_split(coalesce(words, ''), ',')) AS word FROM stop_lists),
w AS (
  SELECT unnest(list_filter(
           regexp_extract_all(lower(coalesce(title, '') || ' ' || coalesce(text_content, '')), '[\p{L}\p{N}_]+'),
           lambda x: NOT regexp_matches(x, '\p{Nd}'))) AS word
  FROM archive_posts
), c AS (SELECT word, count(*) AS count FROM w WHERE word NOT IN (SELECT word FROM stops) GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, count
FROM c ORDER BY count DESC, word LIMIT 3
