-- Numbered word,count lines of all archived posts (raw-text words, stop entries removed).
WITH stops AS (SELECT DISTINCT unnest(string_split(coalesce(words, ''), ',')) AS word FROM stop_lists),
w AS (
  SELECT unnest(list_filter(
           regexp_extract_all(lower(coalesce(title, '') || ' ' || coalesce(text_content, '')), '[\p{L}\p{N}_]+'),
           lambda x: NOT regexp_matches(x, '\p{Nd}'))) AS word
  FROM archive_posts
), c AS (SELECT word, count(*) AS n FROM w WHERE word NOT IN (SELECT word FROM stops) GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS line_no, word || ',' || CAST(n AS VARCHAR) AS line
FROM c
