-- Raw-text word counts of the newest '.parquet' file's archived posts, stop entries removed.
WITH pick AS (
  SELECT path FROM archive_files WHERE suffix(path, '.parquet')
  ORDER BY modification_time DESC, path DESC LIMIT 1
), stops AS (SELECT DISTINCT unnest(string_split(coalesce(words, ''), ',')) AS word FROM stop_lists),
w AS (
  SELECT unnest(list_filter(
           regexp_extract_all(lower(coalesce(title, '') || ' ' || coalesce(text_content, '')), '[\p{L}\p{N}_]+'),
           lambda x: NOT regexp_matches(x, '\p{Nd}'))) AS word
  FROM archive_posts WHERE path IN (SELECT path FROM pick)
)
SELECT word, count(*) AS count FROM w WHERE word NOT IN (SELECT word FROM stops) GROUP BY word
