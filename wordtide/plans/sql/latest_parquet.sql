-- The most recently modified '.parquet' listing entry (ties to the greatest path) and its rows.
WITH pick AS (
  SELECT path, modification_time FROM archive_files WHERE suffix(path, '.parquet')
  ORDER BY modification_time DESC, path DESC LIMIT 1
)
SELECT p.path, p.modification_time, (SELECT count(*) FROM archive_posts a WHERE a.path = p.path) AS post_count
FROM pick p
