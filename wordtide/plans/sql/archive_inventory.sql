-- Parquet paths of the listing or the archived rows, with listing attributes and row counts.
WITH counts AS (SELECT path, count(*) AS post_count FROM archive_posts GROUP BY path),
keys AS (
  SELECT path FROM archive_files WHERE suffix(path, '.parquet')
  UNION SELECT path FROM counts
)
SELECT k.path, f.path IS NOT NULL AS listed, f.modification_time, f.size_bytes,
       coalesce(c.post_count, 0) AS post_count
FROM keys k LEFT JOIN archive_files f ON f.path = k.path LEFT JOIN counts c ON c.path = k.path
