-- Lenient bigint, double and boolean readings of every typed snapshot field.
WITH f AS (
  SELECT file_name, line_no, 'score' AS field, score AS raw FROM snapshot_rows
  UNION ALL SELECT file_name, line_no, 'num_comments', num_comments FROM snapshot_rows
  UNION ALL SELECT file_name, line_no, 'created_utc', created_utc FROM snapshot_rows
  UNION ALL SELECT file_name, line_no, 'upvote_ratio', upvote_ratio FROM snapshot_rows
  UNION ALL SELECT file_name, line_no, 'award_count', award_count FROM snapshot_rows
  UNION ALL SELECT file_name, line_no, 'number_of_upvotes', number_of_upvotes FROM snapshot_rows
  UNION ALL SELECT file_name, line_no, 'number_of_downvotes', number_of_downvotes FROM snapshot_rows
  UNION ALL SELECT file_name, line_no, 'is_video', is_video FROM snapshot_rows
), t AS (
  SELECT *, regexp_replace(raw, '^[\t-\r\x{1c}-\x{20}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{20}\x{85}\p{Z}]+$', '', 'g') AS s FROM f
)
SELECT file_name, line_no, field, raw,
       CASE WHEN regexp_full_match(s, '[+-]?[0-9]+') THEN TRY_CAST(s AS BIGINT) END AS as_bigint,
       CASE WHEN regexp_full_match(s, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(s AS DOUBLE) END AS as_double,
       CASE WHEN lower(raw) = 'true' THEN true WHEN lower(raw) = 'false' THEN false END AS as_boolean
FROM t
