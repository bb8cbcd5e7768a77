-- Snapshot rows repeating the header or holding a typed field that does not parse, with the failing fields.
WITH t AS (
  SELECT *,
    regexp_replace(score, '^[\t-\r\x{1c}-\x{20}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{20}\x{85}\p{Z}]+$', '', 'g') AS s_score,
    regexp_replace(num_comments, '^[\t-\r\x{1c}-\x{20}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{20}\x{85}\p{Z}]+$', '', 'g') AS s_num_comments,
    regexp_replace(created_utc, '^[\t-\r\x{1c}-\x{20}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{20}\x{85}\p{Z}]+$', '', 'g') AS s_created_utc,
    regexp_replace(upvote_ratio, '^[\t-\r\x{1c}-\x{20}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{20}\x{85}\p{Z}]+$', '', 'g') AS s_upvote_ratio,
    regexp_replace(award_count, '^[\t-\r\x{1c}-\x{20}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{20}\x{85}\p{Z}]+$', '', 'g') AS s_award_count,
    regexp_replace(number_of_upvotes, '^[\t-\r\x{1c}-\x{20}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{20}\x{85}\p{Z}]+$', '', 'g') AS s_number_of_upvotes,
    regexp_replace(number_of_downvotes, '^[\t-\r\x{1c}-\x{20}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{20}\x{85}\p{Z}]+$', '', 'g') AS s_number_of_downvotes
  FROM snapshot_rows
), f AS (
  SELECT file_name, line_no,
    coalesce(title = 'title' AND score = 'score' AND num_comments = 'num_comments' AND created_utc = 'created_utc'
      AND upvote_ratio = 'upvote_ratio' AND award_count = 'award_count' AND number_of_upvotes = 'number_of_upvotes'
      AND number_of_downvotes = 'number_of_downvotes' AND text_content = 'text_content' AND is_video = 'is_video', false) AS is_header,
    list_filter([
      CASE WHEN score <> '' AND NOT (regexp_full_match(s_score, '[+-]?[0-9]+') AND TRY_CAST(s_score AS BIGINT) IS NOT NULL) THEN 'score' END,
      CASE WHEN num_comments <> '' AND NOT (regexp_full_match(s_num_comments, '[+-]?[0-9]+') AND TRY_CAST(s_num_comments AS BIGINT) IS NOT NULL) THEN 'num_comments' END,
      CASE WHEN created_utc <> '' AND NOT regexp_full_match(s_created_utc, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN 'created_utc' END,
      CASE WHEN upvote_ratio <> '' AND NOT regexp_full_match(s_upvote_ratio, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN 'upvote_ratio' END,
      CASE WHEN award_count <> '' AND NOT (regexp_full_match(s_award_count, '[+-]?[0-9]+') AND TRY_CAST(s_award_count AS BIGINT) IS NOT NULL) THEN 'award_count' END,
      CASE WHEN number_of_upvotes <> '' AND NOT (regexp_full_match(s_number_of_upvotes, '[+-]?[0-9]+') AND TRY_CAST(s_number_of_upvotes AS BIGINT) IS NOT NULL) THEN 'number_of_upvotes' END,
      CASE WHEN number_of_downvotes <> '' AND NOT (regexp_full_match(s_number_of_downvotes, '[+-]?[0-9]+') AND TRY_CAST(s_number_of_downvotes AS BIGINT) IS NOT NULL) THEN 'number_of_downvotes' END,
      CASE WHEN is_video <> '' AND lower(is_video) NOT IN ('true', 'false') THEN 'is_video' END
    ], lambda x: x IS NOT NULL) AS bad_fields
  FROM t
)
SELECT file_name, line_no, is_header, bad_fields FROM f WHERE is_header OR len(bad_fields) > 0
