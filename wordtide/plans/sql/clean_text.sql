-- The four landing cleaning steps applied to every submission's title and body.
SELECT post_id, fetched_at,
  replace(replace(replace(regexp_replace(trim(regexp_replace(replace(title, ',', ''), '[\t-\r\x{1c}-\x{20}\x{85}\p{Z}]+', ' ', 'g'), ' '),
    '[^a-zA-Z0-9\t-\r\x{1c}-\x{20}\x{85}\p{Z}]', '', 'g'), '\n', ' '), chr(10), ' '), '\', ' ') AS title_clean,
  replace(replace(replace(regexp_replace(trim(regexp_replace(replace(selftext, ',', ''), '[\t-\r\x{1c}-\x{20}\x{85}\p{Z}]+', ' ', 'g'), ' '),
    '[^a-zA-Z0-9\t-\r\x{1c}-\x{20}\x{85}\p{Z}]', '', 'g'), '\n', ' '), chr(10), ' '), '\', ' ') AS body_clean
FROM submissions
