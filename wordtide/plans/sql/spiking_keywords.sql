-- Hourly keyword counts above their previous-24-hour mean by more than three deviations (at least 1).
WITH latest AS (
  SELECT * FROM submissions
  QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY fetched_at DESC) = 1
), stops AS (SELECT DISTINCT unnest(string_split(coalesce(words, ''), ',')) AS word FROM stop_lists),
w AS (SELECT CAST(floor(created_utc / 3600) AS BIGINT) AS hour, unnest(regexp_extract_all(lower(regexp_replace(coalesce(title, '') || ' ' || coalesce(selftext, ''), '[^a-zA-Z0-9\t-\r\x{1c}-\x{20}\x{85}\p{Z}]+', '', 'g')), '[a-z0-9]+')) AS word FROM latest),
h AS (SELECT hour, word, count(*) AS c FROM w WHERE NOT regexp_matches(word, '[0-9]') AND word NOT IN (SELECT word FROM stops) GROUP BY hour, word),
b AS (
  SELECT x.hour, x.word, x.c, coalesce(sum(y.c), 0) AS s, coalesce(sum(y.c * y.c), 0) AS q
  FROM h x LEFT JOIN h y ON y.word = x.word AND y.hour BETWEEN x.hour - 24 AND x.hour - 1
  WHERE x.c >= 5
  GROUP BY x.hour, x.word, x.c
), m AS (
  SELECT *, s / 24.0 AS mean, sqrt(greatest((q * 24.0 - s * s) / 576.0, 0)) AS sd FROM b
)
SELECT make_timestamp(hour * 3600000000) AS hour, word, c AS count, mean AS baseline_mean, sd AS baseline_std
FROM m WHERE c > mean + 3 * greatest(sd, 1)
