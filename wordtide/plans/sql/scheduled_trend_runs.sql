-- Words of the newest post per watch entry and ten-minute run, from each run's own fetches.
WITH fetches AS (
  SELECT *, time_bucket(INTERVAL '10 minutes', fetched_at, TIMESTAMP '1970-01-01') AS run_start FROM submissions
), last_fetch AS (
  SELECT * FROM fetches QUALIFY row_number() OVER (PARTITION BY run_start, post_id ORDER BY fetched_at DESC) = 1
), newest AS (
  SELECT * FROM last_fetch
  QUALIFY row_number() OVER (PARTITION BY run_start, lower(community) ORDER BY created_utc DESC, post_id DESC) = 1
), chosen AS (
  SELECT n.run_start, n.title, n.selftext FROM newest n JOIN watchlist w ON lower(w.community) = lower(n.community)
  WHERE lower(n.community) NOT IN (SELECT lower(community) FROM blocked_communities)
), stops AS (SELECT DISTINCT unnest(string_split(coalesce(words, ''), ',')) AS word FROM stop_lists),
w AS (SELECT run_start, unnest(regexp_extract_all(lower(regexp_replace(coalesce(title, '') || ' ' || coalesce(selftext, ''), '[^a-zA-Z0-9\t-\r\x{1c}-\x{20}\x{85}\p{Z}]+', '', 'g')), '[a-z0-9]+')) AS word FROM chosen)
SELECT run_start, word, count(*) AS count FROM w
WHERE NOT regexp_matches(word, '[0-9]') AND word NOT IN (SELECT word FROM stops)
GROUP BY run_start, word
