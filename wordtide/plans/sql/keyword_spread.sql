-- Communities using each keyword and the share of its main community (ties to the smallest key).
WITH latest AS (
  SELECT * FROM submissions
  QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY fetched_at DESC) = 1
), stops AS (SELECT DISTINCT unnest(string_split(coalesce(words, ''), ',')) AS word FROM stop_lists),
w AS (SELECT lower(community) AS community_key, unnest(regexp_extract_all(lower(regexp_replace(coalesce(title, '') || ' ' || coalesce(selftext, ''), '[^a-zA-Z0-9\t-\r\x{1c}-\x{20}\x{85}\p{Z}]+', '', 'g')), '[a-z0-9]+')) AS word FROM latest),
c AS (
  SELECT word, community_key, count(*) AS n FROM w
  WHERE NOT regexp_matches(word, '[0-9]') AND word NOT IN (SELECT word FROM stops)
  GROUP BY 1, 2
), r AS (
  SELECT *, row_number() OVER (PARTITION BY word ORDER BY n DESC, community_key) AS k,
         sum(n) OVER (PARTITION BY word) AS total, count(*) OVER (PARTITION BY word) AS comms
  FROM c
)
SELECT word, comms AS communities, CAST(total AS BIGINT) AS occurrences, community_key AS top_community,
       n / total AS top_share
FROM r WHERE k = 1
