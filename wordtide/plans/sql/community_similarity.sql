-- Community pairs whose top-50 keyword sets have Jaccard similarity of at least 0.2.
WITH latest AS (
  SELECT * FROM submissions
  QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY fetched_at DESC) = 1
), stops AS (SELECT DISTINCT unnest(string_split(coalesce(words, ''), ',')) AS word FROM stop_lists),
w AS (SELECT lower(community) AS k, unnest(regexp_extract_all(lower(regexp_replace(coalesce(title, '') || ' ' || coalesce(selftext, ''), '[^a-zA-Z0-9\t-\r\x{1c}-\x{20}\x{85}\p{Z}]+', '', 'g')), '[a-z0-9]+')) AS word FROM latest),
c AS (SELECT k, word, count(*) AS n FROM w WHERE NOT regexp_matches(word, '[0-9]') AND word NOT IN (SELECT word FROM stops) GROUP BY k, word),
t AS (SELECT k, word FROM c QUALIFY row_number() OVER (PARTITION BY k ORDER BY n DESC, word) <= 50),
sz AS (SELECT k, count(*) AS size FROM t GROUP BY k),
p AS (SELECT a.k AS community_a, b.k AS community_b, count(*) AS shared FROM t a JOIN t b ON a.word = b.word AND a.k < b.k GROUP BY 1, 2)
SELECT community_a, community_b, shared, shared / (sa.size + sb.size - shared) AS jaccard
FROM p JOIN sz sa ON sa.k = community_a JOIN sz sb ON sb.k = community_b
WHERE shared / (sa.size + sb.size - shared) >= 0.2
