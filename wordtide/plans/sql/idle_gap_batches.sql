-- Batches of post messages that end after more than five seconds without a new arrival.
WITH m AS (SELECT DISTINCT "partition", "offset", arrival_ts FROM messages WHERE topic = 'submissions-json'),
g AS (
  SELECT arrival_ts,
         CASE WHEN epoch_us(arrival_ts) - max(epoch_us(arrival_ts)) OVER (
                ORDER BY arrival_ts ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) > 5000000
              THEN 1 ELSE 0 END AS brk
  FROM m
),
b AS (SELECT arrival_ts, sum(brk) OVER (ORDER BY arrival_ts ROWS UNBOUNDED PRECEDING) AS bid FROM g)
SELECT min(arrival_ts) AS batch_start, max(arrival_ts) AS batch_end, count(*) AS messages FROM b GROUP BY bid
