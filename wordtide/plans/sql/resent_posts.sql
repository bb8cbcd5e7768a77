-- Post message values seen at two or more distinct topic positions.
WITH m AS (SELECT DISTINCT "partition", "offset", arrival_ts, value FROM messages WHERE topic = 'submissions-json')
SELECT value, count(*) AS positions, min(arrival_ts) AS first_arrival, max(arrival_ts) AS last_arrival
FROM m GROUP BY value HAVING count(*) >= 2
