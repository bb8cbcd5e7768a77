-- Each distinct stop entry text: how often listed and whether it can equal a tokenized word.
WITH e AS (SELECT unnest(string_split(coalesce(words, ''), ',')) AS word FROM stop_lists)
SELECT word, count(*) AS entries,
       word = lower(word) AND regexp_full_match(word, '[\p{L}\p{Nl}\p{No}_]+') AS can_match
FROM e GROUP BY word
