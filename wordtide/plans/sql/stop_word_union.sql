-- Every comma-separated piece of every stop list, kept exactly, with its 0-based position.
SELECT list_name, CAST(generate_subscripts(parts, 1) - 1 AS INTEGER) AS pos, unnest(parts) AS word
FROM (SELECT list_name, string_split(coalesce(words, ''), ',') AS parts FROM stop_lists)
