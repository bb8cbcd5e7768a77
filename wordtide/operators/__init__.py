"""DataFrame operators. Each takes and returns DataFrames and is made of
built-in Spark expressions, joins, aggregations and windows."""
