"""Named reports and jobs. Each public function takes ``(spark, tables_dir)``
(plus optional parameters), reads the tables it needs from
``tables_dir/<name>.parquet`` and returns the result DataFrame."""
