"""Column expressions: text cleaning and tokenizing, lenient value parsing,
and the JSON message codec. All are built-in Spark SQL expressions, so they
stay inside whole-stage code generation."""
