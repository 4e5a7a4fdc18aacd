"""Column expressions: every function takes and returns pyspark Columns, so the
work stays inside Spark's generated code."""
