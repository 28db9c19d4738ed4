"""Column-level rules: each takes and returns ``pyspark.sql.Column`` objects."""
