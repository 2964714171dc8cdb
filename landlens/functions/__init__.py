"""Column builders: each takes and returns ``pyspark.sql.Column`` objects."""
