"""Column expressions used to clean and derive roster fields.

Every function takes and returns ``pyspark.sql.Column`` objects, so the work runs
inside Spark's generated code, over whole tables, with no Python per row.
"""
