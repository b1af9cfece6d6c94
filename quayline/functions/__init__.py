"""Column expressions, used like those of ``pyspark.sql.functions``.

All of them are made of built-in functions, and none depends on the session's time zone.
"""
