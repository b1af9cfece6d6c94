"""Spark jobs. Most take a SparkSession and the input table directory, and return their result as a DataFrame.

Jobs that write output also take an output ``root``, which defaults to a new directory under
``spark.checkpoint.dir``. The ``sql`` directory holds the reference SQL queries that the tests compare results against.
"""
