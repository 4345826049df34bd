"""Built-in queries. Each takes a SparkSession and the directory of the input tables, and returns a DataFrame.

A query that writes data (a history, a model, rejected records) also takes ``output``, a dedicated directory. It
defaults to a new directory under ``spark.checkpoint.dir``.
"""
