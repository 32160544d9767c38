"""Prebuilt jobs. Each takes a SparkSession and a dataset directory (see ``sources.dataset``) and returns a DataFrame.

Jobs that write tables put them in a new directory under ``spark.checkpoint.dir``. Where a result can be expressed in
plain SQL, a ``..._SQL`` constant next to the job holds the DuckDB reference query that the tests compare it against.
"""
