"""Built-in queries over a data directory (see ``starcast.sources.dataset``).

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write files use a new directory under
``spark.checkpoint.dir``. Where the result can be expressed in plain SQL, a ``*_SQL`` constant next to the query
provides an unoptimized DuckDB reference implementation; the tests compare the two.
"""
