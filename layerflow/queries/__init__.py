"""Predefined queries. Each takes ``(spark, data_dir)`` and returns a DataFrame.

The data directory contains the tables in ``layerflow.schemas.INPUT_SCHEMAS``, which queries never
modify. If a query runs a job, the job writes to a new warehouse in the shared scratch space and
the query returns the output written there.

The ``*_SQL`` constant after a query is its DuckDB reference implementation, which reads views named
after the input tables. The tests compare the two results.
"""
