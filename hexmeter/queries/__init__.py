"""Built-in queries with default settings, each a function of ``(spark, source)``.

``source`` is a directory or catalog namespace containing the tables in :mod:`hexmeter.schemas`. Queries that write
data do so under the session's checkpoint directory and return the data read back; call the underlying job to write
to a persistent location. The ``*_SQL`` constant next to each query is an unoptimised DuckDB SQL reference
implementation, which the tests compare against.
"""
