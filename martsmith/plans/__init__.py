"""Ready-made queries over the warehouse tables and the maintenance jobs.

- ``balance_queries``, ``client_queries``, ``loan_queries``: read-only queries, each a
  function ``(spark, folder) -> DataFrame`` over tables stored as ``<name>.parquet``
- ``jobs``: the de-duplication, loan-holiday and balance jobs, which write to a
  :class:`martsmith.sources.TableStore`
"""
