"""Warehouse data-quality and data-mart maintenance on Spark DataFrames.

The package is organised by role:

- ``martsmith.sources``   reading warehouse tables and CSV files, and writing tables safely
- ``martsmith.functions`` column expressions shared by the operators
- ``martsmith.operators`` DataFrame -> DataFrame building blocks (duplicates, balance
  repairs, validity ranges, marts, audits, link clusters, estimates)
- ``martsmith.plans``     ready-made queries and the three maintenance jobs
- ``martsmith.streaming`` incremental versions of the monitors and loaders

Every operator is a pure transformation: it builds a logical plan and leaves the
physical strategy to Catalyst. Only ``sources`` and the jobs in ``plans`` write data
or trigger actions.
"""

__version__ = "0.1.0"
