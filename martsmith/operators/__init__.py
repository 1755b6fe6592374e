"""DataFrame -> DataFrame building blocks.

- ``duplicates``  duplicate version keys, ranking, purge and keep-latest
- ``balances``    daily balance repairs, breaks, gaps and repeated days
- ``intervals``   validity-range snapshots, overlapping pairs and uncovered days
- ``marts``       the turnover and loan-holiday marts, their audits and the load rule
- ``compare``     multiset comparison of a stored table with a fresh build
- ``graph``       link clusters (connected components)
- ``estimates``   sampled and sketched estimates
- ``relational``  required columns, renames, NULL and mismatch filters, delete-by-key,
  update-from, neighbour-day and effective-date joins
- ``models``      unusual balance movements and holiday completion (Spark ML)
"""
