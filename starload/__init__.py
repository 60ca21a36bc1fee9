"""starload: load dimensional warehouses from raw tables and change streams on Spark.

The package is organised by what a module does:

* ``functions``  - column expressions (blank tests, keys, flags, timestamps, rates).
* ``operators``  - DataFrame operators (lookups, range and as-of joins, dense keys,
  newest-version selection, set operations, profiling, reconciliation).
* ``sources``    - readers and writers (raw text, rate file, calendar, snapshots,
  message publishing, partitioned table writes, JDBC).
* ``plans``      - the finance star-schema jobs and the escalation mart jobs, plus the
  named queries that run them over a folder of input tables.
* ``streaming``  - message decoding, the micro-batch mart and keyed pairing state.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
