"""DataFrame operators: lookups, range and as-of joins, dense keys, version picking,
set operations, profiling and reconciliation."""
