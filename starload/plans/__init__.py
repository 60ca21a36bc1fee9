"""Jobs and named queries: the finance star load and the escalation mart."""
