"""Output sinks: stored tables, SCD Type 2 dimensions, the load log, files and SQL tables."""
