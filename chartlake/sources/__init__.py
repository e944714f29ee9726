"""Sources and sinks: input tables, Parquet datasets, the catalog and scratch space."""
