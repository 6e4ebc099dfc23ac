"""Data sources and sinks: input tables, landing files, the live feed and Parquet folders."""
