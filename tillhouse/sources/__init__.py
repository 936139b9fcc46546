"""Data sources and sinks: exports, landing files, Parquet tables and databases."""
