"""Readers and writers for CSV exports, CSV results, and Parquet tables with atomic updates."""
