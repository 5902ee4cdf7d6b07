"""Parquet tables with atomic commits, partition layouts and merge support."""
