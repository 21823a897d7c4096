"""Readers: named Parquet tables, landed API pages, saved state, JDBC and paged JSON sources."""
