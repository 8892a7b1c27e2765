"""Readers: named Parquet tables, delimited and fixed-width text deliveries."""
