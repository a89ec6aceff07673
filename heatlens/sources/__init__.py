"""Readers and writers: Parquet tables, message streams, text and binary files,
and the key-value heat store."""
