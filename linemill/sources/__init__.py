"""Readers and writers: named Parquet tables, text lines, lookup files, file trees."""
