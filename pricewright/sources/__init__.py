"""Readers and writers for text files, Parquet tables, the model table and line streams."""
