"""Readers and writers: CSV, raw deliveries, Parquet tables and the shared scratch folder."""
