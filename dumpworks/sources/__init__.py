"""Readers: the parquet tables and the XML text they carry."""
