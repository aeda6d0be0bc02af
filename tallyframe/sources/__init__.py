"""Inputs: Parquet tables, raw text files with line numbers, CSV and JSON ingestion."""
