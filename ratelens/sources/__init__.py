"""Scans, raw-line ingestion, result storage and text interchange layouts."""
