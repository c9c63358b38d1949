"""Ingestion: full and watermark-based incremental loads of source tables into Bronze, with an audit trail."""
