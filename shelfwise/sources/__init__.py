"""Readers, ingest steps and writers of the raw and stored tables."""
