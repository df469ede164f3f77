"""Schemas, readers and writers for response tables, codebooks and upload files."""
