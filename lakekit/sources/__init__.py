"""Readers: delimited text, object-store URIs, tables and file listings."""
