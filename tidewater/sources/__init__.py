"""Scans, bulk loads, paged feeds, catalog tables and sinks."""
