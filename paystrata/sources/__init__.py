"""Readers and writers for input tables, CSV exports, GeoJSON, stored tables and JSON reports."""
