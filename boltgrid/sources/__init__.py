"""Data sources and sinks: input tables, CSV and GeoJSON files, stored tables and scratch space."""
