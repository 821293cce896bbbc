"""Readers and writers: input tables, raw CSV lines, GeoJSON, JDBC."""
