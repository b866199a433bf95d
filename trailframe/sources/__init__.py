"""Readers with explicit schemas, the OSM XML reader and the versioned table store."""
