"""Readers and writers: point tables, recording folders, GPX, FIT, CSV and GeoParquet."""
