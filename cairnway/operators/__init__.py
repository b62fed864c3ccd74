"""Transformations of point and track tables. None of them reads or writes a user's files."""
