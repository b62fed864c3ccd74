"""End-to-end jobs that compose operators and persist their stages in a `Warehouse`."""
