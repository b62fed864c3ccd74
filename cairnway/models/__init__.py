"""Models trained on track data. Each is saved to a `Warehouse`, and inference uses the saved copy."""
