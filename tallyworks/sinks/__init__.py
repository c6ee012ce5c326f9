"""CSV folders and result tables."""
