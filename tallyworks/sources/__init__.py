"""Input tables, CSV text held in a dataset store, and the store itself."""
