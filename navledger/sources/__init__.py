"""I/O for the input tables, the store, CSV folders and the price service."""
