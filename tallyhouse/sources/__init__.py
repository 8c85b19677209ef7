"""I/O for input tables, CSV landing files, the rate service and persisted tables."""
