"""I/O layer: declared schemas, external tables, versioned tables and shared scratch space."""
