"""Table I/O: schemas, CSV, storage layers, delivered files and versioned tables."""
