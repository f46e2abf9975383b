"""Sessions, shared storage and concurrent actions: what every job needs from its cluster."""
