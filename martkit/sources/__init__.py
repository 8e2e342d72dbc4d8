"""Table schemas and readers, remote extracts, staged snapshots and stored tables."""
