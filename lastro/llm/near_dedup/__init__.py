"""Near-duplicate detection with MinHash and an LSH forest. See `groups` for the entry points."""
