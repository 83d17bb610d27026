"""DataFrame-to-DataFrame operators: quality rules, typing, deduplication and merge."""
