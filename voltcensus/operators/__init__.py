"""Table-level operators: grouped counts, top-k, winners per group, summaries, reconciliation."""
