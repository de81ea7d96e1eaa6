"""Tables with atomic commits, and the Spark jobs for their merges, compaction and retention."""
