"""Trip table maintenance: merges, backfills, migrations, compaction and retention."""
