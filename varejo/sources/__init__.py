"""Fixed table schemas, readers (Parquet, JDBC) and writers (versioned
publishing, ledgered appends, keyed upserts, CSV export)."""
