"""A Spark data source for web archives (WARC 1.1), and deduplicated page archiving."""
