"""A Spark data source and page archiving for the WARC web archive format (ISO 28500)."""
