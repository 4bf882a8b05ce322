"""Readers and writers: Parquet tables, the crawl, zipped exports and the scores table."""
