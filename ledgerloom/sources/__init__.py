"""Data sources and sinks: text file inboxes, Parquet tables and the shared scratch folder."""
