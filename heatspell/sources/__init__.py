"""Sources and sinks: named Parquet tables, gzip text files, record archives,
JSON exports and small files on the cluster file system."""
