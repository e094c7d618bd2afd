"""Jobs: ingest, user-count publishing, and the packaged jobs over a folder of stored tables."""
