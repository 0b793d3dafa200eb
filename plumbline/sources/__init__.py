"""Source tables: declared schemas, readers and ingestion of registry text and workbooks."""
