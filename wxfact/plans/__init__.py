"""Jobs that write tables and files: the batch ETL, exports, incremental loads and merges."""
