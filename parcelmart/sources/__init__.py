"""Reading and writing tables: Parquet extracts, tab-separated text, JDBC and the catalog."""
