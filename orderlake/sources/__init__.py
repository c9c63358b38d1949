"""Reading and writing: declared Parquet, JDBC, the catalog, and the stored tables of a lake."""
