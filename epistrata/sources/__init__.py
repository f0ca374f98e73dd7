"""Reading the data-model tables (Parquet, catalog, JDBC) and writing reports."""
