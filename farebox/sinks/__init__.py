"""Writers: Parquet and CSV files, warehouse table layouts, and JDBC databases."""
