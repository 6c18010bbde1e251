"""Plain Parquet storage for the landing zone, the raw table and the marts."""
