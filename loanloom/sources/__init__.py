"""Schema definitions and I/O for CSV, Parquet, warehouse tables and keyed tables."""
