"""Parquet readers and writers for input tables, the landing zone, warehouse tables and exports."""
