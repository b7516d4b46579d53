"""ETL jobs: ingestion, the quality-gated build, incremental repair and the daily run."""
