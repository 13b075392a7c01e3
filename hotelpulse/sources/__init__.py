"""Where reviews come from and where reports go: CSV, JSON, Parquet and the review topic."""
