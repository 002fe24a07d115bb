"""Storage for results: the Parquet warehouse and the shared scratch folder."""
