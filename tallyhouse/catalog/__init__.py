"""Product catalogue: export and listing API ingestion, version history and sales enrichment."""
