"""Data quality profiles and audits of the source feeds and cleaning results."""
