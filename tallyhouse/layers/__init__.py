"""The warehouse layers: raw text (bronze), clean lines (silver) and the star schema (gold)."""
