"""Data quality audits of what cleaning, deduplication and the marts retain, drop and miss."""
